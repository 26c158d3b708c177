"""Which documents the corpus pipeline keeps, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from reelhouse.llm.queries import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"xx": "zoru mazo lozu zomi ruza mozi".split(), "yy": "kepte tekke pekte ettek kette peket".split()}


def test_each_stage_keeps_what_it_should(spark, tmp_folder):
    # Made-up texts in two made-up languages, each with a word of its own.
    rng = random.Random(5)
    texts = {n: " ".join([f"{rng.choice(WORDS[lang])}{rng.choice('aeiou')}" for _ in range(60)])
             for n, lang in enumerate(["xx", "yy"] * 20)}
    passage = " ".join(f"item{rng.choice('abcdefgh')}{n}" for n in range(14))
    texts |= {50: None, 51: "123 ² ½ !", 52: texts[0], 53: texts[3] + " " + passage, 54: texts[2] + " "}
    rows = [(n, t, None if n % 9 == 0 else "yy" if n % 2 else "xx", f"s{n % 2}", 1) for n, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")

    docs, kept = read(spark, tmp_folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, tmp_folder)
        assert docs.columns == columns
        kept.append({r.doc_id: r.lang for r in docs.collect()})
    assert set(kept[0]) == set(texts) - {50, 51}
    assert all(kept[0][n] == ("yy" if n % 2 else "xx") for n in range(40))  # also where none was given
    assert set(kept[1]) == set(kept[0]) - {52, 54}
    assert set(kept[2]) == set(kept[1]) - {53}
    written = corpus_pipeline.run(spark, tmp_folder)
    assert {r.doc_id for r in written.collect()} <= set(kept[2]) and written.count() > 20
