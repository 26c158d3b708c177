"""Corpus operators against brute-force versions on small made-up rows.

The rows include NULLs, empty texts, repeated rows, ties and columns named like
the operators' own.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm import (
    decontamination, exact_dedup, language, line_dedup, mixing, personal_data, range_coder, sharding, simhash,
    token_output, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, row int, key_a string, text_sha256 string"
ITEM = "one two three four five six seven eight nine ten eleven"
# Made-up sentences in two made-up languages.
WORDS = {"xx": "zoru mazo lozu zomi ruza mozi".split(), "yy": "kepte tekke pekte ettek kette peket".split()}


def sentence(rng: random.Random, lang: str, n: int = 30) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [sentence(rng, lang) for lang in ("xx", "yy") for _ in range(20)]
    rows = [(n, f"{text}\n Shared LINE\t\nend {n}", "xx" if n < 20 else "yy", f"s{n % 3}") for n, text in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "xx", "s0"), (102, " \n\t", None, "s0"), (None, "no id here", "xx", None)]
    rows += [(103, f"before {ITEM.upper()} after", "xx", "s1"), (104, "a b", "xx", "s1"), (105, "a b ", "xx", "s1")]
    rows += [rows[0], (106, texts[1] * 300, "xx", "s2"), (107, texts[1] * 300 + "\r", "xx", "s2")]
    return [(*r, 1, "x", "y") for r in rows]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_of_many_documents_go(docs, rows, empty):
    keys = [[line.strip(" \t\n\v\f\r").lower() for line in (r[1] or "").split("\n")] for r in rows]
    often = Counter(k for ks in keys for k in set(ks))
    want = Counter()
    for r, ks in zip(rows, keys):
        stay = [line for line, k in zip((r[1] or "").split("\n"), ks) if not k or often[k] < 10]
        want[r[0], "\n".join(stay), len(ks), len(ks) - len(stay)] += 1
    got = line_dedup.drop_frequent_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert line_dedup.drop_frequent_lines(empty).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64), axis=0)
    numbers = line_dedup.key_numbers(line_dedup.perfect_hash(keys), keys)
    assert sorted(numbers) == list(range(len(keys)))


def test_equal_texts_keep_their_longest_form(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    want = Counter()
    for group in groups.values():
        best = min(group, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        want.update((r[0], best[0], len(group)) for r in group)
    got = exact_dedup.mark_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_near_copies_share_a_component(docs, rows, empty):
    marks = [simhash.fingerprint(r[1]) % 2**64 for r in rows]
    component = list(range(len(rows)))
    for _ in rows:
        component = [min(component[b] for b in range(len(rows)) if (marks[a] ^ marks[b]).bit_count() <= 2)
                     for a in range(len(rows))]
    ids = defaultdict(list)
    for r, c in zip(rows, component):
        ids[c].append(r[0])
    smallest = {c: min((i for i in members if i is not None), default=None) for c, members in ids.items()}
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(
        (r[0], smallest[c]) for r, c in zip(rows, component))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    # Made-up fingerprints: a dense cloud around one value, far more than a bucket holds.
    rng = random.Random(2)
    marks = {sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) - 2**63 for _ in range(700)}
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), bucket=64)
    from reelhouse.operators.components import connected_components
    got = {r.node: r.component for r in connected_components(links).collect()}
    root = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            low = min(root[b] for b in marks if ((a ^ b) % 2**64).bit_count() <= 2)
            changed, root[a] = changed or low != root[a], low
    assert {m: got.get(m, m) for m in marks} == root


def test_covering_masks_spare_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a))


def test_benchmark_words_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, ITEM), (2, "a b"), (3, None), (None, "zz"), (4, "--")], "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert got[103] == (13, 11, ["1"]) and got[104] == (2, 2, ["2"]) and got[105] == (2, 2, ["2"])
    assert got[100] == (0, 0, []) and sum(bool(n) for _, n, _ in got.values()) == 3
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert decontamination.find_passages(empty, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).where("contaminated").count() == 0


def test_budget_is_shared_by_weight_up_to_the_limit():
    targets = mixing.share_budget([("b", 100), (None, 50), ("a", 10), ("c", 0)])
    assert targets["a"] == 30 and targets["c"] == 0 and sum(targets.values()) == pytest.approx(160)
    assert targets["b"] == pytest.approx(130 * 2 / 7)


def test_sources_meet_their_targets(docs, empty):
    rows = mixing.plan_mix(docs).collect()
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert Counter((r.id, r.taken) for r in rows) == Counter((r.id, r.taken) for r in again)
    taken, target, longest = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(empty).count() == 0


def test_shards_own_equal_shares_and_move_little(docs, empty):
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.2 * 1009
    placed = sharding.assign_shards(docs, ["doc_id"], names, 1009)
    assert placed.count() == docs.count()
    assert placed.groupBy("doc_id").agg({"shard": "max"}).count() == placed.select("doc_id", "shard").distinct().count()
    assert sharding.assign_shards(empty, ["doc_id"]).count() == 0


def test_languages_are_told_apart(docs, rows, empty):
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language.predict_language(docs, model, ["doc_id"]).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows[:40])
    assert [got[n].lang_pred for n in (100, 101, 102)] == ["und"] * 3 and got[100].score == 0
    assert language.keep_identified(docs, model).where("doc_id IN (100, 101, 102)").count() == 0
    nothing = language.fit_languages(empty)
    assert language.keep_identified(docs, nothing).count() == docs.count()


def test_copies_are_learnt_from_once(spark, monkeypatch):
    read, words_of = [], language.words_of
    monkeypatch.setattr(language, "words_of", lambda text: read.append(text) or words_of(text))
    copies = spark.createDataFrame([("zoru mazo", "xx")] * 50 + [("lozu", "xx"), ("kepte", "yy")], "text string, lang string")
    language.fit_languages(copies)
    assert sorted(read) == ["kepte", "lozu", "zoru mazo"]


def test_clean_one_word_texts_stay(spark, docs):
    model = language.fit_languages(docs)
    # Four languages that are equally likely for every word.
    alike = model | {"languages": list("abcd"), "shares": np.repeat(model["shares"][:, :1], 4, axis=1)}
    asked = spark.createDataFrame([(1, "zoru"), (2, "12")], "doc_id long, text string")
    assert [r.doc_id for r in language.keep_identified(asked, alike).collect()] == [1]


def test_all_segmentations_count():
    vocabulary = language.Vocabulary(["▁", "a", "b", "ab", "▁a"])
    chances = np.array([[0.1], [0.2], [0.3], [0.25], [0.15], [1e-7]])
    got = np.exp(language.Pieces(vocabulary, ["ab"]).log_chances(chances))
    assert got[0, 0] == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.25 + 0.15 * 0.3)


def test_phrases_excuse_terms_as_in_a_plain_search():
    rng = random.Random(2)
    terms, phrases = {" ab": 1.0, " c": 2.0, " abc": 4.0}, [" ab c ", " c c ", " c abc ab "]
    matcher = toxicity.build_matcher(terms, phrases)

    def spans(wanted, text):
        return [(n, n + len(w), w) for w in wanted for n in range(len(text)) if text.startswith(w, n)]

    for _ in range(300):
        text = " " + " ".join(rng.choice(["ab", "c", "abc", "d"]) for _ in range(rng.randrange(12))) + " "
        safe = spans(phrases, text)
        want = sum(terms[w] for a, b, w in spans(terms, text) if not any(x <= a and b <= y for x, y, _ in safe))
        assert toxicity.measure(matcher, text)[0] == want
    # Five megabytes of phrases: a search of all pairs would take hours.
    assert toxicity.measure(matcher, " ab c" * 1_000_000 + " ")[0] == 0


def test_nothing_is_toxic_without_labels(docs, spark):
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert max(r.score for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()) < 0.01


def test_toxic_words_are_learnt_and_found_in_disguise(spark, docs):
    # Made-up texts: one invented insult marks the toxic ones, except in one harmless phrase.
    rng = random.Random(3)
    texts = [sentence(rng, "xx") + (" you grobnik" if n % 2 else " grobnik soup" if n % 8 == 0 else "") for n in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)], "doc_id long, toxic int")
    terms = toxicity.learn_terms([toxicity.fold(t) for t in texts[1::2]], [toxicity.fold(t) for t in texts[2::8]])
    assert any(t.startswith(" grob") for t in terms)
    model = toxicity.fit_toxicity(table.where("doc_id % 8 <> 0"), labels)
    tries = ["mazo you grobnik", "mazo you GR0BNIK!", "mazo you grоbnik", "mazo lozu", "", None]
    asked = spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model, ["doc_id"]).collect()}
    assert [scores[n] >= 0.5 for n in range(6)] == [True, True, True, False, False, False]
    matcher = toxicity.build_matcher({" grob": 2.0}, [" grobnik soup "])
    assert [toxicity.measure(matcher, toxicity.fold(t))[0] for t in ("a grobnik", "a grobnik soup")] == [2.0, 0]


def test_strict_personal_data_matches_plain_patterns(spark, empty):
    # Made-up addresses and numbers, mixed at random.
    rng = random.Random(5)
    parts = ["@", ".", "a", "b-", "1", "25", "4111 1111 1111 1111", " ", "+", "(", "9.", "é", "300", "-"]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        want = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m.group().split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    want.append((m.start(), kind, m.end()))
        assert personal_data.strict_spans(text) == sorted(want), text
    assert personal_data.find_personal_data(empty, personal_data.fit_personal_data(empty), ["doc_id"]).count() == 0


def test_other_spellings_of_personal_data_are_added_and_redacted(spark):
    # Made-up phone numbers from the range reserved for fiction; the last one lacks its plus sign.
    rng = random.Random(6)
    texts = [f"call {'xx' * rng.randint(1, 9)} +1 ({rng.randint(200, 999)}) 555-01{rng.randint(10, 99)} now" for _ in range(600)]
    texts += [f"order {rng.randint(10**7, 10**9)} of {'y' * rng.randint(1, 40)}" for _ in range(600)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    model = personal_data.fit_personal_data(table)
    asked = spark.createDataFrame([("call 1 (415) 555-0134 now",), ("order 12345678 of y",), (None,)], "text string")
    assert [r.text for r in personal_data.redact(asked, model).collect()] == ["call [phone] now", "order 12345678 of y", None]
    # Made-up lists of numbers, the last one after a strict find.
    lists = spark.createDataFrame([("call 555-010-7788, 555-010-7799 now",), ("or +1 555 010 7788, 555-010-7799 now",)], "text string")
    assert [r.text for r in personal_data.redact(lists, model).collect()] == [
        "call [phone], [phone] now", "or [phone], [phone] now"]


def test_rare_personal_data_in_a_large_corpus_is_learnt(spark):
    # Made-up phone numbers from the range reserved for fiction, in one text of 1,700.
    texts = [f"call {'x' * (n % 9)} +1 (415) 555-01{n:02d} now" for n in range(10, 70)]
    rare = spark.createDataFrame([(t,) for t in texts], "text string")
    model = personal_data.fit_personal_data(rare.union(spark.range(100_000).selectExpr("'nothing here'")))
    assert model["thresholds"][personal_data.KINDS.index("phone")] <= 1


def test_each_number_of_a_list_is_a_candidate():
    # Made-up phone numbers, a date and a card number for tests.
    for number, kind in (("555-010-7788", 3), ("1.555.010.7788", 3), ("4111 1111 1111 1111", 2)):
        for text in (f"{number}, 555-010-7799", f"2024-01-05 {number}", f"{number} {number}"):
            at = text.index(number)
            assert (at, kind, at + len(number)) in list(personal_data.candidates(text)), text


@pytest.mark.parametrize("n", [0, 1, 127, 5000, 300_000])
def test_range_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 1000
    coded = range_coder.encode_block(ids, 1000)
    assert (range_coder.decode_block(coded) == ids).all()
    if n == 5000:
        assert len(coded) < 4 * n / 2
        broken = bytearray(coded)
        broken[60] ^= 1
        with pytest.raises(ValueError):
            range_coder.decode_block(bytes(broken))


def test_token_files_hold_every_document_in_order(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer
    token_output.write_tokens(docs, f"{tmp_path}/tokens", block_ids=2000)
    got = sorted(token_output.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(token_output.tokenizer_file())
    want = Counter((r[0], tuple(plain.encode(r[1] or "", add_special_tokens=False).ids + [0])) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.tokens, "<u4").tolist())) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()
    token_output.write_tokens(empty, f"{tmp_path}/none")
    assert token_output.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_words_are_encoded_as_in_their_text():
    with open(token_output.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_output.WordEncoder(file.read())
    rng = random.Random(7)
    texts = ["".join(rng.choice(" \n\tab'st.,1²é") for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    texts += ["one <|endoftext|> is one id", "also<|endoftext|>here"]
    assert encoder.encode(texts) == encoder.whole(texts)
    assert encoder.encode(texts) == encoder.whole(texts)  # now from the cache
    assert encoder.encode(texts[-1:])[0].count(np.uint32(encoder.tokenizer.token_to_id("<|endoftext|>")).tobytes()) == 1


def test_contexts_save_bits():
    rng = np.random.default_rng(3)
    words = [rng.integers(0, 3000, n) for n in rng.integers(2, 5, 2000)]
    ids = np.concatenate([words[n] for n in rng.zipf(1.2, 90_000) % 2000])
    shares = np.bincount(ids) / len(ids)
    order_0 = -(shares[shares > 0] * np.log2(shares[shares > 0])).sum() * len(ids) / 8
    coded = range_coder.encode_block(ids, 3000)
    assert len(coded) < 0.8 * order_0 and (range_coder.decode_block(coded) == ids).all()


def test_languages_stay_finite_with_huge_samples():
    # One made-up language with ten million words, and a word in another script.
    pieces = ["▁a", "a", "b", "ab"]
    shares = language.learn_pieces(pieces, [Counter({"ab": 10**7, "ж" * 40: 1}), Counter({"b": 5})])
    assert np.isfinite(shares).all() and (shares > 0).all()
    assert language.words_of("²½ 12") == [] and language.words_of("½ a")
    assert any("\u093f" in piece for piece in language.vocabulary_pieces())  # a vowel sign of Hindi


def test_any_white_space_is_encoded_as_the_tokenizer_does():
    with open(token_output.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_output.WordEncoder(file.read())
    rng = random.Random(5)
    marks = ["a", "b", "é", "'s", ".", "1", " ", " ", "\n", "\n", "\n\n", "\t", "\r", "\x1c", "\u00a0", "\u2028"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 9))) for _ in range(20_000)]
    assert encoder.encode(texts) == encoder.whole(texts)


def test_new_words_are_scored_in_bounded_blocks(monkeypatch):
    pieces = sorted({language.START, language.START + "ab", *"abcdefgh"})
    shares = language.learn_pieces(pieces, [Counter({"ab": 3, "cd": 1}), Counter({"gh": 2})])
    blocks = []

    class Counted(language.Pieces):
        def __init__(self, vocabulary, words):
            blocks.append(len(words))
            super().__init__(vocabulary, words)

    monkeypatch.setattr(language, "NEW_WORDS", 2)
    monkeypatch.setattr(language, "Pieces", Counted)
    texts = ["ab cd ef", None, "gh ab fg abc"]
    got = language._scorer({"languages": ["x", "y"], "pieces": pieces, "shares": shares})(texts)
    assert sorted(blocks) == [2, 2, 2]
    single = {w: language.Pieces(language.Vocabulary(pieces), [w]).log_chances(shares)[0] for w in "ab cd ef gh fg abc".split()}
    for text, sums in zip(texts, got):
        assert np.allclose(sums, sum(single[w] for w in text.split()), atol=1e-4) if text else np.isnan(sums).all()
