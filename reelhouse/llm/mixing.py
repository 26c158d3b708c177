"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of its source's tokens up to the middle of
the document, divided by the source's target.  Sources with a target above
their size queue their documents again, up to ``max_repeats`` times.  The
targets add up to the total budget, so the budget is spent at time 1: the mix
is everything that finishes by then, in order of finish time.  Every source
comes within half a document of its target, however long others' documents are.

Running totals over a source would need a single ordered pass.  They are built
in two steps instead: documents fall into ranges of the shuffle hash, ranges
are summed, and the running total starts from the sum of all earlier ranges.
No task sees more than one range of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import KEY, join_verdicts, row_key
from reelhouse.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
RANGES = 4096
SEED = 20_240_501


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    body = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))
    return F.when(body == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def share_budget(sizes: list[tuple], weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> dict:
    """Targets per source for the budget of all sizes.

    ``sizes`` lists (source, size); sources by code point, NULL last, take the
    weights in turn.  A target above ``max_repeats`` times its source's size is
    cut to that, and the excess is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda x: (x[0] is None, str(x[0]).encode()))
    weight = {name: weights[n % len(weights)] for n, (name, _) in enumerate(order)}
    size = dict(order)
    target: dict = {name: 0.0 for name in size if not size[name]}
    left, open_sources = float(sum(size.values())), [name for name in size if size[name]]
    while open_sources:
        total = sum(weight[name] for name in open_sources)
        full = [name for name in open_sources if left * weight[name] / total > max_repeats * size[name]]
        if not full:
            return target | {name: left * weight[name] / total for name in open_sources}
        for name in full:
            target[name] = float(max_repeats * size[name])
        left -= sum(target[name] for name in full)
        open_sources = [name for name in open_sources if name not in full]
    return target


def words_before(sized: DataFrame) -> DataFrame:
    """``sized`` plus ``before``: the words of all rows of the same source with a smaller ``turn``."""
    split = sized.withColumn("part", F.shiftright("turn", 65 - RANGES.bit_length()))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = split.groupBy("source", "part").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("of_source"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_before"))
    inside = Window.partitionBy("source", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (split.withColumn("up_to", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(sums, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
            .withColumn("before", F.col("part_before") + F.col("up_to"))
            .drop("part", "up_to", "part_before", "of_source", "of_part"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per input row: id, source, size, source_size, target, finishes, copies, taken and the row key.

    ``finishes`` lists the times at which the mix takes the document, ``copies``
    how many there are, ``taken`` how many words that makes.  Rows equal in id and text are taken equally often.
    Empty and NULL texts have size 0 and are taken never.  NULL is a source of
    its own.  Reruns agree whatever the partitioning.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("turn"), *row_key(id_col, text_col)), "mix-sizes")
    # One row per source: a source is a crawl or collection that somebody gave a weight.
    totals = [(r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    targets = share_budget(totals, weights, max_repeats)
    schema = f"of_source {sized.schema['source'].dataType.simpleString()}, source_size long, target double"
    budget = spark.createDataFrame([(s, n, targets[s]) for s, n in totals], schema)
    queued = sized.join(budget, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    served = words_before(queued.where("size > 0 AND target > 0"))
    rounds = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: (
        F.col("before") + F.col("size") / 2 + n * F.col("source_size")) / F.col("target"))
    served = served.withColumn("finishes", F.filter(rounds, lambda time: time <= 1)).drop("before")
    rest = queued.where("size = 0 OR target = 0").withColumn("finishes", F.array().cast("array<double>"))
    return (served.unionByName(rest).drop("turn")
            .withColumn("copies", F.size("finishes"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **options) -> DataFrame:
    """The mix in order of finish time, with the columns of ``docs``; a document taken twice stands there twice."""
    plan = plan_mix(docs, id_col, text_col, source_col, **options)
    taken = materialize(plan.where("copies > 0").select(*KEY, "finishes").dropDuplicates(KEY), "mix-finishes")
    return (join_verdicts(docs, taken, "inner", id_col, text_col)
            .select("doc", F.explode("finishes").alias("finish"))
            .repartitionByRange("finish").sortWithinPartitions("finish").select("doc.*"))
