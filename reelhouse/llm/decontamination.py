"""Find benchmark passages in documents by a prefix-filtered join of shingles.

A benchmark item is a set of windows of ten consecutive words; a shorter item
is one window.  Every window is a list of shingles of three words at known
offsets.  Containment must be complete, so a document that holds a window
holds each of its shingles, also the rarest.  The join therefore needs only
this one-shingle prefix:

1. One pass over the documents keeps the positions of shingles that some
   window has.  The list of these shingles is as small as the benchmark.
2. Their frequencies in the documents order each window's shingles by rarity.
3. Occurrences of a window's rarest shingle fix where the window would start,
   which must lie inside the document (positional and length bounds).
4. The window is confirmed if all its other shingles stand at their places.
   Shingles are compared by their words, so a confirmed window is exact.

Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.rows import KEY, join_verdicts, row_key
from reelhouse.session import materialize

WINDOW = 10
SHINGLE = 3
# Shingles of the benchmark that are sent to every task, about 100 bytes each.
BROADCAST_SHINGLES = 1_000_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of letters, digits and anything beyond ASCII; only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster and does the same where every character is one byte.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """(words, items): every distinct window with the ids of the items that have it, as strings."""
    split = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (split.where(F.size("w") > 0).select("item", F.explode(
        F.transform(starts, lambda s: F.slice("w", s, F.lit(window)))).alias("words"))
        .groupBy("words").agg(F.collect_set("item").alias("items")))


def shingles(words_col: str, width: int) -> Column:
    """Generates (at, w1, ..): every position with the ``width`` words that start there."""
    size = F.greatest(F.size(words_col), F.lit(1))
    parts = [F.slice(words_col, F.lit(n + 1), size).alias(f"w{n + 1}") for n in range(width)]
    return F.inline(F.arrays_zip(F.sequence(F.lit(0), size - 1).alias("at"), *parts))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, n_words, n_hit, the sorted item ids, contaminated and the row key.

    ``n_hit`` counts the words inside any occurrence of any window.  NULL and
    empty texts have no words and no hits, on either side.  Items without an id
    still mark words but are not listed.  Repeated documents get a row each.
    """
    windows = materialize(benchmark_windows(items, item_id_col, item_text_col, window)
                          .withColumn("window", F.monotonically_increasing_id()), "windows")
    # Shorter windows than a shingle exist only if some item has one or two words.
    width = min(SHINGLE, windows.agg(F.min(F.size("words"))).first()[0] or SHINGLE)
    names = [f"w{n + 1}" for n in range(width)]
    complete = F.col(names[-1]).isNotNull()

    parts = materialize(windows.select("window", F.size("words").alias("length"), shingles("words", width))
                        .where(complete), "window-shingles")
    vocabulary = parts.groupBy(*names).count().select(
        F.xxhash64(*names).alias("hash"), F.monotonically_increasing_id().alias("shingle"),
        *[F.col(n).alias(f"of_{n}") for n in names])
    vocabulary = materialize(vocabulary, "shingles")

    # An empty word leads every document: its first shingle always passes, so
    # documents without any benchmark shingle keep one row as well.
    first = vocabulary.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("hash"), F.lit(-1).cast("long").alias("shingle"),
        *[F.lit("").alias(f"of_{n}") for n in names])
    known = vocabulary.unionByName(first)
    if vocabulary.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    split = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *row_key(id_col, text_col),
        F.concat(F.array(F.lit("")), words(F.col(text_col))).alias("w"))
    same = reduce(lambda a, b: a & b, [F.col(n) == F.col(f"of_{n}") for n in names])
    seen = (split.select("row", "id", *KEY, (F.size("w") - 1).alias("n_words"), shingles("w", width))
            .withColumn("hash", F.when(F.col("at") == 0, F.lit(0)).otherwise(F.xxhash64(*names)))
            .join(known, "hash").where((F.col("at") == 0) & (F.col("shingle") == -1) | (F.col("at") > 0) & same))
    is_first = F.col("at") == 0
    seen = materialize(seen.select(
        "row", "at", "shingle", *[F.when(is_first, F.col(c)).alias(c) for c in ("id", *KEY, "n_words")]), "seen")
    rows, found = seen.where("at = 0").drop("at", "shingle"), seen.where("at > 0").select("row", "at", "shingle")

    parts = parts.join(vocabulary, [F.col(n) == F.col(f"of_{n}") for n in names]).select(
        "window", "length", F.col("at").alias("offset"), "shingle")
    frequency = found.groupBy("shingle").agg(F.count("*").alias("n"))
    # A shingle that no document has rules its window out.
    rarest = (parts.join(frequency, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"),
        F.first("length").alias("length"), F.count("*").alias("n_shingles"))
        .where("rarest.n > 0").select("window", "length", "n_shingles", "rarest.offset", "rarest.shingle"))
    starts = (found.join(rarest, "shingle")
              .select("row", (F.col("at") - F.col("offset")).alias("start"), "window", "length", "n_shingles")
              .where("start > 0"))
    wanted = starts.join(parts.select("window", "offset", "shingle"), "window").withColumn(
        "at", F.col("start") + F.col("offset"))
    hits = (wanted.join(found, ["row", "at", "shingle"])
            .groupBy("row", "start", "window", "length", "n_shingles").count()
            .where("count = n_shingles"))
    hits = hits.join(windows.select("window", "items"), "window").groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1)))
    hits = hits.select("row", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return rows.join(hits, "row", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"), *KEY)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item."""
    found = find_passages(docs, items, id_col, text_col).where("contaminated").select(*KEY)
    return join_verdicts(docs, materialize(found, "contaminated"), "left_anti", id_col, text_col).select("doc.*")
