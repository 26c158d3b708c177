"""Exact deduplication by content-defined chunk recipes.

Texts count as equal when they match after deleting ASCII white space.  Each
text is cut where its content says so: at the first sentence mark after 256
characters, or after 4,096.  A cut depends only on what precedes it, so equal
texts always have equal chunks.  A chunk is named by its 64-bit hash, and the
name is verified by a SHA-256: different chunks under one hash get different
ordinals.  Documents are equal exactly when their ordered lists of verified
identifiers are equal.

Texts are read once and never shuffled.  Only the recipes (40 bytes a chunk)
move.  Chunks and lists that many documents share are combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# White space is gone from the text by then, so a line feed can mark the cuts.
CHUNK = r"(?s).{256,4095}?[.!?;:]|.{1,4096}"


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: a row number, id, length, digest of the normalised text, and its chunks' (hash, check) pairs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"),
                      F.regexp_replace(text, WHITE_SPACE, "").alias("body"))
    chunks = F.split(F.rtrim(F.regexp_replace("body", CHUNK, "$0\n"), F.lit("\n")), "\n")
    return cut.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_chars",
        F.sha2("body", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("check"))
                    ).alias("chunks"))


def identifier_lists(recipes: DataFrame) -> DataFrame:
    """(row, ids): each text as its ordered list of verified chunk identifiers."""
    pieces = recipes.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    # More than one check under a 64-bit hash is a collision, so these sets hold one element, rarely two.
    known = pieces.groupBy("hash").agg(F.array_sort(F.collect_set("check")).alias("checks"))
    named = pieces.join(known, "hash").select("row", F.struct(
        "at", "hash", F.expr("array_position(checks, check)").alias("ordinal")).alias("piece"))
    return named.groupBy("row").agg(F.transform(
        F.array_sort(F.collect_list("piece")), lambda p: F.struct(p.hash, p.ordinal)).alias("ids"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, text_sha256).

    Of equal texts the one with the most characters before normalisation
    stays, then the smallest id (NULL last).  Where even the ids are equal one
    row stays, chosen by position in the input.  NULL texts count as empty, and
    all empty texts are equal.  An empty table gives an empty result.
    """
    recipes = materialize(chunk_recipes(docs, id_col, text_col), "recipes")
    listed = materialize(recipes.drop("chunks").join(identifier_lists(recipes), "row"), "recipe-lists")
    groups = listed.groupBy("ids").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "row")).alias("keep"))
    return listed.join(groups, "ids").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
