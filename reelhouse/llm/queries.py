"""The corpus operators applied to the tables of one folder.

Every query covers all rows and whole texts and returns one row per document.
Texts and lists are returned as digests, so results stay small.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    clustering, decontamination, exact_dedup, language, line_dedup, minhash, mixing, personal_data, sharding, simhash,
    token_output, toxicity,
)
from reelhouse.session import work_folder


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def drop_frequent_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    rows = line_dedup.drop_frequent_lines(read(spark, sf_dir, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mark_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the one that stays of all equal texts."""
    return exact_dedup.mark_duplicates(read(spark, sf_dir, "documents"))


def plan_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix of sources takes each document."""
    return mixing.plan_mix(read(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies", "taken")


def find_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.find_passages(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def assign_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard that each document is written to."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "source")
    return sharding.assign_shards(docs, ["doc_id"])


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and its component of near copies."""
    rows = simhash.near_duplicates(read(spark, sf_dir, "documents"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's component of documents that share 85% of their five-word shingles."""
    return minhash.near_duplicates(read(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster, with the spread of the cluster and of all clusters."""
    found = clustering.cluster_vectors(read(spark, sf_dir, "embeddings"))
    spread = {row["cluster"]: row["n"] for row in
              found.members.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}  # one row per cluster
    facts = [(n, spread.get(n, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for n, c in enumerate(found.centroids.tolist())]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document stands in the token files written from the documents, and a checksum of its ids."""
    return written_tokens(read(spark, sf_dir, "documents"))


def written_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files to the shared work folder and describe what they hold."""
    path = work_folder(docs.sparkSession, "tokens")
    token_output.write_tokens(docs, path)
    return token_output.read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept apart from learning, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def predict_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learnt from the labelled languages of three quarters of them."""
    docs = read(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(4, 2)))
    return language.predict_language(docs, model, ["doc_id", held_out(4, 2).alias("held_out")])


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being toxic, learnt from the labels of four fifths of them."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, model, ["doc_id", held_out(5, 0).alias("held_out")])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of strict finds by kind, and where all finds stand in each document."""
    docs = read(spark, sf_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs), ["doc_id"])

    def listed(spans: Column) -> Column:
        order = F.transform(spans, lambda s: F.struct(
            s.start, F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s.kind), s.end, s.kind.alias("kind")))
        return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.concat("strict", "added")).alias("spans"))
