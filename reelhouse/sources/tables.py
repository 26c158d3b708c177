"""Readers of the three raw inputs, stored as Parquet in one folder.

Each input is read with its explicit schema, so a changed file fails loudly
instead of silently re-typing a column, and only the columns a plan uses are
read (Parquet column pruning and filter pushdown apply as usual).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.sources.csv import read_csv

CATALOG_TABLE = "catalog_movies"
RATINGS_TABLE = "user_ratings"
LOOKUP_TABLE = "lookup_responses"
DELIVERIES_TABLE = "rating_deliveries"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue: movie_id, title, genres (pipe-separated, nullable)."""
    return spark.read.schema(schemas.CATALOG).parquet(table_path(folder, CATALOG_TABLE))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings feed: user_id, movie_id, rating, rated_at (epoch seconds)."""
    return spark.read.schema(schemas.RATINGS).parquet(table_path(folder, RATINGS_TABLE))


def read_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lookup snapshot: one row per request made."""
    return read_lookup_path(spark, table_path(folder, LOOKUP_TABLE))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The batches in which later ratings were delivered, one row per row and delivery."""
    return spark.read.schema(schemas.DELIVERIES).parquet(table_path(folder, DELIVERIES_TABLE))


def read_lookup_path(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot as one table or as the folders that the lookup job adds round by round."""
    return spark.read.schema(schemas.LOOKUP).option("recursiveFileLookup", "true").parquet(path)


def read_input(spark: SparkSession, path: str, schema, csv_schema) -> DataFrame:
    """A Parquet input, or a CSV export (path ending in .csv) with its columns renamed to the table's."""
    if not path.rstrip("/").endswith(".csv"):
        return spark.read.schema(schema).parquet(path)
    has_text = any(f.dataType.typeName() == "string" for f in csv_schema)
    return read_csv(spark, path, csv_schema, multi_line=has_text).toDF(*schema.names)


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one load, as lazy DataFrames."""

    catalog: DataFrame
    ratings: DataFrame
    lookup: DataFrame | None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_lookup: bool = True) -> "Inputs":
        return cls(read_catalog(spark, folder), read_ratings(spark, folder),
                   read_lookup(spark, folder) if with_lookup else None)

    @classmethod
    def from_paths(cls, spark: SparkSession, catalog: str, ratings: str, lookup: str | None) -> "Inputs":
        """Inputs from individual Parquet or CSV paths; no lookup path means no enrichment."""
        return cls(read_input(spark, catalog, schemas.CATALOG, schemas.CATALOG_CSV),
                   read_input(spark, ratings, schemas.RATINGS, schemas.RATINGS_CSV),
                   read_lookup_path(spark, lookup) if lookup else None)
