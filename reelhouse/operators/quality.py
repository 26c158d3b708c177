"""Data-quality checks of the load candidates, run before anything is published.

Parquet does not enforce NOT NULL, primary keys or foreign keys, so the load
checks them as queries.  Each check returns a small report DataFrame (one row
per checked column, key or reference); a ``violation`` flag marks what
rejects the load.  Every check is one aggregation per table with partial
aggregation, so none of them pulls a hot key into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NullCheck:
    table: str
    column: str
    required: bool


NOT_NULL_CHECKS = (
    NullCheck("movies", "movie_id", True),
    NullCheck("movies", "title", True),
    NullCheck("genres", "genre_name", True),
    NullCheck("ratings", "user_id", True),
    NullCheck("ratings", "rating", True),
    NullCheck("ratings", "movie_id", False),
)


def check_not_null(tables: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """table_name, column_name, null_count, required, violation per checked column."""
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        cols = [c for c in checks if c.table == table]
        counts = tables[table].agg(*[F.count_if(F.col(c.column).isNull()).alias(c.column) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"),
                     F.col(c.column).cast("long").alias("null_count"), F.lit(c.required).alias("required"))
            for c in cols])).alias("c")).select("c.*"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("violation", F.col("required") & (F.col("null_count") > 0))


@dataclass(frozen=True)
class UniqueCheck:
    table: str
    columns: tuple[str, ...]
    required: bool


UNIQUE_CHECKS = (
    UniqueCheck("movies", ("movie_id",), True),
    UniqueCheck("genres", ("genre_name",), True),
    UniqueCheck("movie_genres", ("movie_id", "genre_id"), True),
    UniqueCheck("ratings", ("rating_id",), True),
    UniqueCheck("catalog_movies", ("title",), False),
)


def check_unique(tables: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """Per key: row_count, distinct_values, repeated_values, excess_rows, violation.

    Values compare exactly; NULLs in a key column count as equal (as grouping does).
    """
    parts = []
    for c in checks:
        per_value = tables[c.table].groupBy(*c.columns).agg(F.count("*").alias("n"))
        parts.append(per_value.agg(
            F.sum("n").alias("row_count"), F.count("*").alias("distinct_values"),
            F.count_if(F.col("n") > 1).alias("repeated_values"))
            .select(F.lit(c.table).alias("table_name"), F.lit(",".join(c.columns)).alias("key_columns"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                    F.col("distinct_values").cast("long"), F.col("repeated_values").cast("long"),
                    F.lit(c.required).alias("required")))
    report = reduce(DataFrame.unionByName, parts)
    excess = (F.col("row_count") - F.col("distinct_values")).alias("excess_rows")
    return report.select("table_name", "key_columns", "row_count", "distinct_values", "repeated_values", excess,
                         (F.col("required") & (excess > 0)).alias("violation"))


@dataclass(frozen=True)
class Reference:
    child: str
    child_column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    Reference("ratings", "movie_id", "movies", "movie_id"),
    Reference("movie_genres", "movie_id", "movies", "movie_id"),
    Reference("movie_genres", "genre_id", "genres", "genre_id"),
)


def check_foreign_keys(tables: dict[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    """child, parent, orphan_rows, orphan_values, null_rows per reference.

    The child is reduced to one row per key value before it meets the parent
    keys, so the join sees distinct values, not rows.
    """
    parts = []
    for r in refs:
        per_key = tables[r.child].groupBy(F.col(r.child_column).alias("k")).agg(F.count("*").alias("n"))
        parent = tables[r.parent].select(F.col(r.parent_column).alias("k")).distinct().withColumn("_p", F.lit(1))
        orphan = F.col("k").isNotNull() & F.col("_p").isNull()
        joined = per_key.join(parent, "k", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_values"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"))
            .select(F.lit(f"{r.child}.{r.child_column}").alias("child"),
                    F.lit(f"{r.parent}.{r.parent_column}").alias("parent"),
                    "orphan_rows", "orphan_values", "null_rows"))
    return reduce(DataFrame.unionByName, parts)
