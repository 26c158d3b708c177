"""Dense surrogate keys over large tables without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by the key (Spark samples the boundaries, so
heavy key prefixes are split across tasks), tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in
the low 33 bits) and written to the checkpoint folder, so that re-evaluation
cannot change the partitioning.  Per-partition counts, one row per partition, give running
offsets that are broadcast back; that table's size is bounded by the number
of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def dense_ids(df: DataFrame, order: list[Column], id_col: str, first_id: int | Column = 1) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows first_id.. without gaps in ``order``.

    Rows equal in every ordering column take consecutive ids in either order.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "dense-ids")
    part = F.shiftright("_row", _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    base = first_id if isinstance(first_id, Column) else F.lit(first_id)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    new_id = (base + F.col("_offset") + F.col("_row").bitwiseAND(F.lit(_LOW_MASK))).cast("long")
    return numbered.withColumn(id_col, new_id).drop("_row", "_part", "_offset")


def rating_order() -> list[Column]:
    """The published order of ratings: user, movie (NULL last), time, value."""
    return [F.asc("user_id"), F.asc_nulls_last("movie_id"), F.asc("rated_at"), F.asc("rating")]
