"""CSV exports of the catalogue and the ratings feed.

The reader takes an explicit schema and fails on a malformed row instead of
turning it into NULLs.  Only an unquoted empty field is NULL: a quoted empty
field ("") is the empty string and the text 'NA' stays text.  Blanks, tabs and U+3000 at
the edges of a field survive, because white-space trimming is switched off
on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# The reader's NULL marker.  Only an unquoted empty field becomes this marker
# inside the parser, so it reads as NULL while a quoted "" stays the empty
# string; the control character never occurs in catalogue text.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header and ``schema``; a malformed row fails the read.

    ``multi_line`` allows quoted line breaks, but a file is then read by one
    task; switch it off for large files that hold none.
    """
    return (spark.read.options(**_COMMON).option("mode", "FAILFAST").option("enforceSchema", "false")
            .option("nullValue", _READ_NULL)
            .option("multiLine", str(multi_line).lower()).schema(schema).csv(path))


def scan_movies_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """movieId, title, genres from a catalogue CSV export."""
    return read_csv(spark, path, schemas.CATALOG_CSV, multi_line)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """userId, movieId, rating, timestamp from a ratings CSV export."""
    return read_csv(spark, path, schemas.RATINGS_CSV, multi_line=False)  # numbers only


def _csv_field(name: str) -> Column:
    """A text field, quoted where it could be misread; NULL is an empty field."""
    value = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = (value == "") | value.rlike(r'(?U)^\s|\s$|[",\r\n]')
    return F.when(value.isNull(), "").when(needs_quotes, quoted).otherwise(value)


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Export the catalogue as one file with header movieId,title,genres.

    Fields with outer white space are quoted too, which Spark's CSV writer
    does not do, so that readers that trim bare fields lose nothing.
    """
    fields = F.concat_ws(",", *[_csv_field(c) for c in ("movie_id", "title", "genres")])
    header = catalog.sparkSession.range(1).select(F.lit("movieId,title,genres").alias("value"))
    header.union(catalog.select(fields)).coalesce(1).write.text(path)


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Export the feed with header userId,movieId,rating,timestamp."""
    ratings.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating",
                   F.col("rated_at").alias("timestamp")).write.options(**_COMMON).csv(path)
