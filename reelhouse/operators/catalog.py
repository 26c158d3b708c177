"""Catalogue-level derivations: parsed titles and title collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import titles


def parse_titles(catalog: DataFrame) -> DataFrame:
    """movie_id, title, release_year, clean_title, decade for every catalogue row."""
    year = titles.release_year("title")
    return catalog.select(
        "movie_id", "title",
        year.alias("release_year"),
        titles.clean_title("title").alias("clean_title"),
        titles.decade(year).alias("decade"),
    )


def title_year_collisions(catalog: DataFrame) -> DataFrame:
    """Keys (clean_title, release_year) that two or more movies share.

    A NULL year is a key value of its own.  The id list of a key is collected
    only for keys with more than one movie; a key's movies are the catalogue
    rows with that exact title text, so the list is bounded by true duplicates.
    """
    keyed = parse_titles(catalog)
    return (keyed.groupBy("clean_title", "release_year")
            .agg(F.count("*").alias("movie_count"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("movie_count") >= 2))
