"""Run every report over one published run and write each result to its own folder."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.genres import movie_genre_list
from reelhouse.plans import reports
from reelhouse.plans.load import ReportTables
from reelhouse.sources.published import read_run_table, write_counted

# The reports, with their default parameters.  Each result is bounded (top-k,
# one row per year or decade, a preview), so it is written as one file.
REPORTS = {
    "top_movie": reports.top_movie,
    "top_genres": reports.top_genres,
    "top_director": reports.top_director,
    "ratings_by_year": reports.ratings_by_year,
    "top_movies_with_genres": reports.top_movies_with_genres,
    "ratings_by_decade": reports.ratings_by_decade,
    "enriched_preview": reports.enriched_preview,
}


def run_tables(spark: SparkSession, run_folder: str) -> ReportTables:
    """The four tables of a published run; raises RunNotPublished otherwise."""
    return ReportTables(*(read_run_table(spark, run_folder, name)
                          for name in ("movies", "genres", "movie_genres", "ratings")))


def movie_overview(spark: SparkSession, run_folder: str) -> DataFrame:
    """One row per published movie with its director, external rating, genre list and number of ratings."""
    tables = run_tables(spark, run_folder)
    names = tables.movie_genres.join(tables.genres, "genre_id").select("movie_id", "genre_name")
    ratings = tables.ratings.groupBy("movie_id").agg(F.count("*").alias("ratings"))
    return (tables.movies.join(movie_genre_list(names), "movie_id", "left").join(ratings, "movie_id", "left")
            .select("movie_id", "title", "release_year", "decade", "imdb_id", "director", "imdb_rating", "genres",
                    F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings")))


def run_reports(spark: SparkSession, run_folder: str, output_folder: str, concurrency: int = 4) -> DataFrame:
    """report_name, row_count after writing each report under ``output_folder``.

    The reports are independent Spark jobs; up to ``concurrency`` of them are
    submitted at once so that their stages share the cluster.
    """
    tables = run_tables(spark, run_folder)

    def write(item):
        name, report = item
        return name, write_counted(report(tables).coalesce(1), os.path.join(output_folder, name), name)

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        counts = list(pool.map(write, REPORTS.items()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def main(argv: list[str] | None = None) -> None:
    import argparse

    from reelhouse.session import build_session

    parser = argparse.ArgumentParser(description="Run every report over one published run.")
    parser.add_argument("run_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args(argv)
    spark = build_session()
    run_reports(spark, args.run_folder, args.output_folder).show(truncate=False)


if __name__ == "__main__":
    main()
