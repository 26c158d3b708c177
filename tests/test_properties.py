"""Properties: ids and reports do not depend on partitioning or input order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.keys import dense_ids, rating_order
from reelhouse.plans import load, reports
from reelhouse.sources.tables import read_catalog, read_ratings


def test_dense_ids_equal_a_global_row_number(spark, sf001):
    feed = read_ratings(spark, sf001)
    expected = feed.withColumn("rating_id", F.row_number().over(Window.orderBy(*rating_order())).cast("long"))
    for parts in (1, 3, 17):
        got = dense_ids(feed.repartition(parts), rating_order(), "rating_id")
        cols = ["rating_id", "user_id", "movie_id", "rating", "rated_at"]
        assert got.select(*cols).exceptAll(expected.select(*cols)).isEmpty(), parts
        assert got.count() == expected.count()


def test_reports_do_not_depend_on_partitioning_or_order(spark, sf001):
    catalog, feed = read_catalog(spark, sf001), read_ratings(spark, sf001)
    base = load.report_tables(catalog, feed, None)
    shuffled = load.report_tables(catalog.repartition(5).orderBy(F.rand(3)),
                                  feed.repartition(11).orderBy(F.rand(4)), None)
    for report in (reports.top_genres, reports.ratings_by_year, reports.top_movies_with_genres,
                   reports.genre_year_ratings):
        a = [tuple(r) for r in report(base).collect()]
        b = [tuple(r) for r in report(shuffled).collect()]
        if report in (reports.genre_year_ratings,):
            a, b = sorted(a, key=str), sorted(b, key=str)
        assert a == b, report.__name__


def test_first_id_offsets_continue_numbering(spark):
    # Made-up rows, including exact repeats and a NULL movie.
    rows = [(2, 5, 3.0, 10), (1, None, 4.0, 5), (1, 7, 2.0, 9), (2, 5, 3.0, 10), (1, 7, 1.0, 9)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    got = [(r.rating_id, r.user_id, r.movie_id, r.rating) for r in
           dense_ids(df, rating_order(), "rating_id", 101).orderBy("rating_id").collect()]
    assert got == [(101, 1, 7, 1.0), (102, 1, 7, 2.0), (103, 1, None, 4.0), (104, 2, 5, 3.0), (105, 2, 5, 3.0)]
