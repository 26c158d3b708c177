"""Hand-written edge cases on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import responses as R
from reelhouse.operators import genres as G
from reelhouse.operators.catalog import parse_titles
from reelhouse.plans import load, reports
from reelhouse.sources import csv

CATALOG = "movie_id long, title string, genres string"
FEED = "user_id long, movie_id long, rating double, rated_at long"


@pytest.mark.parametrize("title, year, clean, decade", [
    ("Alpha (1995)", 1995, "Alpha", 1990),
    ("Beta (1999) ", 1999, "Beta", 1990),
    ("Tab (2001)\t", 2001, "Tab", 2000),
    ("Wide (2002)　", 2002, "Wide", 2000),
    ("Gamma", None, "Gamma", None),
    ("1984 (1956)", 1956, "1984", 1950),
    ("Delta (Le Delta) (2001)", 2001, "Delta (Le Delta)", 2000),
    ("A (1999) (2001)", 2001, "A (1999)", 2000),
    ("Series (2006–2007)", None, "Series (2006–2007)", None),
    ("(1999) Odd", None, "(1999) Odd", None),
    ("(2000)", 2000, "", 2000),
    ("  Padded (1980)  ", 1980, "Padded", 1980),
])
def test_title_parsing(spark, title, year, clean, decade):
    row = parse_titles(spark.createDataFrame([(1, title, None)], CATALOG)).first()
    assert (row.release_year, row.clean_title, row.decade) == (year, clean, decade)


@pytest.mark.parametrize("genres, names", [
    ("A|B", ["A", "B"]),
    (" A |\tB", ["A", "B"]),
    ("A||B", ["A", "", "B"]),
    ("Drama|", ["Drama", ""]),
    ("a|A", ["a", "A"]),
    ("(unlisted)", ["(unlisted)"]),
    ("Solo", ["Solo"]),
    (None, []),
])
def test_genre_tokens(spark, genres, names):
    rows = G.explode_genres(spark.createDataFrame([(1, "X", genres)], CATALOG)).orderBy("position").collect()
    assert [r.genre_name for r in rows] == names
    assert [r.position for r in rows] == list(range(1, len(names) + 1))


def test_genre_ids_are_dense_in_binary_order(spark):
    catalog = spark.createDataFrame([(1, "X", "b|B"), (2, "Y", "a| b"), (3, "Z", None)], CATALOG)
    dim = {r.genre_name: r.genre_id for r in load.build_genres(catalog).collect()}
    assert dim == {"B": 1, "a": 2, "b": 3}


# Made-up response bodies, including deliberately broken ones (HTML, truncated, trailing text).
@pytest.mark.parametrize("body, outcome, director, rating", [
    ('{"Response":"True","Director":"A, B","imdbRating":"8.3"}', "hit", "A, B", 8.3),
    ('{"Response":"True","Director":"N/A","imdbRating":"N/A"}', "hit", "N/A", None),
    ('{"Response":"True","imdbRating":"8.3d"}', "hit", None, None),
    ('{"Response":"True","imdbRating":""}', "hit", None, None),
    ('{"Response":"True","imdbRating":"7,3"}', "hit", None, None),
    ('{"Response":"True","imdbRating":"7.3/10"}', "hit", None, None),
    ('{"Response":"True","imdbRating":"nan"}', "hit", None, None),
    ('{"Response":"True","imdbRating":" 7.5 "}', "hit", None, 7.5),
    ('{"Response":"True","imdbRating":"1e1"}', "hit", None, 10.0),
    ('{"Response":"True","Director":"N/A "}', "hit", "N/A ", None),
    ('{"Response":"True","Director":"caf\\u00e9"}', "hit", "café", None),
    ('{"Response":"False"}', "miss", None, None),
    ('{"Response":true}', "miss", None, None),
    ('<html><head><title>503</title></head></html>', "not_json", None, None),
    ('{"Title":"Trunc', "not_json", None, None),
    ('{"Response":"True"} trailing', "not_json", None, None),
    ("[1]", "not_json", None, None),
    (None, "failed", None, None),
])
def test_payloads(spark, body, outcome, director, rating):
    df = spark.createDataFrame([(body,)], "body string").withColumn("p", R.parse_payload("body"))
    row = df.select(R.outcome(F.col("body"), F.col("p")).alias("o"),
                    *R.enrichment_columns(F.col("p"))).first()
    assert row.o == outcome
    if outcome == "hit":
        assert (row.director, row.imdb_rating) == (director, rating)


def test_catalogue_csv_keeps_every_character(spark, tmp_path):
    # Made-up catalogue rows with quotes, commas, edge whitespace and a title that reads "NA".
    rows = [(1, 'A "B", The (1999)', "X|Y"), (2, "NA", None), (3, " Lead (2000)\t", ""),
            (4, "Wide　(2001)　", "Drama|"), (5, "東京 (1999)", "Anime")]
    catalog = spark.createDataFrame(rows, CATALOG)
    path = str(tmp_path / "movies")
    csv.write_catalog_csv(catalog, path)
    back = sorted(tuple(r) for r in csv.scan_movies_csv(spark, path).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_malformed_id_fails_the_read(spark, tmp_path):
    path = tmp_path / "movies.csv"
    # Made-up export with a non-numeric id on the last line.
    path.write_text('movieId,title,genres\n1,"A ""B"", The (1999)",X|Y\n2,NA,\nx,Bad,Z\n', encoding="utf-8")
    df = csv.scan_movies_csv(spark, str(path))
    with pytest.raises(Exception):
        df.collect()
    good = tmp_path / "good.csv"
    good.write_text('movieId,title,genres\n1,"A ""B"", The (1999)",X|Y\n2,NA,\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in csv.scan_movies_csv(spark, str(good)).collect())
    assert rows == [(1, 'A "B", The (1999)', "X|Y"), (2, "NA", None)]


def _tables(spark, movies, feed):
    catalog = spark.createDataFrame(movies, CATALOG)
    ratings = spark.createDataFrame(feed, FEED)
    return load.report_tables(catalog, ratings, None)


def test_minimum_counts_are_inclusive_and_ties_go_to_the_lower_id(spark):
    # Movie 1: 9 ratings of 5.0; movie 2: 10 of 4.0; movie 3: 10 of 4.0 (tie, higher id).
    feed = [(u, 1, 5.0, u) for u in range(9)] + [(u, 2, 4.0, u) for u in range(10)]
    feed += [(u, 3, 4.0, u) for u in range(10)] + [(1, None, 5.0, 1), (1, 99, 5.0, 1)]
    t = _tables(spark, [(1, "One (2000)", "A"), (2, "Two (2000)", "A"), (3, "Three (2000)", "B")], feed)
    assert [tuple(r) for r in reports.top_movie(t).collect()] == [("Two (2000)", 4.0, 10)]


def test_rounding_is_half_up_on_the_shortest_decimal(spark):
    # 20 ratings summing to 20.5: mean 1.025 shows as 1.03.
    feed = [(u, 1, 1.0, u) for u in range(19)] + [(19, 1, 1.5, 19)]
    t = _tables(spark, [(1, "One (2000)", "A")], feed)
    assert reports.top_movie(t).first().average_rating == 1.03


def test_ranking_uses_the_unrounded_mean(spark):
    # Means 4.25 + 1/1000 and 4.25 + 4/1000 both show as 4.25; the second ranks first.
    a = [(u, 1, 4.0, u) for u in range(750)] + [(u, 1, 5.0, u) for u in range(750, 1000)]
    a += [(1000, 1, 5.0, 1000)] + [(1001, 1, 4.0, 1001)]
    b = [(u, 2, 4.0, u) for u in range(746)] + [(u, 2, 5.0, u) for u in range(746, 1000)]
    t = _tables(spark, [(1, "One (2000)", "A"), (2, "Two (2000)", "A")], a + b)
    rows = reports.top_movie(t, k=2).collect()
    assert [r.title for r in rows] == ["Two (2000)", "One (2000)"]
    assert [r.average_rating for r in rows] == [4.25, 4.25]


def test_preview_appends_even_to_short_text_and_keeps_null(spark):
    from reelhouse.functions.text import preview
    df = spark.createDataFrame([("ten chars.",), (None,), ("x" * 60,)], "plot string")
    got = [r.p for r in df.select(preview("plot", 50).alias("p")).collect()]
    assert got == ["ten chars....", None, "x" * 50 + "..."]


def test_lookup_requests_keep_null_years_apart(spark):
    from reelhouse.operators.lookup import lookup_requests
    catalog = spark.createDataFrame([(1, "X", None), (2, "X (1999)", None), (3, "X (1999)", None),
                                     (4, "Y (2000)", None)], CATALOG)
    got = sorted(((r.req_title, r.req_year) for r in lookup_requests(catalog, limit=3).collect()), key=str)
    assert got == sorted([("X", None), ("X", 1999)], key=str)


def test_enrichment_never_multiplies_movies(spark):
    from reelhouse.operators.lookup import enrich_movies
    catalog = spark.createDataFrame([(1, "X (1999)", None), (2, "X (1999)", None), (3, "Z", None)], CATALOG)
    t0, t1 = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1)
    # Made-up snapshot: an old hit, a newer hit and a later miss for one key.
    lookup = spark.createDataFrame([
        ("X", 1999, '{"Response":"True","Director":"Old"}', 200, t0),
        ("X", 1999, '{"Response":"True","Director":"New","imdbRating":"7.1"}', 200, t1),
        ("X", 1999, '{"Response":"False"}', 200, t1 + dt.timedelta(days=1)),
        ("Z", None, None, None, t0)], "req_title string, req_year int, body string, http_status int, fetched_at timestamp")
    got = {r.movie_id: (r.director, r.imdb_rating) for r in enrich_movies(catalog, lookup).collect()}
    assert got == {1: ("New", 7.1), 2: ("New", 7.1), 3: (None, None)}


def test_cooccurrence_pairs_each_name_once_per_movie(spark):
    # Made-up catalogue: movie 1 lists Drama twice (and padded), movie 2 has a lone genre.
    catalog = spark.createDataFrame([(1, "X", "Drama|Comedy| Drama|"), (2, "Y", "Drama"), (3, "Z", None)], CATALOG)
    got = {(r.genre_a, r.genre_b): r.movies for r in G.genre_cooccurrence(catalog).collect()}
    assert got == {("", "Comedy"): 1, ("", "Drama"): 1, ("Comedy", "Drama"): 1}


def test_title_collisions_treat_a_missing_year_as_a_key(spark):
    from reelhouse.operators.catalog import title_year_collisions
    catalog = spark.createDataFrame([(3, "Same", None), (1, " Same", None), (2, "Same (1999)", None),
                                     (4, "same", None), (5, "Same (1999)\t", None)], CATALOG)
    got = {(r.clean_title, r.release_year): (r.movie_count, list(r.movie_ids))
           for r in title_year_collisions(catalog).collect()}
    assert got == {("Same", None): (2, [1, 3]), ("Same", 1999): (2, [2, 5])}
