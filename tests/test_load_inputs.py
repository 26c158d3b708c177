"""Loads from unusual inputs: empty or missing lookups, lookups stored in rounds, CSV exports, bad JSON."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import responses
from reelhouse.plans.etl import LoadRejected, run_load, run_load_with_lookup
from reelhouse.plans.report_runner import movie_overview
from reelhouse.sources import csv
from reelhouse.sources.tables import Inputs

# Made-up movies and ratings; one title ends in a line break.
MOVIES = [(1, "Harbor, The (1999)\n", "Drama|Comedy"), (2, " Lead (2000)\t", None), (3, 'A "B" (2001)', "Drama")]
RATINGS = [(7, 1, 4.0, 1000), (7, 2, 3.5, 1001), (8, 1, 5.0, 1002)]
HIT = json.dumps({"Response": "True", "Director": "D", "imdbRating": "7.5"})
MISS = json.dumps({"Response": "False"})


def inputs(spark, lookups, movies=MOVIES):
    rows = [(title, year, body, 200, None) for title, year, body in lookups]
    return Inputs(spark.createDataFrame(movies, schemas.CATALOG), spark.createDataFrame(RATINGS, schemas.RATINGS),
                  spark.createDataFrame(rows, schemas.LOOKUP).withColumn("fetched_at", F.current_timestamp()))


@pytest.mark.parametrize("lookups", [[], [("Harbor, The", 1999, MISS)], [("Harbor, The", 1999, None)]])
def test_a_load_needs_no_hit(spark, tmp_path, lookups):
    result = run_load(spark, inputs(spark, lookups), str(tmp_path))
    assert result.read == {"catalog_movies": 3, "lookup_responses": len(lookups), "user_ratings": 3}
    assert result.written["movies"] == 3


def test_a_repeated_movie_is_counted_once_for_each_row(spark, tmp_path):
    with pytest.raises(LoadRejected) as rejected:
        run_load(spark, inputs(spark, [("Harbor, The", 1999, HIT)], [*MOVIES, MOVIES[0]]), str(tmp_path))
    found = [v for v in rejected.value.violations if v.get("table_name") == "movies"]
    assert found and 4 in found[0].values() and 1 in found[0].values()


def test_csv_files_are_looked_up_and_loaded_in_one_run(spark, tmp_path):
    csv.write_catalog_csv(spark.createDataFrame(MOVIES, schemas.CATALOG), f"{tmp_path}/movies.csv")
    csv.write_ratings_csv(spark.createDataFrame(RATINGS, schemas.RATINGS), f"{tmp_path}/ratings.csv")
    result = run_load_with_lookup(
        spark, f"{tmp_path}/movies.csv", f"{tmp_path}/ratings.csv",
        lambda title, year: (200, HIT if title == "Harbor, The" else MISS), f"{tmp_path}/lookups",
        f"{tmp_path}/published", rate_per_second=0)
    rows = {r.movie_id: r for r in movie_overview(spark, result.run_folder).collect()}
    assert {n: r.title for n, r in rows.items()} == {n: title for n, title, _ in MOVIES}
    assert (rows[1].director, rows[1].imdb_rating, rows[1].genres, rows[1].ratings) == ("D", 7.5, "Comedy, Drama", 2)
    assert (rows[2].director, rows[2].genres, rows[2].release_year, rows[3].ratings) == (None, None, 2000, 0)


@pytest.mark.parametrize("body, whole", [
    ('{"Response":"True"}', True), (' {"Response":"True", "a":{"b":[1]}} ', True),
    ('{"Response":"True"}}', False), ('{"Response":"True"}{"a":1}', False), ('{"Response":"True"} x }', False),
    ("{'Response':'True'}", False), ('{"Response":"True"},"c":{}', False), ('{"Response":"Tr', False)])
def test_only_one_complete_object_is_a_hit(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(
        responses.is_hit("body", responses.parse_payload("body")).alias("hit")).first()
    assert row.hit == whole
