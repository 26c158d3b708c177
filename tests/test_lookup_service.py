"""The paced lookup job with an in-process transport that sometimes fails."""

from __future__ import annotations

import json

import pytest

from reelhouse.sources import lookup_service
from reelhouse.sources.published import write_counted
from reelhouse.sources.lookup_service import fetch_responses, pending_requests, read_snapshot, run_lookup

CATALOG = "movie_id long, title string, genres string"


def flaky_service(title, year):
    """Made-up service: raises for 'Down', misses 'Nobody', answers a hit otherwise."""
    if title == "Down":
        raise ConnectionError("made-up outage")
    if title == "Nobody":
        return 200, json.dumps({"Response": "False", "Error": "Movie not found!"})
    return 200, json.dumps({"Title": title, "Year": str(year), "Director": "D", "Response": "True"})


def test_every_key_is_called_once_and_failures_are_stored(spark):
    requests = spark.createDataFrame([("A", 1999), ("Down", None), ("Nobody", 2001)], "req_title string, req_year int")
    rows = {r.req_title: r for r in fetch_responses(requests, flaky_service, partitions=2, rate_per_second=0).collect()}
    assert set(rows) == {"A", "Down", "Nobody"}
    assert rows["Down"].body is None and rows["Down"].http_status is None
    assert json.loads(rows["A"].body)["Response"] == "True" and rows["A"].req_year == 1999
    assert rows["Nobody"].http_status == 200 and rows["A"].fetched_at is not None


def test_resumed_lookup_calls_only_keys_without_a_hit(spark, tmp_path):
    # Made-up catalogue: two movies share one key; one key always fails.
    catalog = spark.createDataFrame([(1, "A (1999)", None), (2, "A (1999)", None), (3, "Down", None),
                                     (4, "Nobody (2001)", None)], CATALOG)
    snapshot = str(tmp_path / "snapshot")
    assert run_lookup(spark, catalog, snapshot, flaky_service, limit=None, partitions=2, rate_per_second=0) == 3
    pending = {(r.req_title, r.req_year) for r in pending_requests(catalog, read_snapshot(spark, snapshot)).collect()}
    assert pending == {("Down", None), ("Nobody", 2001)}
    assert run_lookup(spark, catalog, snapshot, flaky_service, limit=None, partitions=2, rate_per_second=0) == 2
    assert read_snapshot(spark, snapshot).count() == 5


def test_pacing_spreads_calls_over_time(spark):
    import time
    requests = spark.createDataFrame([(f"T{i}", 2000) for i in range(6)], "req_title string, req_year int")
    start = time.time()
    fetch_responses(requests, flaky_service, partitions=2, rate_per_second=20).collect()
    # Six calls at 20 per second overall take at least about 0.25 s of pauses.
    assert time.time() - start >= 0.25


def test_limited_runs_finish_the_catalogue_and_a_stop_loses_one_round(spark, tmp_path):
    # Made-up catalogue of thirty movies.
    catalog = spark.createDataFrame([(n, f"T{n} (2000)", None) for n in range(30)], CATALOG)
    snapshot = str(tmp_path / "snapshot")
    calls = [run_lookup(spark, catalog, snapshot, flaky_service, limit=20, partitions=2, rate_per_second=0)
             for _ in range(3)]
    assert calls == [20, 10, 0]

    stopped, rounds = str(tmp_path / "stopped"), []

    def stop_later(*args):
        rounds.append(args)
        if len(rounds) == 3:
            raise KeyboardInterrupt
        return write_counted(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lookup_service, "write_counted", stop_later)
        run_lookup(spark, catalog, stopped, flaky_service, partitions=2, rate_per_second=0, round_calls=5)
    kept = read_snapshot(spark, stopped).count()
    assert 0 < kept < 30
    assert run_lookup(spark, catalog, stopped, flaky_service, partitions=2, rate_per_second=0) == 30 - kept


def test_each_call_gets_the_earlier_answer_for_its_key(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "Oak (1999)", "x"), (2, "Elm", "x"), (3, "Ash (2001)", "x")], CATALOG)
    earlier = spark.createDataFrame([("Oak", 1999, "a"), ("Elm", None, "b"), ("Ash", 1999, "c")],
                                    "req_title string, req_year int, body string")
    run_lookup(spark, catalog, str(tmp_path), lambda title, year, body: (200, f"again {body}"), partitions=2,
               rate_per_second=0, round_calls=1, earlier=earlier)
    rows = {r.req_title: r.body for r in read_snapshot(spark, str(tmp_path)).collect()}
    assert rows == {"Oak": "again a", "Elm": "again b", "Ash": "again None"}


def test_a_fast_service_is_not_held_up_by_many_small_rounds(spark, tmp_path):
    # Made-up catalogue of sixty movies.
    catalog = spark.createDataFrame([(n, f"T{n} (2000)", None) for n in range(60)], CATALOG)
    calls = run_lookup(spark, catalog, str(tmp_path), lambda title, year: (200, title), partitions=2,
                       rate_per_second=0, round_calls=1)
    assert calls == read_snapshot(spark, str(tmp_path)).select("req_title").distinct().count() == 60
    assert len(list(tmp_path.glob("fetch-*"))) == 6
