"""Calls to the external movie-metadata service, run as a Spark job.

Each request key becomes one call of a caller-supplied ``fetch(title, year)``
returning ``(http_status, body)``.  Any exception becomes a stored failure
(NULL status and body): no call can fail the job.  Calls are paced per task so
that all tasks together stay under ``rate_per_second``.  Responses are
appended to a snapshot folder and never overwrite it, so a stopped lookup can
be resumed with only the keys that still lack a hit.

Spark may evaluate a plan more than once; the responses are therefore written
once and read back, never recomputed (a retried task may still repeat its
calls).  The transport must be importable on the executors.

A transport that needs earlier answers, to revalidate or repeat them, gets the
one for its key as a third argument.  They are joined to the keys in Spark, so
no process ever holds more than the answers of its own calls.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.lookup import KEY, key_match, key_summary, lookup_requests
from reelhouse.sources.published import path_matches, write_counted
from reelhouse.functions.shipping import ship_by_value
from reelhouse.session import materialize

ship_by_value(__name__)

Fetch = Callable[..., "tuple[int | None, str | None]"]
EARLIER = "earlier_body"
# A round that took less is followed by one of twice its size.
ROUND_SECONDS = 60.0

_RESPONSE_ARROW = pa.schema([("req_title", pa.string()), ("req_year", pa.int32()), ("body", pa.string()),
                             ("http_status", pa.int32()), ("fetched_at", pa.timestamp("us", tz="UTC"))])


def _caller(fetch: Fetch, pause_seconds: float):
    def call_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            out = {name: [] for name in _RESPONSE_ARROW.names}
            for title, year, *earlier in zip(*columns):
                try:
                    status, body = fetch(title, year, *earlier)
                except Exception:
                    status, body = None, None
                out["req_title"].append(title)
                out["req_year"].append(year)
                out["body"].append(body)
                out["http_status"].append(status)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc))
                if pause_seconds > 0:
                    time.sleep(pause_seconds)
            yield pa.RecordBatch.from_pydict(out, schema=_RESPONSE_ARROW)
    return call_batches


def fetch_responses(requests: DataFrame, fetch: Fetch, partitions: int = 8,
                    rate_per_second: float = 10.0) -> DataFrame:
    """req_title, req_year, body, http_status, fetched_at: one call per request row.

    ``partitions`` tasks call concurrently, each pausing ``partitions /
    rate_per_second`` seconds after every call.  A column ``earlier_body`` of
    the requests is passed to ``fetch`` too.
    """
    pause = partitions / rate_per_second if rate_per_second > 0 else 0.0
    keyed = requests.select(*KEY, *[c for c in requests.columns if c == EARLIER]).repartition(partitions, *KEY)
    return keyed.mapInArrow(_caller(fetch, pause), schemas.LOOKUP)


def pending_requests(catalog: DataFrame, snapshot: DataFrame | None, limit: int | None = None) -> DataFrame:
    """Request keys of all movies that have no hit in the snapshot yet, or the first ``limit`` of them."""
    keys = lookup_requests(catalog, None).select(*KEY)
    if snapshot is not None:
        keys = _without_hits(keys, snapshot)
    return keys if limit is None else keys.orderBy(*KEY).limit(limit)


def _without_hits(keys: DataFrame, snapshot: DataFrame) -> DataFrame:
    done = key_summary(snapshot).where("has_hit").select(F.col("req_title").alias("_t"),
                                                         F.col("req_year").alias("_y"))
    return keys.join(done, key_match(keys, done, KEY, ("_t", "_y")), "left_anti")


def _with_earlier(keys: DataFrame, earlier: DataFrame) -> DataFrame:
    found = earlier.select(F.col("req_title").alias("_t"), F.col("req_year").alias("_y"), F.col("body").alias(EARLIER))
    return keys.join(found, key_match(keys, found, KEY, ("_t", "_y")), "left").select(*KEY, EARLIER)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The snapshot stored under ``path`` (all fetch folders), or None if empty."""
    if not path_matches(spark, os.path.join(path, "fetch-*")):
        return None
    return spark.read.schema(schemas.LOOKUP).parquet(os.path.join(path, "fetch-*"))


def run_lookup(spark: SparkSession, catalog: DataFrame, snapshot_path: str, fetch: Fetch,
               limit: int | None = None, partitions: int = 8, rate_per_second: float = 10.0,
               round_calls: int = 1000, earlier: DataFrame | None = None) -> int:
    """Look up every pending key once and append the responses to the snapshot.

    Calls are made in rounds, and each round's responses are stored before the
    next begins, so a stop loses one round at most.  The first has about
    ``round_calls`` calls; rounds grow while they take less than
    ``ROUND_SECONDS``, so that a fast service is not held up by many small
    ones.  Returns the number of calls made.  Rerunning after a stop calls only
    the keys that still have no hit.

    ``earlier`` has at most one ``body`` per key; ``fetch`` gets it, or None,
    as its third argument.
    """
    pending = materialize(pending_requests(catalog, read_snapshot(spark, snapshot_path), limit), "pending-lookups")
    shares = -(-pending.count() // round_calls)
    share = F.pmod(F.xxhash64(*KEY), F.lit(max(shares, 1)))
    if earlier is None:
        pending = pending.withColumn("share", share)
    else:
        # The rows of a share lie together, so that each round reads little more than its own answers.
        answered = _with_earlier(pending, earlier).withColumn("share", share)
        pending = materialize(answered.repartition("share").sortWithinPartitions("share"), "earlier-answers")
    calls, done, size = 0, 0, 1
    while done < shares:
        began = time.monotonic()
        due = pending.where((F.col("share") >= done) & (F.col("share") < done + size))
        responses = fetch_responses(due, fetch, partitions, rate_per_second)
        calls += write_counted(responses, os.path.join(snapshot_path, f"fetch-{uuid.uuid4().hex[:12]}"), "lookup")
        done += size
        if time.monotonic() - began < ROUND_SECONDS:
            size *= 2
    return calls
