"""Published runs: four Parquet tables under a run folder, made visible only
after every write succeeded.

Layout below an output root::

    runs/<run_id>/movies, genres, movie_genres   Parquet tables
    runs/<run_id>/ratings                          a batched table (below)
    runs/<run_id>/_published                       marker, written last
    _published/<run_id>                            one manifest row per run

A run without its marker was stopped or rejected and is never read; earlier
runs stay untouched and readable.  Nothing is ever deleted.

A *batched table* keeps each appended batch in its own folder and records a
commit row per batch once the batch's data is fully written.  Readers see
committed batches only, a rerun of a committed batch is a no-op, and a batch
stopped mid-write leaves only an uncommitted folder that is ignored.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas

RUNS = "runs"
MARKER = "_published"
COMMITS = "_commits"
BATCHES = "batches"


class RunNotPublished(RuntimeError):
    """The run folder was never fully published."""


def new_run_folder(output_root: str) -> tuple[str, str]:
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return run_id, os.path.join(output_root, RUNS, run_id)


def write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` as Parquet to a new ``path`` and return the rows written.

    The count is observed while writing, so it describes exactly the data
    that was written, without a second pass.
    """
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a path or glob names anything, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths a glob matches, sorted; empty when none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in found) if found is not None else []


# Fields read back from run markers and batch commits (explicit, so reading
# them needs no schema-inference pass).
MARKER_SCHEMA = "run_id string, run_folder string, published_at string"
COMMIT_SCHEMA = "batch_id string, folder string, first_id long, last_id long, rows long, committed_at string"


def _read_json_rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Rows of small JSON records (markers, commits); none when the path is absent."""
    if not path_matches(spark, path):
        return []
    return spark.read.schema(schema).json(path).collect()


def publish(spark: SparkSession, output_root: str, run_id: str, run_folder: str,
            counts: dict[str, int]) -> None:
    """Make a fully written run visible: marker in the run, then the root manifest."""
    record = Row(run_id=run_id, run_folder=run_folder,
                 published_at=dt.datetime.now(dt.timezone.utc).isoformat(),
                 **{f"rows_{k}": int(v) for k, v in counts.items()})
    frame = spark.createDataFrame([record])
    frame.coalesce(1).write.mode("errorifexists").json(os.path.join(run_folder, MARKER))
    frame.coalesce(1).write.mode("errorifexists").json(os.path.join(output_root, MARKER, run_id))


def is_published(spark: SparkSession, run_folder: str) -> bool:
    return bool(_read_json_rows(spark, os.path.join(run_folder, MARKER), MARKER_SCHEMA))


def latest_run(spark: SparkSession, output_root: str) -> str | None:
    """The folder of the most recently published run, or None."""
    rows = _read_json_rows(spark, os.path.join(output_root, MARKER, "*"), MARKER_SCHEMA)
    if not rows:
        return None
    return max(rows, key=lambda r: r["published_at"])["run_folder"]


def read_run_table(spark: SparkSession, run_folder: str, name: str) -> DataFrame:
    """One table of a published run; refuses runs that were not published."""
    if not is_published(spark, run_folder):
        raise RunNotPublished(run_folder)
    path = os.path.join(run_folder, name)
    if name == "ratings":
        return read_ratings_table(spark, path).select(*schemas.PUBLISHED_RATINGS.fieldNames())
    return VersionedTable(spark, path).read()


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    """A published ratings table with what deliveries brought since.

    Delivered rows carry their batch_id and row_no; both are NULL for others.
    """
    rows = BatchedTable(spark, path).read().withColumns({"batch_id": F.lit(None).cast("long"), "row_no": F.lit(None).cast("long")})
    delivered = delivered_rows(spark, path).read()
    return rows if delivered is None else rows.unionByName(delivered.select(*rows.columns))


def delivered_rows(spark: SparkSession, path: str) -> VersionedTable:
    """The delivered rows of the ratings table at ``path``, by batch_id and row_no."""
    return VersionedTable(spark, os.path.join(path, "delivered"))


class BatchedTable:
    """A Parquet table grown by idempotent, all-or-nothing batch appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Row]:
        """One commit row per batch (the earliest if a batch was ever committed twice)."""
        rows = _read_json_rows(self.spark, os.path.join(self.path, COMMITS, "*"), COMMIT_SCHEMA)
        first: dict[str, Row] = {}
        for r in sorted(rows, key=lambda r: r["committed_at"]):
            first.setdefault(r["batch_id"], r)
        return list(first.values())

    def last_id(self) -> int:
        return max((int(r["last_id"]) for r in self.commits()), default=0)

    def reserve_ids(self, name: str, count: int) -> int:
        """Set ``count`` ids aside for rows kept elsewhere and return the first; they are never given again."""
        first_id = self.last_id() + 1
        record = f"{name}-{uuid.uuid4().hex[:12]}"
        self._commit(record, record, "", first_id, first_id + count - 1, 0)
        return first_id

    def _commit(self, record_name: str, batch_id: str, folder: str, first_id: int, last_id: int, rows: int) -> None:
        record = Row(batch_id=batch_id, folder=folder, first_id=first_id, last_id=last_id, rows=rows,
                     committed_at=dt.datetime.now(dt.timezone.utc).isoformat())
        (self.spark.createDataFrame([record]).coalesce(1).write.mode("errorifexists")
         .json(os.path.join(self.path, COMMITS, record_name)))

    def read(self) -> DataFrame:
        folders = [r["folder"] for r in self.commits() if int(r["rows"]) > 0]
        if not folders:
            return self.spark.createDataFrame([], schemas.PUBLISHED_RATINGS)
        return self.spark.read.parquet(*folders)

    def append(self, batch_id: str, build) -> int:
        """Append the rows ``build(first_id)`` returns as batch ``batch_id``.

        Returns the rows added: 0 when the batch was already committed.
        """
        if any(r["batch_id"] == batch_id for r in self.commits()):
            return 0
        first_id = self.last_id() + 1
        attempt = uuid.uuid4().hex[:12]
        folder = os.path.join(self.path, BATCHES, f"{batch_id}-{attempt}")
        rows = write_counted(build(first_id), folder, batch_id)
        self._commit(f"{batch_id}-{attempt}", batch_id, folder, first_id, first_id + rows - 1, rows)
        return rows


class VersionedTable:
    """A table changed by merges that write only the rows they change.

    Merge n writes its rows to ``<path>.versions/v=<n>-<attempt>``, each with
    its key, and is visible once that write completed (``_SUCCESS``).  Readers
    take the newest row of every changed key and all other rows from the base
    folder at ``<path>``, if there is one.  Nothing written is ever touched,
    so a stopped merge leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.versions_root = self.path + ".versions"

    def _complete(self) -> dict[int, str]:
        """The folder of every completed merge, by number."""
        done = glob_paths(self.spark, os.path.join(self.versions_root, "v=*", "_SUCCESS"))
        folders = [p.rsplit("/", 1)[0] for p in done]
        return {int(f.rsplit("v=", 1)[1].split("-")[0]): f for f in folders}

    def read(self, schema=None) -> DataFrame | None:
        """The current rows; without any, an empty frame of ``schema`` or else None."""
        merges = self._complete()
        base = (self.spark.read.parquet(self.path)
                if path_matches(self.spark, os.path.join(self.path, "_SUCCESS")) else None)
        if not merges:
            return base if base is not None or schema is None else self.spark.createDataFrame([], schema)
        changes = self.spark.read.parquet(*merges.values())
        newest = changes.groupBy("key").agg(F.max_by("row", "version").alias("row"))
        if base is None:
            return newest.select("row.*")
        same = [base[k].eqNullSafe(newest["key"][k]) for k in changes.schema["key"].dataType.names]
        return base.join(newest, reduce(and_, same), "left_anti").unionByName(newest.select("row.*"))

    def last_merge(self) -> int:
        """The number of the last completed merge, 0 without any."""
        return max(self._complete(), default=0)

    def changes(self, after: int) -> DataFrame | None:
        """(version, row, before) of every row changed by merges after number ``after``; None without any."""
        folders = [folder for number, folder in self._complete().items() if number > after]
        return self.spark.read.parquet(*folders).select("version", "row", "before") if folders else None

    def merge(self, changed: DataFrame, keys: list[str], before: str | None = None) -> bool:
        """Add or replace the rows of ``changed``, one per key; returns whether there were any.

        ``before`` may name a column holding the row that is replaced, as a
        struct.  It is kept for ``changes`` and is not part of the row.
        """
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if changed.isEmpty():
                return False
            number = max(self._complete(), default=0) + 1
            folder = os.path.join(self.versions_root, f"v={number:08d}-{uuid.uuid4().hex[:8]}")
            row = F.struct(*[F.col(f"`{c}`") for c in changed.columns if c != before])
            changed.select(F.lit(number).alias("version"), F.struct(*keys).alias("key"), row.alias("row"),
                           *([F.col(before).alias("before")] if before else [])).write.mode("errorifexists").parquet(folder)
            return True
        finally:
            changed.unpersist()
