"""The load: read, derive, enrich, normalize, validate and publish.

``run_load`` writes the four tables under a new run folder, validates what
was written, and publishes that folder only after every write succeeded and
every check passed.  A rejected or stopped load leaves the previous run as
the latest readable one.  Two loads with the same load time publish equal
tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import quality
from reelhouse.plans import load
from reelhouse.sources import published
from reelhouse.sources.lookup_service import read_snapshot, run_lookup
from reelhouse.sources.tables import CATALOG_TABLE, LOOKUP_TABLE, RATINGS_TABLE, Inputs, table_path

TABLE_ORDER = ("movies", "genres", "movie_genres", "ratings")


class LoadRejected(RuntimeError):
    """Validation failed; ``violations`` holds the failing report rows."""

    def __init__(self, violations: list[dict]):
        super().__init__(f"load rejected: {violations}")
        self.violations = violations


@dataclass
class LoadResult:
    run_id: str
    run_folder: str
    written: dict[str, int]
    read: dict[str, int]
    foreign_keys: list[dict] = field(default_factory=list)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        """table_name, row_count of the published tables."""
        return spark.createDataFrame([(t, self.written[t]) for t in TABLE_ORDER],
                                     "table_name string, row_count bigint")

    def stage_counts_frame(self, spark: SparkSession) -> DataFrame:
        """table_name, stage, row_count for the inputs read and the tables written."""
        rows = [(t, "read", n) for t, n in self.read.items()] + [(t, "written", self.written[t])
                                                                 for t in TABLE_ORDER]
        return spark.createDataFrame(rows, "table_name string, stage string, row_count bigint")


def _in_parallel(*steps):
    """Run independent Spark actions from threads, so their jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


def run_load(spark: SparkSession, inputs: Inputs, output_root: str, load_ts=None) -> LoadResult:
    """Write, validate and publish one full refresh; raises LoadRejected on bad input.

    The four tables are written into a new, unpublished run folder (the
    independent writes run concurrently), then validated as written: NULLs
    in required columns and repeated keys reject the load before anything
    is published, so readers keep seeing the previous run.  Orphan ratings
    are only reported.
    """
    ts = load.load_time(load_ts)
    run_id, run_folder = published.new_run_folder(output_root)
    ratings_table = published.BatchedTable(spark, f"{run_folder}/ratings")

    def write_movies():
        return published.write_counted(load.build_movies(inputs.catalog, inputs.lookup, ts), f"{run_folder}/movies", "movies")

    def write_genres_and_bridge():
        n_genres = published.write_counted(load.build_genres(inputs.catalog), f"{run_folder}/genres", "genres")
        bridge = load.build_movie_genres(inputs.catalog, spark.read.parquet(f"{run_folder}/genres"))
        return n_genres, published.write_counted(bridge, f"{run_folder}/movie_genres", "movie_genres")

    def write_ratings():
        return ratings_table.append("full", lambda first_id: load.build_ratings(inputs.ratings, ts, first_id))

    def count_inputs():
        # Counted apart from the writes: those may skip an input that cannot add rows.
        return {"catalog_movies": inputs.catalog.count(),
                "lookup_responses": inputs.lookup.count() if inputs.lookup is not None else 0}

    n_movies, (n_genres, n_bridge), n_ratings, read = _in_parallel(
        write_movies, write_genres_and_bridge, write_ratings, count_inputs)
    written = {"movies": n_movies, "genres": n_genres, "movie_genres": n_bridge, "ratings": n_ratings}

    tables = {"movies": spark.read.parquet(f"{run_folder}/movies"),
              "genres": spark.read.parquet(f"{run_folder}/genres"),
              "movie_genres": spark.read.parquet(f"{run_folder}/movie_genres"),
              "ratings": ratings_table.read(), "catalog_movies": inputs.catalog}
    not_null, unique, foreign = _in_parallel(
        lambda: quality.check_not_null(tables).collect(),
        lambda: quality.check_unique(tables).collect(),
        lambda: quality.check_foreign_keys(tables).collect())
    bad = [r.asDict() for r in not_null + unique if r["violation"]]
    if bad:
        raise LoadRejected(bad)

    # The ratings table has one row per feed row, so the rows written are the rows read.
    read["user_ratings"] = written["ratings"]
    published.publish(spark, output_root, run_id, run_folder, written)
    return LoadResult(run_id, run_folder, written, read, [r.asDict() for r in foreign])


def run_load_from_folder(spark: SparkSession, input_folder: str, output_root: str, load_ts=None,
                         with_lookup: bool = True) -> LoadResult:
    """Entry point: input folder with the three Parquet inputs, output root and load time."""
    return run_load(spark, Inputs.from_folder(spark, input_folder, with_lookup), output_root, load_ts)


def run_load_with_lookup(spark: SparkSession, catalog: str, ratings: str, fetch, snapshot_path: str,
                         output_root: str, load_ts=None, **options) -> LoadResult:
    """The whole run: read both inputs, look up every movie that has no stored hit, load and publish.

    ``fetch`` is the transport of ``run_lookup``; its responses are kept in
    ``snapshot_path``, so a rerun asks only for what is still missing.
    ``options`` are those of ``run_lookup``, such as pacing and earlier answers.
    """
    inputs = Inputs.from_paths(spark, catalog, ratings, None)
    run_lookup(spark, inputs.catalog, snapshot_path, fetch, **options)
    stored = read_snapshot(spark, snapshot_path)
    return run_load(spark, Inputs(inputs.catalog, inputs.ratings, stored), output_root, load_ts)


def main(argv: list[str] | None = None) -> None:
    import argparse

    from reelhouse.session import build_session

    parser = argparse.ArgumentParser(description="Publish the movies, genres, movie_genres and ratings tables.")
    parser.add_argument("output_root", help="folder under which runs are published")
    parser.add_argument("--inputs", help="folder holding catalog_movies, user_ratings, lookup_responses")
    parser.add_argument("--catalog", help="catalogue path, Parquet or .csv (overrides --inputs)")
    parser.add_argument("--ratings", help="ratings feed path, Parquet or .csv (overrides --inputs)")
    parser.add_argument("--lookup", help="lookup snapshot Parquet path (overrides --inputs)")
    parser.add_argument("--no-lookup", action="store_true", help="publish movies without enrichment")
    parser.add_argument("--load-ts", default=None, help="ISO time; default now (UTC)")
    args = parser.parse_args(argv)
    spark = build_session()
    folder = args.inputs

    def pick(explicit, name):
        if explicit:
            return explicit
        if not folder:
            parser.error(f"give --inputs or --{name}")
        return table_path(folder, {"catalog": CATALOG_TABLE, "ratings": RATINGS_TABLE, "lookup": LOOKUP_TABLE}[name])

    inputs = Inputs.from_paths(spark, pick(args.catalog, "catalog"), pick(args.ratings, "ratings"),
                               None if args.no_lookup else pick(args.lookup, "lookup"))
    result = run_load(spark, inputs, args.output_root,
                      dt.datetime.fromisoformat(args.load_ts) if args.load_ts else None)
    result.stage_counts_frame(spark).show(truncate=False)
    for reference in result.foreign_keys:
        print(f"orphans {reference['child']} -> {reference['parent']}: {reference['orphan_rows']} rows")
    print(f"published {result.run_folder}")


if __name__ == "__main__":
    main()
