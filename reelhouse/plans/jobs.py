"""Ready-to-run jobs: each takes a session and the folder holding the three
input tables (catalog_movies, user_ratings, lookup_responses as Parquet) and
returns the job's result as a lazy DataFrame.

Jobs that publish files write under a fresh folder below the session's
checkpoint root (``spark.checkpoint.dir``), which on a cluster is shared
storage every executor can reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import activity
from reelhouse.operators import approx as A
from reelhouse.operators import catalog as C
from reelhouse.operators import deliveries
from reelhouse.operators import history
from reelhouse.operators import minhash as MH
from reelhouse.operators import ml as ML
from reelhouse.operators import genres as G
from reelhouse.operators import lookup as L
from reelhouse.operators import lockstep
from reelhouse.operators import plots
from reelhouse.operators import quality
from reelhouse.operators import ratings as RT
from reelhouse.operators import similarity as S
from reelhouse.operators import spelling
from reelhouse.plans import etl, load, maintenance, reports
from reelhouse.plans import report_runner as report_runner_plan
from reelhouse.session import checkpoint_root, work_folder
from reelhouse.sources.published import VersionedTable, read_run_table, write_counted
from reelhouse.sources.tables import read_catalog, read_deliveries, read_lookup, read_ratings

# Load time used by the jobs below, so that their published audit columns are
# reproducible from run to run.
DEFAULT_LOAD_TS = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, folder: str, with_lookup: bool = True) -> load.ReportTables:
    return load.report_tables(read_catalog(spark, folder), read_ratings(spark, folder),
                              read_lookup(spark, folder) if with_lookup else None)


# ---- titles and genres -----------------------------------------------------

def parse_titles(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_titles(read_catalog(spark, folder)).drop("title")


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    return G.explode_genres(read_catalog(spark, folder))


def movie_genre_list(spark: SparkSession, folder: str) -> DataFrame:
    return G.movie_genre_list(G.genre_pairs(read_catalog(spark, folder)))


def genre_token_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_token_anomalies(read_catalog(spark, folder))


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_cooccurrence(read_catalog(spark, folder))


def title_year_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.title_year_collisions(read_catalog(spark, folder))


# ---- lookups and enrichment ------------------------------------------------

def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_requests(read_catalog(spark, folder), limit=50)


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_responses(read_lookup(spark, folder))


def enrich_movies(spark: SparkSession, folder: str) -> DataFrame:
    return L.enrich_movies(read_catalog(spark, folder), read_lookup(spark, folder))


def lookup_resume_pending(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_resume_pending(read_catalog(spark, folder), read_lookup(spark, folder))


def lookup_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_outcome_report(read_lookup(spark, folder))


def enrichment_coverage_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return L.enrichment_coverage_by_decade(read_catalog(spark, folder), read_lookup(spark, folder))


# ---- rating aggregates -----------------------------------------------------

def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return RT.movie_rating_stats(read_catalog(spark, folder), read_ratings(spark, folder))


def latest_rating_per_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    return RT.latest_rating_per_user_movie(read_ratings(spark, folder))


def duplicate_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    return RT.duplicate_ratings_report(read_ratings(spark, folder))


def orphan_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    return RT.orphan_ratings_report(read_catalog(spark, folder), read_ratings(spark, folder))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    return RT.unrated_movies(read_catalog(spark, folder), read_ratings(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return RT.user_activity_summary(read_ratings(spark, folder))


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return RT.movie_rating_histogram(read_catalog(spark, folder), read_ratings(spark, folder))


def rating_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return RT.rating_value_distribution(read_ratings(spark, folder))


def ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return RT.ratings_by_month(read_ratings(spark, folder))


# ---- reports -----------------------------------------------------------------

def top_movie(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_movie(_tables(spark, folder, with_lookup=False))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_genres(_tables(spark, folder, with_lookup=False))


def top_director(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_director(_tables(spark, folder))


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ratings_by_year(_tables(spark, folder, with_lookup=False))


def top_movies_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_movies_with_genres(_tables(spark, folder))


def ratings_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ratings_by_decade(_tables(spark, folder, with_lookup=False))


def enriched_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.enriched_preview(_tables(spark, folder))


def top_movie_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_movie_per_decade(_tables(spark, folder, with_lookup=False))


def genre_year_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_year_ratings(_tables(spark, folder, with_lookup=False))


def director_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.director_rating_summary(_tables(spark, folder))


def imdb_user_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.imdb_user_rating_gap(_tables(spark, folder))


def decade_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decade_genre_share(_tables(spark, folder, with_lookup=False))


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_genre_affinity(_tables(spark, folder, with_lookup=False))


# ---- load tables, validation and the full load -------------------------------

def _candidates(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    catalog = read_catalog(spark, folder)
    genres = load.build_genres(catalog)
    return {"movies": catalog, "catalog_movies": catalog, "genres": genres,
            "movie_genres": load.build_movie_genres(catalog, genres), "ratings": read_ratings(spark, folder)}


def response_cache_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the snapshot into a new stored cache, merge it again (a no-op), read the cache."""
    cache = work_folder(spark, "response-cache")
    snapshot = read_lookup(spark, folder)
    maintenance.merge_response_cache(spark, cache, snapshot)
    maintenance.merge_response_cache(spark, cache, snapshot)
    return VersionedTable(spark, cache).read()


def load_genres_table(spark: SparkSession, folder: str) -> DataFrame:
    path = work_folder(spark, "genres")
    write_counted(load.build_genres(read_catalog(spark, folder)), path, "genres")
    return spark.read.parquet(path)


def load_movie_genres_table(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_catalog(spark, folder)
    path = work_folder(spark, "movie_genres")
    write_counted(load.build_movie_genres(catalog, load.build_genres(catalog)), path, "movie_genres")
    return spark.read.parquet(path)


def load_movies_table(spark: SparkSession, folder: str) -> DataFrame:
    path = work_folder(spark, "movies")
    movies = load.build_movies(read_catalog(spark, folder), read_lookup(spark, folder), DEFAULT_LOAD_TS)
    write_counted(movies, path, "movies")
    return spark.read.parquet(path)


def load_ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    path = work_folder(spark, "ratings")
    write_counted(load.build_ratings(read_ratings(spark, folder), DEFAULT_LOAD_TS), path, "ratings")
    return spark.read.parquet(path)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_candidates(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    tables = _candidates(spark, folder)
    tables["ratings"] = load.build_ratings(tables["ratings"], DEFAULT_LOAD_TS)
    return quality.check_unique(tables)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_candidates(spark, folder))


def movie_etl_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    result = etl.run_load_from_folder(spark, folder, work_folder(spark, "load"), DEFAULT_LOAD_TS)
    return result.counts_frame(spark)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    result = etl.run_load_from_folder(spark, folder, work_folder(spark, "load"), DEFAULT_LOAD_TS)
    return result.stage_counts_frame(spark)


def movie_etl_without_lookup(spark: SparkSession, folder: str) -> DataFrame:
    result = etl.run_load_from_folder(spark, folder, work_folder(spark, "load"), DEFAULT_LOAD_TS,
                                      with_lookup=False)
    return read_run_table(spark, result.run_folder, "movies")


def report_runner(spark: SparkSession, folder: str) -> DataFrame:
    result = etl.run_load_from_folder(spark, folder, work_folder(spark, "load"), DEFAULT_LOAD_TS)
    return report_runner_plan.run_reports(spark, result.run_folder, work_folder(spark, "reports"))


# ---- approximate aggregates and sampling -------------------------------------

def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_raters(read_catalog(spark, folder), read_ratings(spark, folder))


def approx_median_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_catalog(spark, folder)
    return A.approx_median_by_genre(catalog, read_ratings(spark, folder), G.genre_pairs(catalog))


def approx_frequent_movies(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_frequent_movies(read_ratings(spark, folder))


def stratified_rating_sample(spark: SparkSession, folder: str) -> DataFrame:
    return A.stratified_rating_sample(read_catalog(spark, folder), read_ratings(spark, folder))


# ---- similarity --------------------------------------------------------------

def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return S.similar_movies(read_catalog(spark, folder), read_ratings(spark, folder))


def similar_movies_minhash(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return MH.similar_movies_minhash(read_catalog(spark, folder), read_ratings(spark, folder))


# ---- models ----------------------------------------------------------------------

def rating_baseline_biases(spark: SparkSession, folder: str) -> DataFrame:
    return ML.rating_baseline_biases(read_catalog(spark, folder), read_ratings(spark, folder))


def als_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return ML.als_recommendations(read_catalog(spark, folder), read_ratings(spark, folder),
                                  work_folder(spark, "als"))


def imdb_rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_catalog(spark, folder)
    movies = load.build_movies(catalog, read_lookup(spark, folder), DEFAULT_LOAD_TS)
    return ML.imdb_rating_regression(movies, read_ratings(spark, folder), G.genre_pairs(catalog))


def user_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ML.user_taste_clusters(read_ratings(spark, folder), G.genre_pairs(read_catalog(spark, folder)))


def rating_scale_check(spark: SparkSession, folder: str) -> DataFrame:
    return RT.rating_scale_check(read_ratings(spark, folder))


def rerating_changes(spark: SparkSession, folder: str) -> DataFrame:
    return RT.rerating_changes(read_ratings(spark, folder))


# ---- histories and deliveries ----------------------------------------------------

def plot_neighbours_unrated(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_catalog(spark, folder)
    enriched = L.enrich_movies(catalog, read_lookup(spark, folder))
    return plots.plot_neighbours_unrated(catalog, read_ratings(spark, folder), enriched)


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rating_sessions(read_ratings(spark, folder))


def rating_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rating_cohort_retention(read_ratings(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.arrival_lateness(read_deliveries(spark, folder))


def enrichment_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.enrichment_history(read_lookup(spark, folder))


def ratings_as_known_then(spark: SparkSession, folder: str) -> DataFrame:
    return history.ratings_as_known_then(read_catalog(spark, folder), read_ratings(spark, folder),
                                         read_lookup(spark, folder), read_deliveries(spark, folder))


def movie_reputation_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.movie_reputation_changes(read_ratings(spark, folder))


def lookup_second_titles(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_second_titles(read_catalog(spark, folder), read_lookup(spark, folder))


def box_office_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_catalog(spark, folder)
    return G.box_office_by_genre(G.genre_pairs(catalog), L.enrich_movies(catalog, read_lookup(spark, folder)))


def lookup_spelling_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.lookup_spelling_candidates(read_catalog(spark, folder), read_lookup(spark, folder))


def lockstep_rater_groups(spark: SparkSession, folder: str) -> DataFrame:
    return lockstep.lockstep_rater_groups(read_ratings(spark, folder))


def weekly_movie_charts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.weekly_movie_charts(read_catalog(spark, folder), read_ratings(spark, folder))
