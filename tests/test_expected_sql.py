"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from reelhouse.plans import expected_sql as X
from reelhouse.plans import jobs
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

_TS = jobs.DEFAULT_LOAD_TS.strftime("%Y-%m-%d %H:%M:%S+00")

# name -> (job, statement, ordered)
CASES = {
    "parse_titles": (jobs.parse_titles, X.PARSE_TITLES_SQL, False),
    "explode_genres": (jobs.explode_genres, X.EXPLODE_GENRES_SQL, False),
    "movie_genre_list": (jobs.movie_genre_list, X.MOVIE_GENRE_LIST_SQL, False),
    "genre_token_anomalies": (jobs.genre_token_anomalies, X.GENRE_TOKEN_ANOMALIES_SQL, False),
    "genre_cooccurrence": (jobs.genre_cooccurrence, X.GENRE_COOCCURRENCE_SQL, False),
    "title_year_collisions": (jobs.title_year_collisions, X.TITLE_YEAR_COLLISIONS_SQL, False),
    "lookup_requests": (jobs.lookup_requests, X.LOOKUP_REQUESTS_SQL, False),
    "parse_responses": (jobs.parse_responses, X.PARSE_RESPONSES_SQL, False),
    "enrich_movies": (jobs.enrich_movies, X.ENRICH_MOVIES_SQL, False),
    "lookup_resume_pending": (jobs.lookup_resume_pending, X.LOOKUP_RESUME_PENDING_SQL, False),
    "lookup_outcome_report": (jobs.lookup_outcome_report, X.LOOKUP_OUTCOME_REPORT_SQL, False),
    "enrichment_coverage_by_decade": (jobs.enrichment_coverage_by_decade, X.ENRICHMENT_COVERAGE_BY_DECADE_SQL, False),
    "movie_rating_stats": (jobs.movie_rating_stats, X.MOVIE_RATING_STATS_SQL, False),
    "latest_rating_per_user_movie": (jobs.latest_rating_per_user_movie, X.LATEST_RATING_PER_USER_MOVIE_SQL, False),
    "duplicate_ratings_report": (jobs.duplicate_ratings_report, X.DUPLICATE_RATINGS_REPORT_SQL, False),
    "orphan_ratings_report": (jobs.orphan_ratings_report, X.ORPHAN_RATINGS_REPORT_SQL, False),
    "unrated_movies": (jobs.unrated_movies, X.UNRATED_MOVIES_SQL, False),
    "user_activity_summary": (jobs.user_activity_summary, X.USER_ACTIVITY_SUMMARY_SQL, False),
    "movie_rating_histogram": (jobs.movie_rating_histogram, X.MOVIE_RATING_HISTOGRAM_SQL, False),
    "rating_value_distribution": (jobs.rating_value_distribution, X.RATING_VALUE_DISTRIBUTION_SQL, False),
    "ratings_by_month": (jobs.ratings_by_month, X.RATINGS_BY_MONTH_SQL, False),
    "top_movie": (jobs.top_movie, X.TOP_MOVIE_SQL, True),
    "top_genres": (jobs.top_genres, X.TOP_GENRES_SQL, True),
    "top_director": (jobs.top_director, X.TOP_DIRECTOR_SQL, True),
    "ratings_by_year": (jobs.ratings_by_year, X.RATINGS_BY_YEAR_SQL, True),
    "top_movies_with_genres": (jobs.top_movies_with_genres, X.TOP_MOVIES_WITH_GENRES_SQL, True),
    "ratings_by_decade": (jobs.ratings_by_decade, X.RATINGS_BY_DECADE_SQL, True),
    "enriched_preview": (jobs.enriched_preview, X.ENRICHED_PREVIEW_SQL, True),
    "top_movie_per_decade": (jobs.top_movie_per_decade, X.TOP_MOVIE_PER_DECADE_SQL, False),
    "genre_year_ratings": (jobs.genre_year_ratings, X.GENRE_YEAR_RATINGS_SQL, False),
    "director_rating_summary": (jobs.director_rating_summary, X.DIRECTOR_RATING_SUMMARY_SQL, False),
    "imdb_user_rating_gap": (jobs.imdb_user_rating_gap, X.IMDB_USER_RATING_GAP_SQL, False),
    "decade_genre_share": (jobs.decade_genre_share, X.DECADE_GENRE_SHARE_SQL, False),
    "user_genre_affinity": (jobs.user_genre_affinity, X.USER_GENRE_AFFINITY_SQL, False),
    "response_cache_latest": (jobs.response_cache_latest, X.RESPONSE_CACHE_LATEST_SQL, False),
    "load_genres_table": (jobs.load_genres_table, X.LOAD_GENRES_TABLE_SQL, False),
    "load_movie_genres_table": (jobs.load_movie_genres_table, X.LOAD_MOVIE_GENRES_TABLE_SQL, False),
    "load_movies_table": (jobs.load_movies_table, X.load_movies_table_sql(_TS), False),
    "load_ratings_table": (jobs.load_ratings_table, X.load_ratings_table_sql(_TS), False),
    "check_not_null": (jobs.check_not_null, X.CHECK_NOT_NULL_SQL, False),
    "check_unique": (jobs.check_unique, X.CHECK_UNIQUE_SQL, False),
    "check_foreign_keys": (jobs.check_foreign_keys, X.CHECK_FOREIGN_KEYS_SQL, False),
    "report_runner": (jobs.report_runner, X.REPORT_RUNNER_SQL, False),
    "rating_scale_check": (jobs.rating_scale_check, X.RATING_SCALE_CHECK_SQL, False),
    "rerating_changes": (jobs.rerating_changes, X.RERATING_CHANGES_SQL, False),
    "approx_frequent_movies": (jobs.approx_frequent_movies, X.FREQUENT_MOVIES_SQL, False),
    "approx_median_by_genre": (jobs.approx_median_by_genre, X.MEDIAN_BY_GENRE_SQL, False),
    "movie_etl_full_refresh": (jobs.movie_etl_full_refresh, X.MOVIE_ETL_FULL_REFRESH_SQL, False),
    "row_counts": (jobs.row_counts, X.ROW_COUNTS_SQL, False),
    "plot_neighbours_unrated": (jobs.plot_neighbours_unrated, X.PLOT_NEIGHBOURS_UNRATED_SQL, False),
    "rating_sessions": (jobs.rating_sessions, X.RATING_SESSIONS_SQL, False),
    "rating_cohort_retention": (jobs.rating_cohort_retention, X.RATING_COHORT_RETENTION_SQL, False),
    "arrival_lateness": (jobs.arrival_lateness, X.ARRIVAL_LATENESS_SQL, False),
    "enrichment_history": (jobs.enrichment_history, X.ENRICHMENT_HISTORY_SQL, False),
    "ratings_as_known_then": (jobs.ratings_as_known_then, X.RATINGS_AS_KNOWN_THEN_SQL, False),
    "movie_reputation_changes": (jobs.movie_reputation_changes, X.MOVIE_REPUTATION_CHANGES_SQL, False),
    "lookup_second_titles": (jobs.lookup_second_titles, X.LOOKUP_SECOND_TITLES_SQL, False),
    "box_office_by_genre": (jobs.box_office_by_genre, X.BOX_OFFICE_BY_GENRE_SQL, False),
    "lookup_spelling_candidates": (jobs.lookup_spelling_candidates, X.LOOKUP_SPELLING_CANDIDATES_SQL, False),
    "lockstep_rater_groups": (jobs.lockstep_rater_groups, X.LOCKSTEP_RATER_GROUPS_SQL, False),
    "weekly_movie_charts": (jobs.weekly_movie_charts, X.WEEKLY_MOVIE_CHARTS_SQL, False),
    "movie_etl_without_lookup": (jobs.movie_etl_without_lookup, X.movies_without_lookup_sql(_TS), False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, sf01, name):
    job, sql, ordered = CASES[name]
    assert_same(rows_of_spark(job(spark, sf01)), rows_of_duck(duck(sf01), sql), ordered, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    job, sql, ordered = CASES[name]
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql), ordered, name)
