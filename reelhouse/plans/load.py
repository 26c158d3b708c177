"""Builders of the four published tables from the raw inputs.

* movies: one row per catalogue row, with parsed year and decade, the six
  enrichment fields of the newest stored hit for its key, and audit times.
* genres: the distinct stripped genre names with dense ids in binary order.
* movie_genres: one (movie_id, genre_id) per genre a movie lists.
* ratings: every feed row with a dense rating_id and the load time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import genres as G
from reelhouse.operators.catalog import parse_titles
from reelhouse.operators.keys import dense_ids, rating_order
from reelhouse.operators.lookup import attach_enrichment


def load_time(load_ts: dt.datetime | str | None = None) -> dt.datetime:
    """A timezone-aware UTC load time; now when not given."""
    if load_ts is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(load_ts, str):
        load_ts = dt.datetime.fromisoformat(load_ts)
    if load_ts.tzinfo is None:
        load_ts = load_ts.replace(tzinfo=dt.timezone.utc)
    return load_ts.astimezone(dt.timezone.utc)


def ts_literal(load_ts: dt.datetime | str | None) -> Column:
    """The load time as a TIMESTAMP literal, independent of the session time zone."""
    t = load_time(load_ts)
    micros = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def build_movies(catalog: DataFrame, lookup: DataFrame | None, load_ts=None) -> DataFrame:
    """The movies table; with ``lookup`` None the six enrichment fields are NULL."""
    ts = ts_literal(load_ts)
    return attach_enrichment(parse_titles(catalog), lookup).select(
        "movie_id", "title", "release_year", "imdb_id", "director", "plot", "box_office", "runtime",
        "imdb_rating", "decade", ts.alias("created_at"), ts.alias("updated_at")).to(schemas.MOVIES)


def build_genres(catalog: DataFrame) -> DataFrame:
    return G.genre_dimension(G.genre_pairs(catalog)).to(schemas.GENRES)


def build_movie_genres(catalog: DataFrame, genres: DataFrame) -> DataFrame:
    return G.genre_bridge(G.genre_pairs(catalog), genres).to(schemas.MOVIE_GENRES)


def build_ratings(ratings: DataFrame, load_ts=None, first_id: int = 1) -> DataFrame:
    """The ratings table: every feed row, numbered in the published order.

    Numbering checkpoints the sorted feed (an eager job), see ``dense_ids``.
    """
    numbered = dense_ids(ratings, rating_order(), "rating_id", first_id)
    return numbered.select(
        "rating_id", "user_id", "movie_id", "rating", F.col("rated_at").alias("timestamp"),
        ts_literal(load_ts).alias("created_at")).to(schemas.PUBLISHED_RATINGS)


@dataclass(frozen=True)
class ReportTables:
    """The four tables the reports read; ratings need user_id, movie_id, rating.

    ``genre_names`` optionally gives the (movie_id, genre_name) pairs
    directly; otherwise they are read through the bridge and the dimension.
    ``catalog`` optionally gives a cheaper source of all movie ids than
    ``movies``, whose enrichment is costly to compute.
    """

    movies: DataFrame
    genres: DataFrame
    movie_genres: DataFrame
    ratings: DataFrame
    genre_names: DataFrame | None = None
    catalog: DataFrame | None = None

    def movie_ids(self) -> DataFrame:
        return (self.movies if self.catalog is None else self.catalog).select("movie_id")


def report_tables(catalog: DataFrame, ratings: DataFrame, lookup: DataFrame | None) -> ReportTables:
    """The report view of a load, built lazily from the raw inputs.

    Rating ids and audit times play no part in any report, so they are not
    computed here, and genre names come straight from the catalogue pairs
    instead of a round trip through genre ids; everything else is exactly
    what the load publishes.
    """
    genres = build_genres(catalog)
    return ReportTables(build_movies(catalog, lookup, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)),
                        genres, build_movie_genres(catalog, genres),
                        ratings.select("user_id", "movie_id", "rating"),
                        G.genre_pairs(catalog), catalog)
