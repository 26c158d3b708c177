"""Explicit schemas of the inputs and of the published tables.

Every field is declared nullable: Parquet does not enforce NOT NULL, and the
load validates required columns itself (see ``operators.quality``).
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs, as the load job receives them.
CATALOG = _schema(("movie_id", T.LongType()), ("title", T.StringType()), ("genres", T.StringType()))
RATINGS = _schema(("user_id", T.LongType()), ("movie_id", T.LongType()),
                  ("rating", T.DoubleType()), ("rated_at", T.LongType()))
LOOKUP = _schema(("req_title", T.StringType()), ("req_year", T.IntegerType()), ("body", T.StringType()),
                 ("http_status", T.IntegerType()), ("fetched_at", T.TimestampType()))
DELIVERIES = _schema(("batch_id", T.LongType()), ("row_no", T.LongType()), ("arrived_at", T.LongType()),
                     ("user_id", T.LongType()), ("movie_id", T.LongType()), ("rating", T.DoubleType()),
                     ("rated_at", T.LongType()))

# CSV exports of the catalogue and the ratings feed.
CATALOG_CSV = _schema(("movieId", T.LongType()), ("title", T.StringType()), ("genres", T.StringType()))
RATINGS_CSV = _schema(("userId", T.LongType()), ("movieId", T.LongType()),
                      ("rating", T.DoubleType()), ("timestamp", T.LongType()))

# Published tables.
ENRICHMENT_FIELDS = ("imdb_id", "director", "plot", "box_office", "runtime", "imdb_rating")

MOVIES = _schema(("movie_id", T.LongType()), ("title", T.StringType()), ("release_year", T.IntegerType()),
                 ("imdb_id", T.StringType()), ("director", T.StringType()), ("plot", T.StringType()),
                 ("box_office", T.StringType()), ("runtime", T.StringType()),
                 ("imdb_rating", T.DoubleType()), ("decade", T.IntegerType()),
                 ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()))
GENRES = _schema(("genre_id", T.LongType()), ("genre_name", T.StringType()))
MOVIE_GENRES = _schema(("movie_id", T.LongType()), ("genre_id", T.LongType()))
PUBLISHED_RATINGS = _schema(("rating_id", T.LongType()), ("user_id", T.LongType()), ("movie_id", T.LongType()),
                            ("rating", T.DoubleType()), ("timestamp", T.LongType()),
                            ("created_at", T.TimestampType()))

PUBLISHED = {"movies": MOVIES, "genres": GENRES, "movie_genres": MOVIE_GENRES, "ratings": PUBLISHED_RATINGS}
