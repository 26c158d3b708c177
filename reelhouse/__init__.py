"""Movie catalogue and ratings analytics on Spark.

The package loads a movie catalogue, a ratings feed and a stored snapshot of
external metadata lookups, publishes four Parquet tables (movies, genres,
movie_genres, ratings) and runs reports over them.  Every job is a Spark
DataFrame plan; Python runs on executors only where an external service is
called.
"""

__version__ = "0.1.0"
