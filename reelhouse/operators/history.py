"""External facts and reputations over time."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import responses as R
from reelhouse.operators.catalog import parse_titles
from reelhouse.operators.deliveries import ROW, newest_rows
from reelhouse.operators.lookup import KEY, key_match
from reelhouse.operators.ratings import tasks_for
from reelhouse.operators.running import in_ranges, with_earlier


def enrichment_history(lookup: DataFrame) -> DataFrame:
    """Every version of the six fields per request key, with its period of validity.

    Hits that repeat the fields of the hit before belong to the same version;
    a return to earlier values is a new one.  Of several hits of one moment the
    greatest body counts.  Misses and failures change nothing.  Equal
    responses are reduced to one per moment before a key's history is put in
    order.
    """
    payload = R.parse_outcome_fields("body")
    hits = lookup.where(R.is_hit(F.col("body"), payload)).groupBy(*KEY, "fetched_at").agg(F.max("body").alias("body"))
    fields = schemas.ENRICHMENT_FIELDS
    parsed = hits.withColumn("_p", R.parse_payload("body")).select(
        *KEY, "fetched_at", F.struct(*R.enrichment_columns(F.col("_p"))).alias("facts"))
    in_order = Window.partitionBy(*KEY).orderBy("fetched_at")
    before = F.lag("facts").over(in_order)
    same = before.isNotNull() & reduce(and_, [F.col(f"facts.{c}").eqNullSafe(before[c]) for c in fields])
    versions = parsed.withColumn("opens", (~same).cast("int")).withColumn("version", F.sum("opens").over(in_order))
    merged = versions.groupBy(*KEY, "version").agg(
        F.min("fetched_at").alias("valid_from"), F.min_by("facts", "fetched_at").alias("facts"), F.count("*").alias("hits"))
    until = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return merged.withColumn("valid_to", until).select(
        *KEY, "valid_from", "valid_to", *[F.col(f"facts.{c}").alias(c) for c in fields], "hits")


def ratings_as_known_then(catalog: DataFrame, ratings: DataFrame, lookup: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each delivered rating with what was known when it was given, and nothing later.

    The movie's director and external rating come from the version of its
    facts that was valid then.  The number and mean of its earlier ratings
    count the feed and all deliveries.
    """
    delivered = newest_rows(deliveries).drop("arrived_at")
    feed = ratings.select(*[F.lit(None).cast("long").alias(c) for c in ROW], "user_id", "movie_id", "rating", "rated_at")
    known = delivered.select(*feed.columns).unionByName(feed).where("movie_id IS NOT NULL").withColumn("one", F.lit(1))
    known = in_ranges(known, "movie_id", "rated_at", tasks_for(ratings) + tasks_for(deliveries))
    counted = with_earlier(known, "movie_id", "rated_at", ["one", "rating"]).where("batch_id IS NOT NULL")
    nameless = delivered.where("movie_id IS NULL").select(
        *feed.columns, F.lit(0).cast("long").alias("earlier_one"), F.lit(0.0).alias("earlier_rating"))
    rows = counted.select(*nameless.columns).unionByName(nameless)

    titled, versions = parse_titles(catalog), enrichment_history(lookup).drop("hits")
    facts = titled.join(versions, key_match(titled, versions)).select(
        F.col("movie_id").alias("of"), "director", "imdb_rating", F.col("valid_from").alias("facts_from"), "valid_to")
    at = F.timestamp_seconds("rated_at")
    valid = (F.col("movie_id") == F.col("of")) & (F.col("facts_from") <= at) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return rows.join(facts, valid, "left").select(
        *feed.columns, "director", "imdb_rating", "facts_from", F.col("earlier_one").alias("earlier_ratings"),
        F.when(F.col("earlier_one") > 0, F.col("earlier_rating") / F.col("earlier_one")).alias("earlier_avg"))


def movie_reputation_changes(ratings: DataFrame, min_side: int = 20) -> DataFrame:
    """For each movie the moment that parts its ratings into the two most different halves.

    Strength grows with the difference of the means and with the number of
    ratings on the smaller side; each side needs ``min_side`` of them.
    """
    rated = ratings.where("movie_id IS NOT NULL").select("movie_id", "rated_at", "rating")
    moments = in_ranges(rated, "movie_id", "rated_at", tasks_for(ratings)).groupBy("movie_id", "_range", "rated_at").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars"))
    splits = with_earlier(moments, "movie_id", "rated_at", ["n", "stars"]).select(
        "movie_id", "rated_at", F.col("earlier_n").alias("before"), (F.col("all_n") - F.col("earlier_n")).alias("since"),
        "earlier_stars", "all_stars").where((F.col("before") >= min_side) & (F.col("since") >= min_side))
    avg_before = F.col("earlier_stars") / F.col("before")
    avg_since = (F.col("all_stars") - F.col("earlier_stars")) / F.col("since")
    weight = F.col("before") * F.col("since") / (F.col("before") + F.col("since"))
    strength = F.round(weight * (avg_since - avg_before) * (avg_since - avg_before), 6)
    best = F.max(F.struct(strength.alias("strength"), (-F.col("rated_at")).alias("sooner"), "before", "since",
                          avg_before.alias("avg_before"), avg_since.alias("avg_since"))).alias("best")
    return splits.groupBy("movie_id").agg(best).where("best.strength > 0").select(
        "movie_id", F.timestamp_seconds(-F.col("best.sooner")).alias("changed_at"), F.col("best.before").alias("ratings_before"),
        F.col("best.since").alias("ratings_since"), "best.avg_before", "best.avg_since", "best.strength")
