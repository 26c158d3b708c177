"""How users rate over time: sittings, retention and weekly charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ratings import only_known, tasks_for

# Users' histories are cut at these times, so that a very active user is many tasks' work.
RANGE_SECONDS = 30 * 86_400
MONTHS = 60


def rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per sitting: a user's ratings with at most ``gap`` seconds from one to the next.

    Sittings are found within ranges of time and stitched at the edges.  Of
    each range only the edges count for that: its first and last rating, and
    when the last sitting in it began.  Rows are dealt over tasks in proportion
    to the feed, first by user and range, then by sitting.
    """
    tasks = tasks_for(ratings)
    piece = F.floor(F.col("rated_at") / RANGE_SECONDS)
    in_piece = Window.partitionBy("user_id", "piece").orderBy("rated_at")
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at", piece.alias("piece")).repartition(
        tasks, "user_id", "piece")
    before = F.lag("rated_at").over(in_piece)
    rows = rows.withColumn("opens", F.when(before.isNull() | (F.col("rated_at") - before > gap), F.col("rated_at")))
    rows = rows.withColumn("began", F.last("opens", ignorenulls=True).over(in_piece))

    edges = rows.groupBy("user_id", "piece").agg(
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"), F.max("began").alias("last_began"))
    pieces = Window.partitionBy("user_id").orderBy("piece")
    goes_on = F.coalesce(F.col("first_at") - F.lag("last_at").over(pieces) <= gap, F.lit(False))
    edges = edges.withColumn("goes_on", goes_on)
    # A range that is one sitting from edge to edge passes on the start it took over.
    own = F.when(~F.col("goes_on") | (F.col("last_began") > F.col("first_at")), F.col("last_began"))
    carried = F.last("own", ignorenulls=True).over(pieces.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.withColumn("own", own).withColumn("carried", carried).where("goes_on").select(
        "user_id", "piece", "first_at", "carried")

    # Only the first sitting of a range can go on from an earlier one.
    carried = F.when(F.col("began") == F.col("first_at"), F.col("carried"))
    stitched = rows.join(edges, ["user_id", "piece"], "left").select(
        "user_id", F.coalesce(carried, "began").alias("started_at"), "rated_at", "movie_id", "rating")
    return stitched.repartition(tasks, "user_id", "started_at").groupBy("user_id", "started_at").agg(
        F.max("rated_at").alias("ended_at"), F.count("*").alias("ratings"), F.count_distinct("movie_id").alias("movies"),
        (F.sum("rating") / F.count("*")).alias("avg_rating")).select(
        "user_id", F.timestamp_seconds("started_at").alias("started_at"), F.timestamp_seconds("ended_at").alias("ended_at"),
        "ratings", "movies", "avg_rating")


def rating_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began in one month, how many rated in each later month.

    A user's months are bits of a few numbers, merged by OR before and after
    the shuffle, so a user costs as much as the years they were active.
    """
    at = F.timestamp_seconds("rated_at")
    month = (F.year(at) * 12 + F.month(at) - 1).cast("long")
    bit = F.expr("shiftleft(1L, cast(pmod(month, %d) as int))" % MONTHS)
    spans = (ratings.select("user_id", month.alias("month"))
             .groupBy("user_id", F.floor(F.col("month") / MONTHS).alias("span")).agg(F.bit_or(bit).alias("bits")))
    spans = spans.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("span", "bits"))).alias("spans"))

    def months(spans: Column) -> Column:
        return F.flatten(F.transform(spans, lambda s: F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)),
                        lambda n: F.when(F.getbit(s.bits, n) == 1, s.span * MONTHS + n)),
            lambda m: m.isNotNull())))

    active = spans.select(months(F.col("spans")).alias("months")).select(
        F.col("months")[0].alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    size = F.first("active_users").over(Window.partitionBy("cohort").orderBy("month"))  # a cohort has one row a month
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return counts.withColumn("cohort_users", size).select(
        first_day.alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "active_users", "cohort_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def weekly_movie_charts(catalog: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue movies that most users rated in each week, with how they did on earlier charts.

    Weeks begin on Monday, in UTC.  Users are counted per movie and week before
    any ranking, so the windows see one row per movie and week.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86_400).cast("int"))
    rated = ratings.where("movie_id IS NOT NULL").select(F.trunc(day, "week").alias("week_start"), "movie_id", "user_id")
    raters = rated.repartition(tasks_for(ratings), *rated.columns).distinct()
    counts = only_known(raters.groupBy("week_start", "movie_id").agg(F.count("*").alias("users")), catalog)
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("users"), "movie_id"))
    charts = counts.withColumn("rank", place).where(F.col("rank") <= k)

    so_far = Window.partitionBy("movie_id").orderBy("week_start")
    week_before = F.lag("week_start").over(so_far) == F.date_sub("week_start", 7)
    return charts.select(
        "week_start", "rank", "movie_id", "users",
        F.when(week_before, F.lag("rank").over(so_far)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count("*").over(so_far).alias("weeks_on_chart"))
