"""Nearly equal titles: a join on edit distance that compares only titles with a common remainder.

Two texts at most k edits apart become equal when at most k characters are
deleted from each.  Short titles are therefore joined on what remains of them
after up to two deletions.  Long titles have too many such remainders, but two
edits leave one third of a title as it was, at most two characters further on
or back, so they are joined on thirds.  Either way the work follows the titles
that are nearly alike, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.lookup import KEY, classify_responses, key_match, lookup_resume_pending, response_cache_latest

MAX_TYPOS = 2
CHARACTERS_PER_TYPO = 5
# Titles asked about are compared as a whole up to this length, and by thirds beyond it.
WHOLE = 20


def _remainders(text: Column, deletions: int) -> Column:
    """The text and what is left of it after deleting one character, ``deletions`` times over."""
    texts = F.array(text)
    for _ in range(deletions):
        texts = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(0), F.length(t)),
            lambda n: F.when(n == 0, t).otherwise(F.concat(F.substring(t, F.lit(1), n - 1), F.substr(t, n + 1)))))))
    return texts


def _whole(title: Column, typos: Column) -> Column:
    """What is left of the title after as many deletions as it may hold typos."""
    return (F.when(typos == 0, _remainders(title, 0)).when(typos == 1, _remainders(title, 1))
            .otherwise(_remainders(title, 2)))


def _thirds(title: Column, length: Column, shift: Column) -> list[Column]:
    """The three parts of a title where those of a title of ``length`` lie, moved by ``shift``, marked with both places."""
    starts = [F.floor(length * n / 3).cast("int") for n in range(4)]
    return [F.concat_ws(" ", F.lit(n), length, F.substring(title, F.greatest(F.lit(1), starts[n] + shift + 1),
                                                           starts[n + 1] - starts[n])) for n in range(3)]


def _typos(length: Column) -> Column:
    return F.least(F.lit(MAX_TYPOS), F.floor(length / CHARACTERS_PER_TYPO).cast("int"))


def close_titles(missed: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of a missed and a found key: req_title, req_year, found_title, found_year, typos.

    Both inputs hold request keys, each once.  Years must be equal or one
    apart, and NULL only meets NULL.  The titles' edit distance, whatever
    their case, is at most two and at most a fifth of the missed title.
    """
    length, title = F.length("title"), F.col("title")
    reach = F.sequence(F.lit(-MAX_TYPOS), F.lit(MAX_TYPOS))

    asked = missed.select(*KEY, F.lower("req_title").alias("title")).select(
        "*", _typos(length).alias("allowed"),
        F.explode(F.when(F.col("req_year").isNull(), F.array(F.lit(None).cast("int"))).otherwise(
            F.array(*[F.col("req_year") + n for n in (-1, 0, 1)]))).alias("year"))
    # The found title may be two characters shorter or longer.
    thirds = F.flatten(F.transform(reach, lambda more: F.flatten(F.transform(
        reach, lambda shift: F.array(*_thirds(title, length + more, shift))))))
    asked = asked.withColumn("part", F.explode(
        F.when(length <= WHOLE, _whole(title, F.col("allowed"))).otherwise(F.array_distinct(thirds))))

    # A found title may be asked for by one that is longer and so may hold more typos.
    offered = found.select(F.col("req_title").alias("found_title"), F.col("req_year").alias("found_year"),
                           F.lower("req_title").alias("found"))
    size, name = F.length("found"), F.col("found")
    nothing = F.array().cast("array<string>")
    offered = offered.withColumn("found_part", F.explode(F.concat(
        F.when(size <= WHOLE + MAX_TYPOS, _whole(name, _typos(size + MAX_TYPOS))).otherwise(nothing),
        F.when(size > WHOLE - MAX_TYPOS, F.array(*_thirds(name, size, F.lit(0)))).otherwise(nothing))))

    met = asked.join(offered, (asked["part"] == offered["found_part"]) & asked["year"].eqNullSafe(offered["found_year"]))
    # The limit keeps the distance's cost linear in the titles' length; beyond it the distance reads -1.
    near = met.withColumn("typos", F.levenshtein("title", "found", MAX_TYPOS)).where("typos BETWEEN 0 AND allowed")
    return near.select(*KEY, "found_title", "found_year", "typos").distinct()


def lookup_spelling_candidates(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """For keys that the service answered with a miss only, found keys with nearly the same title and year."""
    pending = lookup_resume_pending(catalog, lookup).select(*KEY)
    misses = classify_responses(lookup).where("outcome = 'miss'").select(*KEY).distinct()
    missed = pending.join(misses, key_match(pending, misses, KEY), "left_semi")
    return close_titles(missed, response_cache_latest(lookup).select(*KEY))
