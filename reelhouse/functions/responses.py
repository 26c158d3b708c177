"""Parsing of stored metadata-lookup responses.

A response body is normally one flat JSON object of strings.  A *hit* is a
body that is one complete JSON object whose ``Response`` member is the string
``True``; a boolean ``true`` does not count.  Text fields are kept verbatim
('N/A', '' and trailing blanks stay); only the external rating is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import strip_ws

# Payload members read from a response, in the order the service sends them.
PAYLOAD_FIELDS = ("Title", "Year", "Genre", "Runtime", "Director", "Plot",
                  "imdbRating", "imdbID", "BoxOffice", "Response")
_CORRUPT = "_corrupt_record"
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in PAYLOAD_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType(), True)])

# Published enrichment column -> payload member.
ENRICHMENT_SOURCE = {
    "imdb_id": "imdbID",
    "director": "Director",
    "plot": "Plot",
    "box_office": "BoxOffice",
    "runtime": "Runtime",
}

# A plain decimal numeral: optional sign, digits with an optional point, an
# optional exponent, and Unicode whitespace around it.
DECIMAL_NUMERAL = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

OUTCOMES = ("failed", "not_json", "hit", "miss")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Only what classifying a response needs; the parser skips every other member.
OUTCOME_SCHEMA = T.StructType([T.StructField("Response", T.StringType(), True),
                               T.StructField(_CORRUPT, T.StringType(), True)])


def parse_payload(body: Column | str, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """The body as a struct of string members (non-strings become their JSON text)."""
    return F.from_json(_c(body), schema, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})


def parse_outcome_fields(body: Column | str) -> Column:
    """The body parsed only as far as classifying it needs (Response and validity)."""
    return parse_payload(body, OUTCOME_SCHEMA)


def is_json_object(body: Column | str, payload: Column) -> Column:
    """True when the body is one complete JSON object.

    The JSON reader stops after the first value.  The body is therefore also
    placed inside another object, which has exactly the two expected members
    only if the body ends where its first value does.
    """
    b = _c(body)
    members = F.json_object_keys(F.concat(F.lit('{"body":'), b, F.lit(',"end":0}')))
    return (payload.isNotNull() & payload[_CORRUPT].isNull() & b.rlike(r"(?U)^\s*\{")
            & F.coalesce(members == F.array(F.lit("body"), F.lit("end")), F.lit(False)))


def outcome(body: Column | str, payload: Column) -> Column:
    """One of 'failed', 'not_json', 'hit' or 'miss' for a stored response."""
    b = _c(body)
    return (F.when(b.isNull(), F.lit("failed"))
            .when(~F.coalesce(is_json_object(b, payload), F.lit(False)), F.lit("not_json"))
            .when(F.coalesce(payload["Response"] == "True", F.lit(False)), F.lit("hit"))
            .otherwise(F.lit("miss")))


def is_hit(body: Column | str, payload: Column) -> Column:
    """Non-null boolean: the body is a JSON object with Response equal to 'True'."""
    return F.coalesce(is_json_object(body, payload) & (payload["Response"] == "True"), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The text as DOUBLE when it is a plain decimal numeral, else NULL.

    'N/A', '', '7,3', '7.3/10', 'nan', 'inf' and '8.3d' all give NULL.
    """
    t = _c(text)
    return F.when(t.rlike(DECIMAL_NUMERAL), strip_ws(t).try_cast("double"))


def enrichment_columns(payload: Column) -> list[Column]:
    """The six typed enrichment columns taken from a parsed payload."""
    cols = [payload[src].alias(dst) for dst, src in ENRICHMENT_SOURCE.items()]
    cols.append(parse_decimal(payload["imdbRating"]).alias("imdb_rating"))
    return cols
