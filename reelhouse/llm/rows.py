"""Row identity and decisions: how an operator's verdict reaches the full rows.

Operators work on narrow tables and never carry texts through their shuffles.
A row is recognised again by a 128-bit key of its id and text, which also
works for NULL ids, repeated ids and repeated rows.  Rows equal in id and text
share a key and therefore a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["key_a", "key_b"]


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Two 64-bit hashes that together identify a row by its id and text."""
    return [F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias(KEY[0]),
            F.xxhash64(F.col(text_col), F.lit(2), F.col(id_col)).alias(KEY[1])]


def join_verdicts(docs: DataFrame, verdicts: DataFrame, how: str,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``doc`` joined to ``verdicts`` on the row key.

    The struct keeps the caller's columns apart from the verdict's columns,
    whatever their names.
    """
    packed = docs.select(F.struct("*").alias("doc"), *row_key(id_col, text_col))
    return packed.join(verdicts, KEY, how)
