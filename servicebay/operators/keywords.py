"""Keyword containment as an equi-join.

"label contains keyword" is a theta condition.  Rather than pairing every
label with every keyword, each distinct label is expanded into its
substrings no longer than the longest keyword and equi-joined on the
keyword.  The work grows with (distinct labels x label length x longest
keyword), never with labels x keywords, and the join is an ordinary hash or
broadcast equi-join chosen by Spark from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _substrings(text: F.Column, max_len: int) -> F.Column:
    n = F.length(text)
    starts = F.sequence(F.lit(1), n)
    subs = F.flatten(F.transform(
        starts,
        lambda s: F.transform(F.sequence(F.lit(1), F.least(F.lit(max_len), n - s + 1)),
                              lambda ln: F.substring(text, s, ln))))
    return F.when(n > 0, F.array_distinct(subs)).otherwise(F.array().cast("array<string>"))


def keyword_matches(labels: DataFrame, label_col: str, keywords: DataFrame,
                    keyword_col: str) -> DataFrame:
    """All (label, keyword row) pairs where lower(label) contains the keyword.

    ``labels`` should already be distinct labels.  Returns the label column
    plus every column of ``keywords``.
    """
    max_len = keywords.agg(F.max(F.length(keyword_col))).first()[0]
    if not max_len:
        no_rows = labels.select(label_col).where(F.lit(False))
        return no_rows.select(label_col, *[F.lit(None).cast(t).alias(c)
                                           for c, t in keywords.dtypes])
    pieces = labels.select(
        F.col(label_col),
        F.explode(_substrings(F.lower(F.col(label_col)), int(max_len))).alias("_piece"))
    return (pieces.join(keywords, pieces["_piece"] == keywords[keyword_col], "inner")
            .select(label_col, *[keywords[c] for c in keywords.columns]))
