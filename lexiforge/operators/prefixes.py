"""Tokens, the prefixes before a stem, and their counts.

A token is a maximal run of characters other than space, TAB, LF, CR and FF
(vertical tab and no-break space do not separate).  A token gives a prefix when
the first occurrence of the literal stem in it starts after its first
character; the prefix is the text before that occurrence.

Counting never explodes every token: one regular expression pulls only the
prefixes out of a text, and the count is a partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TOKEN_SEPARATORS, stem_prefix, tokens


def java_quote(literal: str) -> str:
    """A Java regular expression matching ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def prefix_pattern(stem: str) -> str | None:
    """Regex whose group 1 is the prefix of each qualifying token, or None if no token can qualify."""
    if stem == "" or any(ch in TOKEN_SEPARATORS for ch in stem):
        return None
    q = java_quote(stem)
    # At a token start, not at the stem; the shortest non-empty run before the stem.
    return rf"(?<![^ \t\n\r\f])(?!{q})([^ \t\n\r\f]+?){q}"


def prefixes_of(text: Column, stem: str = ".") -> Column:
    """Array of the prefixes of the tokens of a text, in token order."""
    pattern = prefix_pattern(stem)
    if pattern is None:
        return F.array().cast("array<string>")
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def tokenize(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per token: keys, pos (0-based among the text's tokens), token."""
    return df.select(*keys, F.posexplode(tokens(F.col(text))).alias("pos", "token")).select(
        *keys, F.col("pos").cast("long"), "token"
    )


def extract_prefixes(token_rows: DataFrame, stem: str = ".") -> DataFrame:
    """Tokens that give a prefix, with the prefix."""
    return token_rows.withColumn("prefix", stem_prefix(F.col("token"), stem)).where(F.col("prefix").isNotNull())


def prefix_rows(df: DataFrame, keys: list[str], text: str, stem: str = ".") -> DataFrame:
    """One row per prefix occurrence: keys, prefix."""
    return df.select(*keys, F.explode(prefixes_of(F.col(text), stem)).alias("prefix"))


def count_prefixes(df: DataFrame, text: str, stem: str = ".", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each prefix (per ``by`` group): by..., prefix, n."""
    by = by or []
    return prefix_rows(df, by, text, stem).groupBy(*by, "prefix").agg(F.count(F.lit(1)).alias("n"))
