"""Keyword side files: reading them, auditing them, and matching definitions against them.

A keyword file is split at Java whitespace after one leading U+FEFF is
removed; order and repeats are kept.  A missing file (null body) is an error:
an empty keyword list would make an empty lexicon look like success.

Matching is a literal, case-sensitive substring test.  A keyword list is one
cell of the side-file table, so it fits in memory whatever its length.  A
keyword holds no whitespace, so it lies within one word of a text:
``keyword_index`` tells for every distinct word which keywords it contains.
Its cost depends on the words, not on the length of the list.
``matched_keywords`` tests whole texts instead, one keyword after another.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import BOM, HEADWORD_PATTERN, KEYWORD_PATTERN, WORD_PATTERN, strip_leading_bom

DEFAULT_LIST_NAME = "pos-markers-ordered"
# Longer words are searched in pieces of this many characters.
PIECE_CHARS = 256


class MissingKeywordFile(RuntimeError):
    """The keyword file of a list is missing (its body is null)."""


def keywords_of(body: Column) -> Column:
    """Array of the keywords of a file body, in order, repeats kept."""
    return F.regexp_extract_all(strip_leading_bom(body), F.lit(KEYWORD_PATTERN), 0)


def select_list(keyword_files: DataFrame, list_id: int | None = None, name: str = DEFAULT_LIST_NAME) -> DataFrame:
    if list_id is not None:
        return keyword_files.where(F.col("list_id") == F.lit(list_id))
    return keyword_files.where(F.col("name") == F.lit(name))


def keyword_rows(files: DataFrame) -> DataFrame:
    """One row per keyword of every file with a body: list_id, name, ord, keyword."""
    return files.where(F.col("body").isNotNull()).select(
        "list_id", "name", F.posexplode(keywords_of(F.col("body"))).alias("ord", "keyword")
    ).select("list_id", "name", F.col("ord").cast("long"), "keyword")


def read_keyword_list(keyword_files: DataFrame, list_id: int | None = None, name: str = DEFAULT_LIST_NAME) -> DataFrame:
    """The keywords of one list: list_id, ord, keyword.  Fails when the file is missing."""
    chosen = select_list(keyword_files, list_id, name)
    checked = chosen.select(
        "list_id",
        F.when(
            F.col("body").isNull(), F.raise_error(F.concat(F.lit("keyword file missing for list "), F.col("list_id").cast("string")))
        ).otherwise(F.col("body")).alias("body"),
    )
    return checked.select("list_id", F.posexplode(keywords_of(F.col("body"))).alias("ord", "keyword")).select(
        "list_id", F.col("ord").cast("long"), "keyword"
    )


def load_keywords(keyword_files: DataFrame, list_id: int | None = None, name: str = DEFAULT_LIST_NAME) -> list[tuple[int, str]]:
    """The (ord, keyword) items of one list, read once on the driver.

    Raises ``MissingKeywordFile`` when the file is missing.
    """
    found = select_list(keyword_files, list_id, name).select("body", keywords_of(F.col("body")).alias("keywords")).collect()
    shown = list_id if list_id is not None else repr(name)
    if not found:
        raise MissingKeywordFile(f"no keyword list {shown}")
    if found[0]["body"] is None:
        raise MissingKeywordFile(f"keyword file missing for list {shown}")
    return sorted((place, keyword) for r in found for place, keyword in enumerate(r["keywords"] or []))


def matched_keywords(definition: Column, items: list[tuple[int, str]]) -> Column:
    """Array of struct(ord, keyword) of the list items the definition contains, in list order."""
    return F.filter(constant_items(items), lambda x: F.instr(definition, x["keyword"]) > 0)


def heading_or_keyword_pattern(items: list[tuple[int, str]]) -> str:
    """Matches every headword of a text and every other word that may contain a keyword.

    Where all keywords share a character, as the full stop of ``n.`` and ``v.``,
    only words with that character can contain one.
    """
    if not items:
        return HEADWORD_PATTERN
    shared = set.intersection(*(set(keyword) for _, keyword in items))
    if not shared:
        return WORD_PATTERN
    space, ch = r" \t\n\x0B\f\r", rf"\x{{{ord(min(shared)):X}}}"
    return rf"(?<![^{space}])(?:[A-Z]{{2,20}}(?![^{space}])|[^{space}{ch}]*+{ch}[^{space}]*+)"


def keyword_index(words: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """word and ``found``, its keywords as struct(ord, keyword) in list order, for the distinct words that contain any.

    The substrings of each word that are as long as some keyword are looked up
    in the list, all of it at once.
    """
    lengths = sorted({len(keyword) for _, keyword in items}) or [1]
    starts = F.sequence(F.lit(1), F.char_length("word"), F.lit(PIECE_CHARS))
    pieces = F.transform(starts, lambda i: F.substring(F.col("word"), i, F.lit(PIECE_CHARS + lengths[-1] - 1)))

    def substrings(n: Column) -> Column:
        last = F.char_length("piece") - n + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col("piece"), i, n))).otherwise(F.array().cast("array<string>"))

    parts = words.select("word").distinct().select("word", F.explode(pieces).alias("piece"))
    keys = F.array_distinct(F.flatten(F.transform(F.lit(lengths), substrings)))
    listed = words.sparkSession.range(1).select(F.explode(constant_items(items)).alias("m"))
    # The list is one cell of its table, so it is small enough to send to every task.
    hits = parts.select("word", F.explode(keys).alias("keyword")).join(F.broadcast(listed.select("m", "m.keyword")), "keyword")
    return hits.groupBy("word").agg(F.array_sort(F.collect_set("m")).alias("found"))


def constant_items(items: list[tuple[int, str]]) -> Column:
    """A keyword list as one constant array of struct(ord, keyword)."""
    return constant_rows([{"ord": o, "keyword": k} for o, k in items], "ord long, keyword string")


def constant_rows(rows: list[dict], schema: str) -> Column:
    """An array of structs as one constant, which keeps the plan small however many rows there are."""
    return F.from_json(F.lit(json.dumps(rows, ensure_ascii=False)), f"array<struct<{schema.replace(' ', ':')}>>".replace(",:", ","))


def keyword_contains_pairs(keywords: DataFrame) -> DataFrame:
    """Per list, distinct (outer, inner) keyword pairs where outer contains inner and they differ.

    Each keyword is expanded into its distinct substrings, which are then
    equi-joined with the list's keywords: no pairs of keywords are enumerated.
    """
    distinct = keywords.select("list_id", "name", "keyword").distinct()
    n = F.char_length("keyword")
    subs = distinct.select(
        "list_id",
        "name",
        F.col("keyword").alias("outer_keyword"),
        F.explode(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                        lambda i: F.transform(
                            F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))),
                            lambda j: F.substring(F.col("keyword"), i, j),
                        ),
                    )
                )
            )
        ).alias("inner_keyword"),
    )
    inner = distinct.select("list_id", F.col("keyword").alias("inner_keyword"))
    return subs.join(inner, ["list_id", "inner_keyword"]).where(
        F.col("outer_keyword") != F.col("inner_keyword")
    ).select("list_id", "name", "outer_keyword", "inner_keyword")


def has_bom(body: Column) -> Column:
    return F.coalesce(F.startswith(body, F.lit(BOM)), F.lit(False))
