"""Jobs that match entries against keyword lists: tags, marker lists, lexicons and their statistics.

``list_id`` picks a keyword list; by default the list named
``pos-markers-ordered``.  A missing keyword file fails the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens, word_of
from ..operators import keywords as kw
from ..operators import lexicon as lx
from ..operators.files import file_tokens
from ..operators.volumes import landed_rows_of, saved_deliveries
from ..sources.tables import read_table
from .corpus import ENTRIES_CTES, KEYWORD_RUN_RE2, KEYWORDS_CTES, TOKEN_RE2, segment_entries


log = logging.getLogger(__name__)


def keyword_items(spark: SparkSession, root: str, list_id: int | None = None) -> list[tuple[int, str]]:
    return kw.load_keywords(read_table(spark, root, "keyword_files"), list_id)


def found_keywords(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """The keywords that each entry of the current volumes contains: src_path, entry_no, headword, found."""
    return volume_keywords(spark, root, keyword_items(spark, root, list_id))


def volume_keywords(spark: SparkSession, root: str, items: list[tuple[int, str]]) -> DataFrame:
    """``found_keywords`` for a keyword list given as (ord, keyword) items."""
    lines = read_table(spark, root, "volume_lines")
    return lx.line_keywords(landed_rows_of(lines, saved_deliveries(lines, read_table(spark, root, "deliveries"))), items)


def read_keyword_list(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """One keyword list: list_id, ord, keyword; fails when its file is missing."""
    return kw.read_keyword_list(read_table(spark, root, "keyword_files"), list_id)


def tag_keywords(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    return lx.tag_keywords(found_keywords(spark, root, list_id))


def entry_markers(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    return lx.entry_markers(found_keywords(spark, root, list_id))


def untagged_entries(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    return lx.untagged_entries(segment_entries(spark, root), keyword_items(spark, root, list_id))


def lexicon(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Distinct (headword, keyword) pairs over the current volumes."""
    return lx.lexicon_pairs(found_keywords(spark, root, list_id))


def lexicon_support(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """(headword, keyword, n_volumes): the lexicon with the number of current volumes supporting each pair."""
    return lx.lexicon_support(found_keywords(spark, root, list_id))


def marker_sets_per_headword(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    return lx.marker_sets(found_keywords(spark, root, list_id))


def headword_markers(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    return lx.headword_markers(found_keywords(spark, root, list_id))


def marker_frequency_by_volume(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Per volume and keyword found: n_entries containing it, and their share of the volume's entries."""
    found = found_keywords(spark, root, list_id)
    totals = found.groupBy("src_path").agg(F.count(F.lit(1)).alias("total"))
    hits = (
        lx.tag_keywords(found)
        .select("src_path", "entry_no", "keyword")
        .distinct()
        .groupBy("src_path", "keyword")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )
    return hits.join(totals, "src_path").select(
        "src_path", "keyword", "n_entries", (F.col("n_entries") / F.col("total")).alias("share")
    )


def marker_cooccurrence(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Unordered pairs of distinct keywords found in one definition, with the number of such entries.

    The keyword list is short, so the pairs of one entry are formed from its
    (bounded) set of matched keywords inside the row; entries are never paired.
    """
    em = lx.entry_markers(found_keywords(spark, root, list_id))
    sets = em.select(F.array_sort(F.array_distinct("markers")).alias("k")).where(F.size("k") > 1)
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("k") - 1),
                    lambda i: F.transform(
                        F.sequence(i + 1, F.size("k")),
                        lambda j: F.struct(F.element_at("k", i).alias("a"), F.element_at("k", j).alias("b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("keyword_a"), F.col("p.b").alias("keyword_b")).agg(
        F.count(F.lit(1)).alias("n_entries")
    )


def keyword_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per keyword file: status, keyword counts, byte-order mark and CR flags."""
    files = read_table(spark, root, "keyword_files")
    k = kw.keywords_of(F.col("body"))
    missing = F.col("body").isNull()
    return files.select(
        "list_id",
        "name",
        F.when(missing, "missing").when(F.size(k) == 0, "empty").otherwise("ok").alias("status"),
        F.when(missing, 0).otherwise(F.size(k)).cast("long").alias("n_keywords"),
        F.when(missing, 0).otherwise(F.size(F.array_distinct(k))).cast("long").alias("n_distinct"),
        kw.has_bom(F.col("body")).alias("has_bom"),
        F.coalesce(F.instr("body", "\r") > 0, F.lit(False)).alias("has_cr"),
    )


def keyword_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of a list that contain another keyword of the same list."""
    rows = kw.keyword_rows(read_table(spark, root, "keyword_files"))
    return kw.keyword_contains_pairs(rows)


def lexicon_by_list(spark: SparkSession, root: str) -> DataFrame:
    """The lexicon for every keyword list with a file: list_id, name, headword, keyword.

    Lists whose file is missing are skipped and reported in the log.
    Every list is matched in the same pass over the entries.
    """
    lists = kw.keyword_rows(read_table(spark, root, "keyword_files")).select("list_id", "name", "keyword").distinct()
    for missing in missing_keyword_lists(spark, root).collect():
        log.warning("keyword list %s (%s) is skipped: its file is missing", missing["list_id"], missing["name"])
    keywords = sorted(r["keyword"] for r in lists.select("keyword").distinct().collect())
    pairs = lx.lexicon_pairs(volume_keywords(spark, root, list(enumerate(keywords))))
    return pairs.join(F.broadcast(lists), "keyword").select("list_id", "name", "headword", "keyword")


def missing_keyword_lists(spark: SparkSession, root: str) -> DataFrame:
    """Keyword lists whose file is missing: list_id, name."""
    return read_table(spark, root, "keyword_files").where(F.col("body").isNull()).select("list_id", "name")


def corpus_token_tagging(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Tokens of the text files whose word is a headword of the lexicon, with its keywords.

    The word strips non-letters from both ends and upper-cases; a token with
    a non-ASCII letter or no letter gives no word.  The join with the lexicon
    is an equi-join; adaptive execution splits words that are very frequent.
    """
    toks = file_tokens(read_table(spark, root, "text_files"))
    words = toks.select("file_id", "pos", "token", word_of(F.col("token")).alias("word")).where(F.col("word").isNotNull())
    sets = marker_sets_per_headword(spark, root, list_id).select(F.col("headword").alias("word"), "keywords")
    return words.join(sets, "word").select("file_id", "pos", "token", "word", "keywords")


def text_marker_profile(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Per text file with words and keyword of the list: n_words whose headword takes the keyword, and their share."""
    items = keyword_items(spark, root, list_id)
    token = read_table(spark, root, "text_files").select("file_id", F.explode(tokens(F.col("body"))).alias("token"))
    words = token.select("file_id", word_of(F.col("token")).alias("headword")).where(F.col("headword").isNotNull())
    counts = words.groupBy("file_id", "headword").agg(F.count(F.lit(1)).alias("n"))
    taken = counts.join(marker_sets_per_headword(spark, root, list_id), "headword").select("file_id", "n", F.explode("keywords").alias("keyword"))
    found = taken.groupBy("file_id", "keyword").agg(F.sum("n").alias("n_words"))
    keywords = F.explode(F.array_distinct(F.transform(kw.constant_items(items), lambda x: x["keyword"])))
    every = counts.groupBy("file_id").agg(F.sum("n").alias("total")).select("file_id", "total", keywords.alias("keyword"))
    n_words = F.coalesce("n_words", F.lit(0))
    return every.join(found, ["file_id", "keyword"], "left").select("file_id", "keyword", n_words.alias("n_words"), (n_words / F.col("total")).alias("share"))


def headword_marker_changes_by_edition(
    spark: SparkSession, root: str, edition_a: str = "first", edition_b: str = "revised", list_id: int | None = None
) -> DataFrame:
    """Headwords of both editions whose keywords differ between them: headword, markers_a, markers_b, in list order."""
    from .volumes import edition_of_volumes

    first_place: dict[str, int] = {}
    for place, keyword in keyword_items(spark, root, list_id):
        first_place.setdefault(keyword, place)
    first = kw.constant_items([(place, keyword) for keyword, place in first_place.items()])
    matched = F.array_intersect("found", first)
    entries = found_keywords(spark, root, list_id).join(edition_of_volumes(spark, root), "src_path")
    in_a, in_b = (F.col("edition") == (e.strip().lower() or "unknown") for e in (edition_a, edition_b))
    rows = entries.where(in_a | in_b).select("headword", in_a.alias("a"), in_b.alias("b"), F.explode_outer(matched).alias("m"))
    # A set holds each keyword of the list once at most, however often the headword is defined.
    sets = rows.groupBy("headword").agg(
        F.max("a").alias("a"), F.max("b").alias("b"), *[F.array_sort(F.collect_set(F.when(F.col(s), F.col("m")))).alias(f"set_{s}") for s in "ab"]
    )
    changed = sets.where(F.col("a") & F.col("b") & (F.col("set_a") != F.col("set_b")))
    return changed.select("headword", F.col("set_a.keyword").alias("markers_a"), F.col("set_b.keyword").alias("markers_b"))


def marker_share_by_edition(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Per edition and keyword of the list: entries containing it and their share of the edition's entries.

    Keywords with no match in an edition get a row with 0.
    """
    from .volumes import edition_of_volumes

    items = keyword_items(spark, root, list_id)
    entries = found_keywords(spark, root, list_id).join(edition_of_volumes(spark, root), "src_path")
    per = entries.select("edition", F.array_distinct("found.keyword").alias("k"))
    totals = per.groupBy("edition").agg(F.count(F.lit(1)).alias("total"))
    hits = per.select("edition", F.explode("k").alias("keyword")).groupBy("edition", "keyword").agg(
        F.count(F.lit(1)).alias("n_entries")
    )
    listed = F.array(*[F.lit(k) for k in sorted({k for _, k in items})]) if items else F.array().cast("array<string>")
    grid = totals.select("edition", "total", F.explode(listed).alias("keyword"))
    out = grid.join(hits, ["edition", "keyword"], "left")
    return out.select(
        "edition",
        "keyword",
        F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        (F.coalesce("n_entries", F.lit(0)) / F.col("total")).alias("share"),
    )


def approx_definition_length_quantiles(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Per keyword: n_entries and approximate p50, p90, p99 of the lengths of definitions containing it.

    Uses Spark's mergeable quantile summary (``percentile_approx``), one
    bounded-memory pass with an accuracy of 1/1000 of the rank.
    """
    items = keyword_items(spark, root, list_id)
    entries = segment_entries(spark, root)
    per = entries.select(
        F.char_length("definition").alias("len"),
        F.explode(
            F.array_distinct(F.transform(kw.matched_keywords(F.col("definition"), items), lambda x: x["keyword"]))
        ).alias("keyword"),
    )
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], 1000)
    agg = per.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_entries"), q.alias("q"))
    return agg.select(
        "keyword",
        "n_entries",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# Reference SQL (DuckDB dialect) for the jobs above, with the default keyword list.



TAGS_CTES = ENTRIES_CTES + "," + KEYWORDS_CTES + r""",
tags AS (
  SELECT e.src_path, e.entry_no, e.headword, k.ord, k.keyword
  FROM entries e JOIN keyword_list k ON contains(e.definition, k.keyword))"""

READ_KEYWORD_LIST_SQL = "WITH " + KEYWORDS_CTES + r"""
SELECT list_id, ord, keyword FROM keyword_list"""

TAG_KEYWORDS_SQL = "WITH " + TAGS_CTES + r"""
SELECT src_path, entry_no, headword, ord, keyword FROM tags"""

ENTRY_MARKERS_SQL = "WITH " + ENTRIES_CTES + "," + KEYWORDS_CTES + r"""
SELECT e.src_path, e.entry_no, e.headword,
       coalesce(list(k.keyword ORDER BY k.ord) FILTER (WHERE k.keyword IS NOT NULL), []::VARCHAR[]) AS markers,
       CAST(count(k.keyword) AS BIGINT) AS n_markers
FROM entries e LEFT JOIN keyword_list k ON contains(e.definition, k.keyword)
GROUP BY e.src_path, e.entry_no, e.headword"""

UNTAGGED_ENTRIES_SQL = "WITH " + TAGS_CTES + r"""
SELECT src_path, entry_no, headword, definition FROM entries
WHERE (src_path, entry_no) NOT IN (SELECT (src_path, entry_no) FROM tags)"""

LEXICON_SQL = "WITH " + TAGS_CTES + r"""
SELECT DISTINCT headword, keyword FROM tags"""

MARKER_SETS_PER_HEADWORD_SQL = "WITH " + TAGS_CTES + r"""
SELECT headword, list(keyword ORDER BY o) AS keywords, CAST(count(*) AS BIGINT) AS n_keywords
FROM (SELECT headword, keyword, min(ord) AS o FROM tags GROUP BY headword, keyword) GROUP BY headword"""

HEADWORD_MARKERS_SQL = "WITH " + ENTRIES_CTES + "," + KEYWORDS_CTES + r"""
SELECT e.headword, coalesce(string_agg(k.keyword, '' ORDER BY e.src_path, e.entry_no, k.ord), '') AS markers
FROM entries e LEFT JOIN keyword_list k ON contains(e.definition, k.keyword) GROUP BY e.headword"""

MARKER_FREQUENCY_BY_VOLUME_SQL = "WITH " + TAGS_CTES + r""",
totals AS (SELECT src_path, count(*) AS total FROM entries GROUP BY src_path)
SELECT t.src_path, t.keyword, CAST(count(DISTINCT t.entry_no) AS BIGINT) AS n_entries,
       count(DISTINCT t.entry_no) / any_value(v.total) AS share
FROM tags t JOIN totals v USING (src_path) GROUP BY t.src_path, t.keyword"""

MARKER_COOCCURRENCE_SQL = "WITH " + TAGS_CTES + r""",
found AS (SELECT DISTINCT src_path, entry_no, keyword FROM tags)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, CAST(count(*) AS BIGINT) AS n_entries
FROM found a JOIN found b ON a.src_path = b.src_path AND a.entry_no = b.entry_no AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword"""

ALL_KEYWORDS_CTES = r"""
all_keywords AS (
  SELECT list_id, name, CAST(generate_subscripts(k, 1) - 1 AS BIGINT) AS ord, unnest(k) AS keyword
  FROM (SELECT list_id, name, regexp_extract_all(
          CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '""" + KEYWORD_RUN_RE2 + r"""') AS k
        FROM keyword_files WHERE body IS NOT NULL))"""

KEYWORD_LIST_AUDIT_SQL = r"""
SELECT list_id, name,
       CASE WHEN body IS NULL THEN 'missing' WHEN len(k) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(coalesce(len(k), 0) AS BIGINT) AS n_keywords,
       CAST(coalesce(len(list_distinct(k)), 0) AS BIGINT) AS n_distinct,
       coalesce(starts_with(body, chr(65279)), false) AS has_bom,
       coalesce(contains(body, chr(13)), false) AS has_cr
FROM (SELECT list_id, name, body, regexp_extract_all(
        CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '""" + KEYWORD_RUN_RE2 + r"""') AS k
      FROM keyword_files)"""

KEYWORD_OVERLAP_AUDIT_SQL = "WITH " + ALL_KEYWORDS_CTES + r"""
SELECT DISTINCT a.list_id, a.name, a.keyword AS outer_keyword, b.keyword AS inner_keyword
FROM all_keywords a JOIN all_keywords b ON a.list_id = b.list_id
WHERE a.keyword <> b.keyword AND contains(a.keyword, b.keyword)"""

LEXICON_BY_LIST_SQL = "WITH " + ENTRIES_CTES + "," + ALL_KEYWORDS_CTES + r"""
SELECT DISTINCT k.list_id, k.name, e.headword, k.keyword
FROM entries e JOIN all_keywords k ON contains(e.definition, k.keyword)"""

CORPUS_TOKEN_TAGGING_SQL = "WITH " + TAGS_CTES + r""",
sets AS (
  SELECT headword, list(keyword ORDER BY o) AS keywords
  FROM (SELECT headword, keyword, min(ord) AS o FROM tags GROUP BY headword, keyword) GROUP BY headword),
toks AS (
  SELECT file_id, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS pos, unnest(t) AS token
  FROM (SELECT file_id, regexp_extract_all(body, '""" + TOKEN_RE2 + r"""') AS t FROM text_files WHERE body IS NOT NULL)),
cores AS (SELECT *, regexp_extract(token, '(?s)^[^A-Za-z]*(.*?)[^A-Za-z]*$', 1) AS core FROM toks)
SELECT c.file_id, c.pos, c.token, upper(c.core) AS word, s.keywords
FROM cores c JOIN sets s ON s.headword = upper(c.core)
WHERE c.core <> '' AND NOT regexp_matches(regexp_replace(c.core, '[\x00-\x7F]', '', 'g'), '\p{L}')"""

MARKER_SHARE_BY_EDITION_SQL = "WITH " + ENTRIES_CTES + "," + KEYWORDS_CTES + r""",
eds AS (SELECT src_path, coalesce(nullif(lower(trim(edition)), ''), 'unknown') AS edition FROM current_delivery),
ee AS (SELECT e.*, d.edition FROM entries e JOIN eds d USING (src_path)),
totals AS (SELECT edition, count(*) AS total FROM ee GROUP BY edition),
kws AS (SELECT DISTINCT keyword FROM keyword_list),
hits AS (
  SELECT ee.edition, k.keyword, count(DISTINCT (ee.src_path, ee.entry_no)) AS n
  FROM ee JOIN kws k ON contains(ee.definition, k.keyword) GROUP BY ee.edition, k.keyword)
SELECT t.edition, k.keyword, CAST(coalesce(h.n, 0) AS BIGINT) AS n_entries, coalesce(h.n, 0) / t.total AS share
FROM totals t CROSS JOIN kws k LEFT JOIN hits h ON h.edition = t.edition AND h.keyword = k.keyword"""
