"""End-to-end jobs that write their results: sorted TAB-separated text and tables.

Text output is one record per line, ``key TAB value LF``, UTF-8, with no
header, quoting or escaping.  Writing into a folder that already exists fails
before anything is written.  Sorted output is written as range-partitioned
part files in order (part 0 holds the least keys), never funnelled into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ordering, volumes
from ..operators.keywords import select_list
from ..operators.lexicon import lexicon_history
from ..session import fresh_dir, saved_table
from ..sources.tables import read_table
from . import corpus
from .lexicon import headword_markers, keyword_items, lexicon


def write_kv_text(df: DataFrame, path: str, key: Column, value: Column, order: list[Column] | None = None) -> None:
    """Write ``key TAB value`` records as text; fails if ``path`` exists."""
    out = df.select(F.concat(key, F.lit("\t"), value.cast("string")).alias("value"), *(order or []))
    if order:
        out = out.orderBy(*order).select("value")
    out.write.mode("errorifexists").text(path)


def read_kv_text(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read back ``key TAB value`` records whose keys and values hold no TAB or LF."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts.getItem(0).alias(key), parts.getItem(1).alias(value))


def prefix_count_job(spark: SparkSession, root: str, out_dir: str | None = None, stem: str = ".") -> DataFrame:
    """Count the prefixes of the volume texts and write ``prefix TAB n`` sorted by prefix bytes."""
    out_dir = out_dir or fresh_dir(spark, "prefix_count_job")
    counts = saved_table(corpus.volume_prefix_counts(spark, root, stem), "prefix_counts")
    write_kv_text(counts, out_dir, F.col("prefix"), F.col("n"), [F.col("prefix")])
    return counts.select("prefix", "n")


def definition_pairs_job(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 100) -> DataFrame:
    """Cut ``n``-line blocks into raw pairs and write ``raw_key TAB raw_value`` sorted by key bytes."""
    out_dir = out_dir or fresh_dir(spark, "definition_pairs_job")
    # Values span lines, so the pairs are kept once as a table and both outputs come from it.
    table = fresh_dir(spark, "definition_pairs")
    corpus.block_raw_pairs(spark, root, n).write.parquet(table)
    pairs = spark.read.parquet(table)
    write_kv_text(pairs, out_dir, F.col("raw_key"), F.col("raw_value"), [F.col("raw_key"), F.col("raw_value")])
    return pairs


def headword_markers_job(spark: SparkSession, root: str, out_dir: str | None = None, list_id: int | None = None) -> DataFrame:
    """Concatenated markers per headword, written as ``headword TAB markers`` sorted by headword bytes."""
    out_dir = out_dir or fresh_dir(spark, "headword_markers_job")
    hm = headword_markers(spark, root, list_id)
    write_kv_text(hm, out_dir, F.col("headword"), F.col("markers"), [F.col("headword")])
    # Headwords are capitals and markers are whitespace-free keywords: the records read back exactly.
    return read_kv_text(spark, out_dir, "headword", "markers")


def lexicon_build_job(spark: SparkSession, root: str, out_dir: str | None = None, list_id: int | None = None) -> DataFrame:
    """Write the (headword, keyword) lexicon as a Parquet table and return it as written."""
    out_dir = out_dir or fresh_dir(spark, "lexicon_build_job")
    lexicon(spark, root, list_id).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def lexicon_history_job(spark: SparkSession, root: str, out_dir: str | None = None, list_id: int | None = None) -> DataFrame:
    """Write when each pair of the lexicon held, over all deliveries: headword, keyword, valid_from, valid_to."""
    out_dir = out_dir or fresh_dir(spark, "lexicon_history_job")
    lexicon_history(*corpus._vl(spark, root), keyword_items(spark, root, list_id)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def line_shuffle_job(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Key every volume line by a repeatable random value and write ``shuffle_key TAB line`` in key order."""
    out_dir = out_dir or fresh_dir(spark, "line_shuffle_job")
    # Saved, since sorting samples the lines before it reads them.
    lines = saved_table(volumes.volume_lines_logical(*corpus._vl(spark, root)).select("src_path", "line_no", "line"), "numbered-lines")
    # The key follows from the row, so it is computed where it is needed and not shuffled with the text.
    key = ordering.shuffle_key(seed, "src_path", "line_no")
    placed = ordering.with_position(lines, [key, F.col("src_path"), F.col("line_no")])
    write_kv_text(placed, out_dir, key, F.col("line"))
    return placed.select("src_path", "line_no", "line", key.alias("shuffle_key"), "pos")


def shuffle_lines(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Lines of the stored text files in a repeatable random order: file_id, line_no, line, shuffle_key, pos."""
    lines = corpus.read_file_lines(spark, root).select("file_id", "line_no", "line")
    keyed = lines.withColumn("shuffle_key", ordering.shuffle_key(seed, "file_id", "line_no"))
    return ordering.with_position(keyed, [F.col("shuffle_key"), F.col("file_id"), F.col("line_no")])


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Entries ordered by headword bytes, then src_path bytes, then entry_no: pos, headword, src_path, entry_no."""
    e = corpus.segment_entries(spark, root).select("headword", "src_path", "entry_no")
    placed = ordering.with_position(e, [F.col("headword"), F.col("src_path"), F.col("entry_no")])
    return placed.select("pos", "headword", "src_path", "entry_no")


def normalized_picks(picks: DataFrame) -> DataFrame:
    """Editors' decisions with prefix and action normalised; the latest per list and prefix decides."""
    p = picks.select(
        "list_id",
        F.regexp_replace(F.trim("prefix"), r"\.\z", "").alias("prefix"),
        F.lower(F.trim("action")).alias("action"),
        "picked_at",
        "pick_id",
    )
    latest = p.groupBy("list_id", "prefix").agg(F.max(F.struct("picked_at", "pick_id", "action")).alias("d"))
    return latest.select("list_id", "prefix", F.col("d.action").alias("action"))


def curate(counts: DataFrame, picks: DataFrame, stem: str = ".") -> DataFrame:
    """Kept prefixes with counts as an ordered marker list: ord, keyword, n.

    The result has at most one row per editor decision, so the final
    numbering runs over a small, bounded set.
    """
    kept = picks.where(F.col("action") == "keep").select("prefix")
    rows = counts.join(kept, "prefix", "left_semi")
    order = Window.orderBy(F.col("n").asc(), F.col("prefix").asc())
    return rows.select(
        (F.row_number().over(order) - 1).cast("long").alias("ord"),
        F.concat(F.col("prefix"), F.lit(stem)).alias("keyword"),
        F.col("n").cast("long"),
    )


def _list_picks(spark: SparkSession, root: str, list_id: int | None) -> DataFrame:
    files = read_table(spark, root, "keyword_files")
    ids = select_list(files, list_id).select("list_id")
    return normalized_picks(read_table(spark, root, "prefix_picks").join(ids, "list_id", "left_semi"))


def curate_markers(spark: SparkSession, root: str, list_id: int | None = None) -> DataFrame:
    """Apply the editors' decisions of a list to the prefix counts of the stored text files."""
    return curate(corpus.prefix_counts(spark, root, "."), _list_picks(spark, root, list_id))


def marker_curation_job(spark: SparkSession, root: str, out_dir: str | None = None, list_id: int | None = None) -> DataFrame:
    """Curate markers from the volume prefix counts and write them as a keyword file, one per line."""
    out_dir = out_dir or fresh_dir(spark, "marker_curation_job")
    markers = saved_table(curate(corpus.volume_prefix_counts(spark, root, "."), _list_picks(spark, root, list_id)), "curated_markers")
    # The curated list has at most one row per editor decision: one small file.
    markers.orderBy("ord").select("keyword").coalesce(1).write.mode("errorifexists").text(out_dir)
    return markers


def write_pairs_text(spark: SparkSession, root: str, out_dir: str | None = None, stem: str = ".") -> DataFrame:
    """Write the text-file prefix counts as ``prefix TAB n`` records and return the records as read back."""
    out_dir = out_dir or fresh_dir(spark, "write_pairs_text")
    # Records come from the saved counts: a text reader would take a leading U+FEFF for a byte-order mark.
    counts = saved_table(corpus.prefix_counts(spark, root, stem), "prefix_counts")
    write_kv_text(counts, out_dir, F.col("prefix"), F.col("n"))
    return counts.select(F.concat("prefix", F.lit("\t"), F.col("n").cast("string")).alias("record"))


# Reference SQL (DuckDB dialect) for the jobs above.

SORT_BY_KEY_SQL = "WITH " + corpus.ENTRIES_CTES + r"""
SELECT CAST(row_number() OVER (ORDER BY headword, src_path, entry_no) - 1 AS BIGINT) AS pos, headword, src_path, entry_no
FROM entries"""

PICKS_CTES = r"""
picks AS (
  SELECT p.list_id, regexp_replace(trim(p.prefix), '\.$', '') AS prefix, lower(trim(p.action)) AS action,
         p.picked_at, p.pick_id
  FROM prefix_picks p JOIN keyword_files k ON k.list_id = p.list_id AND k.name = 'pos-markers-ordered'),
decided AS (
  SELECT prefix, arg_max(action, (picked_at, pick_id)) AS action FROM picks GROUP BY prefix)"""

CURATE_MARKERS_SQL = "WITH " + PICKS_CTES + r""",
counts AS (""" + corpus.PREFIX_COUNTS_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY c.n, c.prefix) - 1 AS BIGINT) AS ord, c.prefix || '.' AS keyword, c.n
FROM counts c JOIN decided d ON d.prefix = c.prefix AND d.action = 'keep'"""

MARKER_CURATION_JOB_SQL = "WITH " + PICKS_CTES + r""",
counts AS (""" + corpus.VOLUME_PREFIX_COUNTS_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY c.n, c.prefix) - 1 AS BIGINT) AS ord, c.prefix || '.' AS keyword, c.n
FROM counts c JOIN decided d ON d.prefix = c.prefix AND d.action = 'keep'"""

WRITE_PAIRS_TEXT_SQL = r"""
SELECT prefix || chr(9) || CAST(n AS VARCHAR) AS record FROM (""" + corpus.PREFIX_COUNTS_SQL + ")"
