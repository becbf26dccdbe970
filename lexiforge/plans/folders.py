"""The prefix, definition and lexicon jobs on a folder of plain text files.

``in_dir`` is any folder that Spark can read; every file below it counts, with
LF, CR LF or CR line ends and with or without a leading U+FEFF.  A large file is
read by many tasks.  Each job writes TAB-separated text to ``out_dir``, a new
folder, and returns its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lexicon, prefixes, segments
from ..operators.keywords import keywords_of
from ..operators.volumes import ordered_concat
from ..session import fresh_dir, saved_table
from ..sources.text import read_folder_lines
from .jobs import write_kv_text


def folder_prefix_job(spark: SparkSession, in_dir: str, out_dir: str | None = None, stem: str = ".") -> DataFrame:
    """Counts every string before the stem (prefix, n) and writes ``prefix TAB n`` sorted by prefix bytes."""
    counts = saved_table(prefixes.count_prefixes(spark.read.option("recursiveFileLookup", True).text(in_dir), "value", stem), "folder_prefixes")
    write_kv_text(counts, out_dir or fresh_dir(spark, "folder_prefix_job"), F.col("prefix"), F.col("n"), [F.col("prefix")])
    return counts


def folder_definition_job(spark: SparkSession, in_dir: str, out_dir: str | None = None, n: int = 100) -> DataFrame:
    """Cuts blocks of ``n`` lines into raw pairs and writes ``raw_key TAB raw_value`` sorted by key bytes.

    Columns: file_name, block_no, pair_no, raw_key, raw_value.
    """
    place = [F.col("src_path"), F.col("file_name"), F.floor(F.col("line_no") / n).alias("block_no")]
    text = ordered_concat(F.col("line_no"), F.concat("line", F.lit("\n"))).alias("text")
    blocks = read_folder_lines(spark, in_dir).groupBy(*place).agg(text)
    pairs = saved_table(segments.segment_raw(blocks, ["file_name", "block_no"]), "folder_pairs")
    order = [F.col("raw_key"), F.col("raw_value")]
    write_kv_text(pairs, out_dir or fresh_dir(spark, "folder_definition_job"), *order, order)
    return pairs


def read_keyword_file(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The keywords of a text file with their places; none for an empty file, an error for a missing one."""
    found = spark.read.text(path, wholetext=True).select(F.posexplode(keywords_of(F.col("value"))).alias("ord", "keyword"))
    return [(r["ord"], r["keyword"]) for r in found.collect()]


def folder_lexicon_job(spark: SparkSession, in_dir: str, keyword_path: str, out_dir: str | None = None) -> DataFrame:
    """Pairs each headword with the keywords in its definitions and writes ``headword TAB keyword`` lines."""
    items = read_keyword_file(spark, keyword_path)
    # The reader has taken a leading U+FEFF away already.
    lines = read_folder_lines(spark, in_dir).withColumn("is_first", F.lit(False))
    pairs = saved_table(lexicon.lexicon_pairs(lexicon.line_keywords(lines, items)), "folder_lexicon")
    write_kv_text(pairs, out_dir or fresh_dir(spark, "folder_lexicon_job"), F.col("headword"), F.col("keyword"))
    return pairs
