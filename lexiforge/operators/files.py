"""Stored text files (one row per fetched file, body held whole): lines, offsets and tokens.

A line ends at LF, at CR LF or at a CR not followed by LF; a final terminator
adds no empty line and one U+FEFF at the start of a body is removed.  Empty and
null bodies give no lines.  Every stored row counts, re-fetched copies
included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_line_ends, strip_leading_bom, tokens


def body_lines(body: Column) -> Column:
    """Array of the lines of a body."""
    text = normalize_line_ends(strip_leading_bom(body))
    parts = F.split(text, "\n", -1)
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def file_lines(text_files: DataFrame) -> DataFrame:
    """One row per line: file_id, src_path, line_no, line."""
    return text_files.select("file_id", "src_path", F.posexplode(body_lines(F.col("body"))).alias("line_no", "line")).select(
        "file_id", "src_path", F.col("line_no").cast("long"), "line"
    )


def index_file_lines(text_files: DataFrame) -> DataFrame:
    """Lines with the byte offset where each starts, counting every line as ending in one LF.

    Columns: file_id, line_no, byte_offset, line.  The lines of one file come
    from one stored row, so the running sum is taken per file.
    """
    lines = file_lines(text_files)
    earlier = Window.partitionBy("file_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return lines.select(
        "file_id",
        "line_no",
        F.coalesce(F.sum(F.octet_length("line") + 1).over(earlier), F.lit(0)).cast("long").alias("byte_offset"),
        "line",
    )


def file_tokens(text_files: DataFrame) -> DataFrame:
    """One row per token of every body: file_id, pos, token."""
    return text_files.select("file_id", F.posexplode(tokens(F.col("body"))).alias("pos", "token")).select(
        "file_id", F.col("pos").cast("long"), "token"
    )


def file_texts(files: DataFrame) -> DataFrame:
    """The latest readable text of every path: src_path and text, with LF line ends and without a leading U+FEFF.

    Of several fetches of a path, the one fetched last counts, then the greatest file_id.
    """
    latest = files.where(F.col("body").isNotNull()).groupBy("src_path").agg(F.max(F.struct("fetched_at", "file_id")).alias("d"))
    chosen = files.join(latest.select(F.col("d.file_id").alias("file_id")), "file_id", "left_semi")
    return chosen.select("src_path", normalize_line_ends(strip_leading_bom(F.col("body"))).alias("text"))


def file_blocks(files: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Runs of ``n`` lines of each body, every line followed by LF: keys, block_no, text."""
    lines = files.select(*keys, body_lines(F.col("body")).alias("lines")).where(F.size("lines") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("lines"), F.lit(1)), F.lit(n))
    blocks = F.transform(starts, lambda i: F.concat(F.array_join(F.slice("lines", i, F.lit(n)), "\n"), F.lit("\n")))
    return lines.select(*keys, F.posexplode(blocks).alias("block_no", "text")).withColumn("block_no", F.col("block_no").cast("long"))
