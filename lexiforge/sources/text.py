"""A folder of plain text files, read line by line or file by file.

``read_folder_lines`` lets many tasks read one large file and still numbers its
lines from the start of the file.  ``read_text_folder`` gives each file as one
row with its whole body, in the shape of the stored text files; a single file
must fit in one row.

Lines end at LF, at CR LF or at a lone CR.  Spark's file scan skips zero-length
files, so an empty file gives no row (it has no lines either).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved_table


def read_text_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Files below ``path``: file_id (64-bit hash of the path), src_path, body, fetched_at (modification time), file_name."""
    raw = spark.read.option("recursiveFileLookup", recursive).text(path, wholetext=True)
    meta = raw.select(
        F.col("_metadata.file_path").alias("src_path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_name").alias("file_name"),
    )
    return meta.select(F.xxhash64("src_path").alias("file_id"), "src_path", "body", "fetched_at", "file_name")


def read_folder_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """The lines of all files below ``path``: src_path, file_name, line_no (from 0 in each file) and line.

    Spark cuts a large file into splits and numbers the rows of each split in
    order.  The lines of the splits before it are what a split's numbers lack;
    they come from a running sum over the splits, so no line is shuffled.  A
    U+FEFF at the start of a file is not part of its first line.
    """
    raw = spark.read.option("recursiveFileLookup", recursive).text(path)
    scan = raw.select(
        F.col("_metadata.file_path").alias("src_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    # Saved, because a second scan need not give the same row numbers.
    rows = saved_table(scan, "folder-lines")
    earlier = Window.partitionBy("src_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("src_path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    bases = splits.select("src_path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("base"))
    return rows.join(bases, ["src_path", "split"]).select("src_path", "file_name", (F.col("row") + F.col("base")).alias("line_no"), "line")
