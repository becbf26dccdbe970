"""Structured Streaming jobs over landing volume lines, and the incremental jobs that share their merges.

Each stream reads ``volume_lines`` as a file stream, keeps its progress in a
checkpoint folder and writes its tables below an output folder; both live under
the session's ``spark.checkpoint.dir`` unless given.  Started again with the same
folders, a job resumes after the last committed batch.  The functions run the
stream until all available input is processed (``availableNow``) and return the
result.  Lines may land before their delivery is registered: they are kept, and
count from the first run that finds the registration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_heading_whitespace
from ..operators import prefixes, volumes
from ..plans.corpus import TOKEN_RE2
from ..plans.lexicon import TAGS_CTES, keyword_items
from ..plans.volumes import DAY_MICROS, utc_day
from ..session import fresh_dir
from ..sources.tables import read_table
from . import merges

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """``volume_lines`` rows read as a stream from a Parquet file or a folder of Parquet files.

    The file source watches folders; a single file is watched through a glob
    that matches only that file.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_watchable(spark, path))


def _watchable(spark: SparkSession, path: str) -> str:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a stream to the end of its input, with its state off the heap unless the session says otherwise."""
    chosen = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, chosen or ROCKSDB)
    try:
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)


def _upserted(spark: SparkSession, changes: DataFrame, out: str, key: str) -> DataFrame:
    """Run a stream of changed totals, appending each batch, and return the last totals of every key."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/table/step={batch_id}")

    _run(spark, changes.writeStream.outputMode("update").foreachBatch(append), f"{out}/_checkpoint")
    rows = spark.read.parquet(f"{out}/table")
    last = rows.groupBy(key).agg(F.max(F.struct("step", *[c for c in changes.columns if c != key])).alias("t"))
    return last.select(key, "t.*").drop("step")


def stream_prefix_counts(
    spark: SparkSession, root: str, out_dir: str | None = None, stem: str = ".",
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Running prefix counts over landed lines; repeated rows count once however late they come."""
    src = line_stream(spark, source or f"{root}/volume_lines.parquet", files_per_batch)
    counts = (
        src.where(F.col("line").isNotNull())
        .dropDuplicates(["delivery_id", "line_no"])
        .select(F.explode(prefixes.prefixes_of(F.col("line"), stem)).alias("prefix"))
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _upserted(spark, counts, out_dir or fresh_dir(spark, "stream_prefix_counts"), "prefix")


def stream_daily_landing(
    spark: SparkSession, root: str, out_dir: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Per UTC day of upload registration: landed rows, heading lines and deliveries.

    The stream counts per delivery; the day comes from the registered
    deliveries when the result is read.  So rows count however late they land,
    30 days and more, and also when they land before their registration.
    """
    heading = trim_heading_whitespace(F.col("line")).rlike(r"\A[A-Z]{2,20}\z")
    src = line_stream(spark, source or f"{root}/volume_lines.parquet", files_per_batch)
    per_delivery = (
        src.select("delivery_id", "line_no", F.coalesce(heading, F.lit(False)).cast("long").alias("heading"))
        .dropDuplicates(["delivery_id", "line_no"])
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("heading").alias("n_heading_lines"))
    )
    landed = _upserted(spark, per_delivery, out_dir or fresh_dir(spark, "stream_daily_landing"), "delivery_id")
    days = read_table(spark, root, "deliveries").select("delivery_id", utc_day(F.col("loaded_at")).alias("day"))
    return landed.join(days, "delivery_id").groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_heading_lines").alias("n_heading_lines"), F.count(F.lit(1)).alias("n_deliveries")
    )


def stream_late_lines(
    spark: SparkSession, root: str, out_dir: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Rows landing more than 24 hours after their upload's registration, written as they are found.

    Rows whose delivery is not registered yet are set aside beside them and
    judged when the result is read.
    """
    out = out_dir or fresh_dir(spark, "stream_late_lines")
    registered = read_table(spark, root, "deliveries").select("delivery_id", F.col("loaded_at").alias("registered_at"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("registered_at")
    late = delay > F.lit(DAY_MICROS)
    src = line_stream(spark, source or f"{root}/volume_lines.parquet", files_per_batch)
    rows = src.select("delivery_id", "src_path", "line_no", "loaded_at").join(registered, "delivery_id", "left")
    found = rows.where(late | F.col("registered_at").isNull()).withColumn("registered", F.col("registered_at").isNotNull())
    writer = found.writeStream.outputMode("append").partitionBy("registered").format("parquet").option("path", f"{out}/table")
    _run(spark, writer, f"{out}/_checkpoint")
    table = spark.read.schema(found.schema).parquet(f"{out}/table")
    aside = table.where(~F.col("registered")).drop("registered_at", "registered").join(registered, "delivery_id").where(late)
    every = table.where("registered").drop("registered").unionByName(aside).dropDuplicates(["delivery_id", "line_no"])
    return every.select(
        "delivery_id", "src_path", "line_no", "loaded_at", "registered_at", (delay / F.lit(3_600_000_000.0)).alias("delay_hours")
    )


def _merge_stream(
    spark: SparkSession, root: str, out: str, source: str | None, files_per_batch: int | None,
    contents: Callable[[DataFrame], DataFrame] | None = None, table: str | None = None,
) -> None:
    """Land every batch and bring the volumes of ``table`` up to date, and once more for deliveries registered since."""

    def update() -> None:
        newest = merges.landed_volumes(spark, out, read_table(spark, root, "deliveries"))
        merges.upsert_volumes(spark, table or out, newest, contents)

    def land(batch: DataFrame, batch_id: int) -> None:
        merges.land(spark, out, batch, batch_id)
        update()

    src = line_stream(spark, source or f"{root}/volume_lines.parquet", files_per_batch)
    _run(spark, src.writeStream.foreachBatch(land), f"{out}/_checkpoint")
    update()


def stream_current_volumes(
    spark: SparkSession, root: str, out_dir: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """The current-volumes table maintained from the stream: a newer delivery changes one row and rewrites no text."""
    out = out_dir or fresh_dir(spark, "stream_current_volumes")
    _merge_stream(spark, root, out, source, files_per_batch)
    current = merges.known_volumes(spark, out)
    return merges.lines_of(merges.landed_lines(spark, out, current), current)


def stream_lexicon(
    spark: SparkSession, root: str, out_dir: str | None = None, list_id: int | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """The lexicon kept current from the stream: only volumes whose lines changed are cut again."""
    out = out_dir or fresh_dir(spark, "stream_lexicon")
    items = keyword_items(spark, root, list_id)
    pairs = lambda changed: merges.pairs_of(merges.landed_lines(spark, out, changed), changed, items)
    table = merges.lexicon_folder(out, items)
    _merge_stream(spark, root, out, source, files_per_batch, pairs, table)
    return merges.lexicon_of(merges.volume_contents(spark, table, merges.PAIRS_SCHEMA))


def current_volume_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The current-volumes table, brought up to date with whatever landed since the last run on ``out_dir``."""
    out = out_dir or fresh_dir(spark, "current_volume_merge")
    lines, deliveries = read_table(spark, root, "volume_lines"), read_table(spark, root, "deliveries")
    newest = volumes.newest_deliveries(volumes.delivery_stats(lines), deliveries)
    merges.upsert_volumes(spark, out, newest, lambda changed: merges.lines_of(lines, changed))
    return merges.volume_contents(spark, out, merges.LINES_SCHEMA)


def lexicon_incremental_upsert(spark: SparkSession, root: str, out_dir: str | None = None, list_id: int | None = None) -> DataFrame:
    """The lexicon with n_volumes, brought up to date: only volumes that changed since the last run are cut again."""
    out = out_dir or fresh_dir(spark, "lexicon_incremental_upsert")
    lines, deliveries = read_table(spark, root, "volume_lines"), read_table(spark, root, "deliveries")
    items = keyword_items(spark, root, list_id)
    newest = volumes.newest_deliveries(volumes.delivery_stats(lines), deliveries)
    table = merges.lexicon_folder(out, items)
    merges.upsert_volumes(spark, table, newest, lambda changed: merges.pairs_of(lines, changed, items))
    return merges.lexicon_of(merges.volume_contents(spark, table, merges.PAIRS_SCHEMA))


# Reference SQL (DuckDB dialect): the final tables once the whole input has streamed in.

STREAM_PREFIX_COUNTS_SQL = r"""
WITH rows AS (SELECT delivery_id, line_no, first(line) AS line FROM volume_lines WHERE line IS NOT NULL
              GROUP BY delivery_id, line_no)
SELECT substr(token, 1, instr(token, '.') - 1) AS prefix, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, '""" + TOKEN_RE2 + r"""')) AS token FROM rows)
WHERE instr(token, '.') > 1 GROUP BY 1"""

STREAM_DAILY_LANDING_SQL = r"""
WITH rows AS (SELECT delivery_id, line_no, first(line) AS line FROM volume_lines GROUP BY delivery_id, line_no)
SELECT DATE '1970-01-01' + CAST(epoch_us(d.loaded_at) // 86400000000 AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE regexp_full_match(
         trim(r.line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[A-Z]{2,20}')) AS BIGINT) AS n_heading_lines,
       CAST(count(DISTINCT r.delivery_id) AS BIGINT) AS n_deliveries
FROM rows r JOIN deliveries d USING (delivery_id) GROUP BY 1"""

STREAM_LATE_LINES_SQL = r"""
SELECT v.delivery_id, first(v.src_path) AS src_path, v.line_no, first(v.loaded_at) AS loaded_at,
       first(d.loaded_at) AS registered_at,
       (epoch_us(first(v.loaded_at)) - epoch_us(first(d.loaded_at))) / 3600000000.0 AS delay_hours
FROM volume_lines v JOIN deliveries d USING (delivery_id)
WHERE epoch_us(v.loaded_at) - epoch_us(d.loaded_at) > 86400000000
GROUP BY v.delivery_id, v.line_no"""

LEXICON_SUPPORT_SQL = "WITH " + TAGS_CTES + r"""
SELECT headword, keyword, CAST(count(DISTINCT src_path) AS BIGINT) AS n_volumes FROM tags GROUP BY headword, keyword"""
