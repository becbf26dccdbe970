"""Current volumes and their lexicon kept up to date as lines and deliveries land.

A small table, ``volumes``, names each volume's current delivery.  Bringing it up
to date appends one row per volume whose current delivery, or its number of
landed rows, has changed; the latest row of a volume counts.  What is derived
from a volume (its lines, or the pairs of its lexicon) is written for the
changed volumes only, as a new part of ``contents``, and the volume's row names
that part.  That row is written last, so a run that stopped half-way leaves
nothing visible and the next one does its work again.  Parts that no volume
names any more stay until the folder is deleted.

Streams keep the landed lines themselves, with row counts per delivery and
step.  Lines that land before their delivery is registered wait there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lexicon as lx
from ..operators import segments, volumes
from ..session import saved_table

VOLUMES_SCHEMA = (
    "src_path string, delivery_id bigint, registered_at timestamp, first_line_no bigint, n_rows bigint, part string, version bigint"
)
LINES_SCHEMA = "src_path string, line_no bigint, line string, delivery_id bigint, loaded_at timestamp"
PAIRS_SCHEMA = "src_path string, headword string, keyword string"
LANDED_SCHEMA = "delivery_id bigint, line_no bigint, line string, loaded_at timestamp, step bigint"
ARRIVALS_SCHEMA = "delivery_id bigint, first_line_no bigint, n_rows bigint, step bigint"


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows written below ``folder`` so far; none if nothing was."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def known_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row of every volume."""
    rows = _read(spark, f"{folder}/volumes", VOLUMES_SCHEMA)
    rest = [c for c in rows.columns if c not in ("src_path", "version")]
    return rows.groupBy("src_path").agg(F.max(F.struct("version", *rest)).alias("v")).select("src_path", "v.*")


def upsert_volumes(
    spark: SparkSession, folder: str, newest: DataFrame, contents: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Bring the volumes up to ``newest``, writing ``contents(changed volumes)`` as their new part."""
    known = known_volumes(spark, folder)
    same = [newest[c].eqNullSafe(known[c]) for c in ("src_path", "delivery_id", "n_rows")]
    changed = saved_table(newest.join(known, same[0] & same[1] & same[2], "left_anti"), "changed-volumes")
    if changed.isEmpty():
        return
    version = (known.agg(F.max("version")).first()[0] or 0) + 1
    part = f"v{version}-{uuid.uuid4().hex}"
    if contents:
        contents(changed).write.parquet(f"{folder}/contents/part={part}")
    rows = changed.withColumns({"part": F.lit(part), "version": F.lit(version).cast("long")})
    rows.select(*known.columns).write.mode("append").parquet(f"{folder}/volumes")


def volume_contents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of every volume's current part."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/contents/part=none")
    rows = spark.read.schema(f"{schema}, part string").parquet(f"{folder}/contents")
    known = known_volumes(spark, folder).select(F.col("src_path").alias("path"), F.col("part").alias("current"))
    current = F.col("src_path").eqNullSafe(F.col("path")) & (F.col("part") == F.col("current"))
    return rows.join(known, current, "left_semi").drop("part")


def lines_of(lines: DataFrame, current: DataFrame) -> DataFrame:
    """The lines of the given current deliveries, one row per line number."""
    rows = volumes.line_rows_of(lines, current.select("src_path", "delivery_id", "first_line_no"))
    return rows.select("src_path", "line_no", "line", "delivery_id", "loaded_at")


def pairs_of(lines: DataFrame, current: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """src_path, headword, keyword: the lexicon pairs that each of the given volumes supports."""
    rows = volumes.landed_rows_of(lines, current.select("src_path", "delivery_id", "first_line_no"))
    found = lx.line_keywords(rows, items)
    return lx.tag_keywords(found).select("src_path", "headword", "keyword").distinct()


def lexicon_folder(folder: str, items: list[tuple[int, str]]) -> str:
    """Where the pairs of one keyword list are kept.  Another list, or a changed one, starts anew from all volumes."""
    keywords = "\n".join(sorted({keyword for _, keyword in items}))
    return f"{folder}/lexicon-{sha256(keywords.encode()).hexdigest()[:16]}"


def lexicon_of(pairs: DataFrame) -> DataFrame:
    """headword, keyword, n_volumes from the pairs of the current volumes."""
    return pairs.groupBy("headword", "keyword").agg(F.count(F.lit(1)).alias("n_volumes"))


def land(spark: SparkSession, folder: str, batch: DataFrame, step: int) -> None:
    """Keep a batch of landed lines.  A batch that lands again adds copies, which readers drop."""
    lines = f"{folder}/lines/step={step}"
    batch.select("delivery_id", "line_no", "line", "loaded_at").write.mode("append").parquet(lines)
    volumes.delivery_stats(spark.read.parquet(lines)).write.mode("append").parquet(f"{folder}/arrivals/step={step}")


def landed_volumes(spark: SparkSession, folder: str, deliveries: DataFrame) -> DataFrame:
    """Each volume's current delivery among those with landed lines."""
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{folder}/arrivals")
    stats = arrivals.groupBy("delivery_id").agg(F.min("first_line_no").alias("first_line_no"), F.sum("n_rows").alias("n_rows"))
    return volumes.newest_deliveries(stats, deliveries)


def landed_lines(spark: SparkSession, folder: str, current: DataFrame) -> DataFrame:
    """Landed lines of the steps that hold lines of the given deliveries; other steps are not read."""
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{folder}/arrivals")
    steps = arrivals.join(current, "delivery_id", "left_semi").select("step").distinct().collect()
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{folder}/lines").where(F.col("step").isin([s["step"] for s in steps]))
