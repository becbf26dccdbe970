"""Samples and approximate statistics computed in one bounded-memory pass.

Distinct headwords use mergeable HyperLogLog sketches (``hll_sketch_agg``):
one sketch per volume, unioned for the all-volumes row, so the entries are read
once.  Heavy hitters use exact counting with partial aggregation, which meets
any error bound and keeps per-task memory bounded by spilling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ordering
from .corpus import segment_entries, volume_prefix_counts
from .volumes import with_total

# 2**14 registers: about 0.8 % standard error.
HLL_LG_K = 14


def sampled_entry_audit(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable random sample of entries, each kept with probability ``fraction``."""
    return ordering.sample_rows(segment_entries(spark, root), fraction, seed, ["src_path", "entry_no"])


def approx_distinct_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Per volume and over all volumes ('*'): exact entries and estimated distinct headwords."""
    e = segment_entries(spark, root)
    per = e.groupBy("src_path").agg(
        F.count(F.lit(1)).alias("n_entries"), F.hll_sketch_agg("headword", HLL_LG_K).alias("sk")
    )
    overall = per.agg(
        F.lit("*").alias("src_path"),
        F.sum("n_entries").alias("n_entries"),
        F.hll_union_agg("sk").alias("sk"),
    )
    both = per.unionByName(overall)
    return both.select(
        "src_path",
        F.col("n_entries").cast("long"),
        F.least(F.hll_sketch_estimate("sk"), F.col("n_entries")).cast("long").alias("approx_headwords"),
    )


def approx_prefix_heavy_hitters(
    spark: SparkSession, root: str, phi: float = 0.001, eps: float = 0.0001, stem: str = "."
) -> DataFrame:
    """Prefixes making up at least ``phi`` of all prefix occurrences: prefix, approx_n, total."""
    if not 0 <= eps <= phi:
        raise ValueError("need 0 <= eps <= phi")
    counts = volume_prefix_counts(spark, root, stem)
    total = counts.agg(F.sum("n").cast("long"))
    withn = with_total(counts, total, "total")
    return withn.where(F.col("n") >= F.lit(phi) * F.col("total")).select(
        "prefix", F.col("n").cast("long").alias("approx_n"), "total"
    )
