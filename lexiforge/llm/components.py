"""Connected components of a graph given as links, by alternating star contraction.

Every round hangs each node's larger neighbours, then its smaller ones, on the
smallest node it can see.  Links never grow in number and the rounds grow with
the logarithm of a component's size, so long chains end quickly.  Links stay
distributed; each round is written below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved_table


def _rehung(links: DataFrame) -> DataFrame:
    """One round over links (node, root) with node > root."""
    both = links.union(links.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    large = both.join(least, "node").where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    return small.where(F.col("node") != F.col("root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of each component, which is the root.

    ``links`` has two columns of one integer type; loops, repeats and either
    direction are fine.  No links give no rows.
    """
    a, b = (F.col(c) for c in links.columns)
    now = saved_table(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(a != b).distinct(), "links")
    mark = None
    while True:
        new_mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if new_mark == mark or new_mark[0] == 0:
            return now
        mark = new_mark
        now = saved_table(_rehung(now), "links")
