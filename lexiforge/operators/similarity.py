"""Set-similarity self-join: pairs of sets whose Jaccard similarity reaches a threshold.

From a threshold of ``LEAST_FOR_PARTS`` on, two such sets differ in few elements.
Each set is dealt into more parts than that, by the hashes of its elements, so
some part is the same in both (``part_keys``; after Arasu, Ganti and Kaushik,
"Efficient exact set-similarity joins", VLDB 2006).  Sets are compared where a
whole part is equal, which frequent elements alone seldom cause, and no element
need be counted.

For lower thresholds the join uses prefix filtering (Bayardo, Ma and Srikant, "Scaling up all
pairs similarity search", WWW 2007; run in parallel as in Vernica, Carey and
Li, "Efficient parallel set-similarity joins using MapReduce", SIGMOD 2010):

* every element is ranked by how many sets hold it, rarest first;
* a set of ``n`` elements keeps its ``n - ceil(t * n) + 1`` rarest elements as
  its *prefix*.  Two sets with Jaccard >= t always share a prefix element, so
  joining prefixes on the element finds every qualifying pair;
* the candidates also pass the size filter ``t * |A| <= |B| <= |A| / t`` and
  are then verified with their exact Jaccard similarity.

The result is exact: no pair at or above the threshold is missed and none
below it is kept.  Because prefixes hold the rarest elements, an element that
occurs in a large share of all sets is seldom in a prefix, so the groups the
prefix join pairs up stay small even when a few elements are everywhere.
Sets that are identical are collapsed to one before the join (see
``near_duplicate_rows``), so repeated texts never enter it more than once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table

# Words: maximal runs of characters other than space, TAB, LF, VT, FF and CR.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

# Below this threshold the parts of sets would hold too few elements to tell sets apart.
LEAST_FOR_PARTS = 0.8


def words_of(text: Column) -> Column:
    """The words of a text, in order, case kept."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def shingles_of(words: Column, k: int = 3) -> Column:
    """The distinct runs of ``k`` consecutive words, each joined by one space, sorted.

    Words hold no space, so the joined form is unambiguous.  A text with fewer
    than ``k`` words has no shingles.
    """
    n = F.size(words)
    starts = F.greatest(n - k + 1, F.lit(0))
    # The words are no part of the inner function, or Spark would split the text again for every run.
    runs = F.arrays_zip(*[F.slice(words, F.lit(i + 1), starts) for i in range(k)])
    joined = F.transform(runs, lambda run: F.concat_ws(" ", *[run.getField(str(i)) for i in range(k)]))
    return F.array_sort(F.array_distinct(joined))


def set_key(elems: Column) -> Column:
    """A content address of a sorted set of strings that hold no LF."""
    return F.sha2(F.array_join(elems, "\n"), 256)


def prefix_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set's prefix: key, n, elem for its ``n - ceil(t*n) + 1`` rarest elements.

    ``sets`` has key (unique) and elems (distinct strings).  The element
    counts are a partial aggregation; the join that attaches them to the
    exploded sets is where a very common element becomes a skewed key, which
    adaptive execution splits.
    """
    exploded = sets.select("key", F.size("elems").alias("n"), F.explode("elems").alias("elem"))
    freq = exploded.groupBy("elem").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "elem").withColumn(
        "pos", F.row_number().over(Window.partitionBy("key").orderBy("df", "elem"))
    )
    keep = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")) + 1
    return ranked.where(F.col("pos") <= keep).select("key", "n", "elem")


def part_keys(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of sets (id, hashes) such that two different sets with Jaccard >= ``threshold`` share one: rows id, part.

    Sizes fall into levels so wide that the sizes of such sets are at most one
    level apart.  Every set gets the keys of its own level and of the one below.
    A level fixes how many elements may differ, and the number of parts.  Should
    all elements of a set lie in so few parts that each may differ, the set also
    gets a key that stands for its level alone.
    """
    step = math.log(1 / threshold) + 1e-6

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy().astype(np.int64)
            hashes = batch.column(1).flatten().to_numpy().view(np.uint64)
            for lower in (0, 1):
                level = np.floor(np.log(sizes) / step).astype(np.int64) - lower
                differ = np.floor(np.exp(step * (level + 1)) * (1 - threshold) / threshold + 1e-6).astype(np.int64)
                # Where no element may differ, only equal sets are similar.
                n_parts = np.where(differ > 0, differ + 2 + differ // 8, 0)
                first = np.cumsum(n_parts) - n_parts
                used = np.repeat(differ > 0, sizes)
                mine, owner = hashes[used], np.repeat(np.arange(len(ids)), sizes)[used]
                slot = first[owner] + (mine % n_parts[owner].astype(np.uint64)).astype(np.int64)
                content = np.zeros(n_parts.sum(), np.uint64)
                np.add.at(content, slot, mine)
                filled = np.flatnonzero(np.bincount(slot, minlength=len(content)))
                of = np.repeat(np.arange(len(ids)), n_parts)[filled]
                salt = level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                part = content[filled] + salt[of] + (filled - first[of] + 1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
                few = np.flatnonzero((differ > 0) & (np.bincount(of, minlength=len(ids)) <= differ))
                found = np.concatenate([part, salt[few]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids[np.concatenate([of, few])]), pa.array(found)], ["id", "part"])

    return keys


def candidates_by_parts(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets (key, hashes) that share a key of ``part_keys``: key_a < key_b."""
    numbered = saved_table(sets.select("key", F.monotonically_increasing_id().alias("id"), "hashes"), "numbered-sets")
    parts = saved_table(numbered.select("id", "hashes").mapInArrow(part_keys(threshold), "id long, part long"), "set-parts")
    a, b = parts.withColumnRenamed("id", "id_a"), parts.withColumnRenamed("id", "id_b")
    pairs = saved_table(a.join(b, "part").where("id_a < id_b").select("id_a", "id_b").distinct(), "set-candidates")
    named = pairs.join(numbered.select(F.col("id").alias("id_a"), F.col("key").alias("a")), "id_a")
    named = named.join(numbered.select(F.col("id").alias("id_b"), F.col("key").alias("b")), "id_b")
    return named.select(F.least("a", "b").alias("key_a"), F.greatest("a", "b").alias("key_b"))


def candidates_by_prefix(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets (key, elems) of fitting sizes that share an element of their prefixes: key_a < key_b."""
    pre = saved_table(prefix_elements(sets, threshold), "set-prefixes")
    a = pre.select(F.col("key").alias("key_a"), F.col("n").alias("n_a"), "elem")
    b = pre.select(F.col("key").alias("key_b"), F.col("n").alias("n_b"), "elem")
    t = F.lit(threshold)
    return (
        a.join(b, "elem")
        .where(
            (F.col("key_a") < F.col("key_b"))
            & (t * F.col("n_a") <= F.col("n_b"))
            & (t * F.col("n_b") <= F.col("n_a"))
        )
        .select("key_a", "key_b")
        .distinct()
    )


def similar_set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of distinct sets with Jaccard >= ``threshold``: key_a < key_b, inter, jaccard.

    ``sets`` has key (unique), elems (distinct, non-empty string arrays) and
    hashes, those of the elements.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    candidates = candidates_by_parts if threshold >= LEAST_FOR_PARTS else candidates_by_prefix
    # Saved, so that the planner knows how few there are and fetches the elements of these sets only.
    cands = saved_table(candidates(sets, threshold), "candidate-pairs")
    wanted = cands.select(F.explode(F.array("key_a", "key_b")).alias("key"))
    held = sets.select("key", "elems").join(wanted, "key", "left_semi")
    ea = held.select(F.col("key").alias("key_a"), F.col("elems").alias("elems_a"))
    eb = held.select(F.col("key").alias("key_b"), F.col("elems").alias("elems_b"))
    verified = cands.join(ea, "key_a").join(eb, "key_b").select(
        "key_a",
        "key_b",
        F.size(F.array_intersect("elems_a", "elems_b")).alias("inter"),
        F.size("elems_a").alias("n_a"),
        F.size("elems_b").alias("n_b"),
    )
    j = F.col("inter") / (F.col("n_a") + F.col("n_b") - F.col("inter"))
    return verified.select("key_a", "key_b", "inter", j.cast("double").alias("jaccard")).where(
        F.col("jaccard") >= F.lit(threshold)
    )


def near_duplicate_rows(
    rows: DataFrame, group_col: str, id_col: str, elems_col: str, threshold: float
) -> DataFrame:
    """Pairs of rows in different groups whose element sets have Jaccard >= ``threshold``.

    ``rows`` has ``group_col`` (string), ``id_col`` (long) and ``elems_col``
    (sorted distinct strings without LF, non-empty).  Rows with equal sets
    share one content key; the keyed rows are saved once (``saved_table``)
    because five branches read them.  The similarity join runs over distinct sets, and
    its set pairs, plus every set paired with itself at Jaccard 1, are then
    expanded to the rows holding them.  Each pair is written once, with
    (group, id) of side a before side b in byte then number order.  The
    expansion is output-bound: every row pair it forms is a result row.
    """
    keyed = saved_table(
        rows.select(
            F.col(group_col).alias("g"), F.col(id_col).alias("i"), set_key(F.col(elems_col)).alias("key"), F.col(elems_col).alias("elems"),
            F.transform(elems_col, lambda x: F.xxhash64(x)).alias("hashes"),
        ),
        "keyed-sets",
    )
    members = keyed.select("key", "g", "i")
    sets = keyed.groupBy("key").agg(F.first("elems").alias("elems"), F.first("hashes").alias("hashes"))
    distinct_pairs = similar_set_pairs(sets, threshold).select("key_a", "key_b", "jaccard")
    # Only a set held by rows of two or more groups gives pairs with itself; singletons never enter the expansion.
    shared = keyed.groupBy("key").agg(F.min("g").alias("g_min"), F.max("g").alias("g_max")).where(F.col("g_min") != F.col("g_max"))
    same = shared.select(F.col("key").alias("key_a"), F.col("key").alias("key_b"), F.lit(1.0).alias("jaccard"))
    set_pairs = distinct_pairs.unionByName(same)
    ma = members.select(F.col("key").alias("key_a"), F.col("g").alias("g1"), F.col("i").alias("i1"))
    mb = members.select(F.col("key").alias("key_b"), F.col("g").alias("g2"), F.col("i").alias("i2"))
    expanded = set_pairs.join(ma, "key_a").join(mb, "key_b").where(F.col("g1") != F.col("g2"))
    first = F.struct("g1", "i1") < F.struct("g2", "i2")
    out = expanded.where(~((F.col("key_a") == F.col("key_b")) & ~first))
    return out.select(
        F.when(first, F.col("g1")).otherwise(F.col("g2")).alias(f"{group_col}_a"),
        F.when(first, F.col("i1")).otherwise(F.col("i2")).alias(f"{id_col}_a"),
        F.when(first, F.col("g2")).otherwise(F.col("g1")).alias(f"{group_col}_b"),
        F.when(first, F.col("i2")).otherwise(F.col("i1")).alias(f"{id_col}_b"),
        "jaccard",
    )
