"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A bit of the 64-bit fingerprint is set when it is set in over half of the
hashes of the text's word shingles.  Equal fingerprints are one node from the
start, however many copies there are.

Two fingerprints at two or fewer differing bits differ in at most two of their
eight bytes.  So each fingerprint goes to 28 groups, one for each pair of bytes
left out, and each group, a shard of equal other bytes, links its members with
a BK-tree.  A group has at most 65,536 members, as only two bytes vary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved_table
from .batches import as_bytes, free_name, pieces
from .components import connected_components

SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint as an unsigned integer; a text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, SEED) for g in grams), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[k : k + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a signed long.  Words are runs of anything but ASCII white space, A-Z in lower case."""

    def run(texts: pa.Array) -> pa.Array:
        values = [simhash(t, shingle) for piece in pieces(texts) for t in as_bytes(piece)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return arrow_udf(run, "long")(text)


class BKTree:
    """Integers by Hamming distance: each child hangs on its distance to the parent."""

    def __init__(self, root: int):
        self.values = [root]
        self.children: list[dict[int, int]] = [{}]

    def near(self, value: int, radius: int) -> list[int]:
        """The stored values at ``radius`` or fewer differing bits."""
        found, todo = [], [0]
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(self.values[node])
            todo += [child for edge, child in self.children[node].items() if -radius <= edge - distance <= radius]
        return found

    def add(self, value: int) -> None:
        node = 0
        while distance := (self.values[node] ^ value).bit_count():
            if distance not in self.children[node]:
                self.children[node][distance] = len(self.values)
                self.values.append(value)
                self.children.append({})
                return
            node = self.children[node][distance]


def group_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the members of one group which are joined by any links: fewer than it has members."""
    root = {values[0]: values[0]}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree, links = BKTree(values[0]), []
    for value in values[1:]:
        root[value] = value
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            if a != b:
                root[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def link_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (skipped, rest) of rows sorted by them; a run may go over several batches."""
    held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3

    def links(skipped: np.ndarray, rest: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero((np.diff(skipped) != 0) | (np.diff(rest) != 0)) + 1
        start, stop = np.concatenate([[0], edge]), np.append(edge, len(value))
        some = stop - start > 1
        out = [x for a, b in zip(start[some].tolist(), stop[some].tolist()) for x in group_links(value[a:b].view(np.uint64).tolist(), radius)]
        return pa.RecordBatch.from_arrays([pa.array(np.array([x[k] for x in out], np.uint64).view(np.int64)) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        held = [np.concatenate([old, batch.column(k).to_numpy(zero_copy_only=False)]) for k, old in enumerate(held)]
        last = np.flatnonzero((held[0] != held[0][-1:]) | (held[1] != held[1][-1:]))
        if len(last):
            cut = last[-1] + 1
            yield links(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    if len(held[0]):
        yield links(*held)


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within ``radius`` bits, directly or by others."""
    bytes_left_out = list(combinations(range(8), radius))
    masks = [~sum(0xFF << 8 * b for b in left) & (1 << 64) - 1 for left in bytes_left_out]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    groups = fingerprints.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("skipped"), value.bitwiseAND(F.lit(m)).alias("rest")) for k, m in enumerate(signed)])).alias("g"), value
    ).select("g.skipped", "g.rest", "fingerprint")
    dealt = groups.repartition("skipped", "rest").sortWithinPartitions("skipped", "rest")
    return dealt.mapInArrow(lambda b: link_groups(b, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs``.

    Documents are in one component when a chain of links, each of
    ``max_distance`` or fewer differing bits, joins them; component_id is its
    smallest doc_id.  Texts without words have fingerprint 0 and are linked like
    any other.  Rows without doc_id link others but never name a component.
    """
    marked = saved_table(docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")), "fingerprints")
    nodes = saved_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = saved_table(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each component, once.  Rows without doc_id go."""
    found = near_duplicates(docs, shingle, max_distance)
    key = free_name(docs, "kept_id")
    kept = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key)).distinct()
    kept = saved_table(kept, "kept-documents")
    return docs.join(kept, docs["doc_id"] == kept[key], "left_semi").dropDuplicates(["doc_id"])
