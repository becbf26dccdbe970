"""Dropping lines that several documents repeat, with two Bloom filters.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Every task notes the keys of its documents in two filters of fixed size:
bits set once, and bits set twice or more.  Merged over all tasks, the second
filter holds every key of two or more documents and few others.  Only lines it
holds are shuffled, as digests, to be counted exactly.  When a collection is
far too large for the filters, more lines are shuffled; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved_table
from .batches import as_bytes, free_name, pieces

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BITS_PER_DOCUMENT = 32
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28
PROBES = 2
SEGMENT = 1 << 16
FILTER = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])


def line_digest(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """128 bits of the line's key, or None where the key has fewer than ``min_length`` characters."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_length or not key.isascii() and len(key.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(key)


def digests(text: bytes, min_length: int) -> set[bytes]:
    return {d for line in text.split(b"\n") if (d := line_digest(line, min_length))}


def probes(keys: list[bytes], bits: int) -> np.ndarray:
    """The bits that stand for each key, one row a key; ``bits`` is a power of two."""
    halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    return (halves[:, :1] + np.arange(PROBES, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1))) & np.uint64(bits - 1)


def bit_masks(places: np.ndarray) -> np.ndarray:
    return np.uint8(128) >> (places & np.uint64(7)).astype(np.uint8)


def are_set(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (packed[places >> np.uint64(3)] & bit_masks(places)) != 0


def set_bits(packed: np.ndarray, places: np.ndarray) -> None:
    """Sets the bits at ``places``, which are sorted, eight to a byte."""
    if len(places):
        byte = places >> np.uint64(3)
        first = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]]))
        packed[byte[first]] |= np.bitwise_or.reduceat(bit_masks(places), first)


def repeat_filter(docs: DataFrame, bits: int, min_length: int = MIN_LENGTH, text: str = "text") -> np.ndarray:
    """The merged filter of bits set twice or more, packed into bytes: at most ``MOST_BITS`` bits."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(max(bits // 8, 1), np.uint8), np.zeros(max(bits // 8, 1), np.uint8)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                keys = [d for t in as_bytes(piece) for d in digests(t, min_length)]
                place, n = np.unique(probes(keys, bits), return_counts=True)
                set_bits(twice, place[(n > 1) | are_set(once, place)])
                set_bits(once, place)
        for k in range(0, len(once), SEGMENT):
            if once[k : k + SEGMENT].any():
                yield filter_row(k // SEGMENT, once[k : k + SEGMENT], twice[k : k + SEGMENT])

    parts = docs.select(F.col(text)).mapInArrow(note, "segment int, once binary, twice binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge_segments, "segment int, once binary, twice binary")
    out = np.zeros(max(bits // 8, 1), np.uint8)
    for row in merged.select("segment", "twice").collect():
        at = row["segment"] * SEGMENT
        out[at : at + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return out


def filter_row(segment: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"segment": segment, "once": once.tobytes(), "twice": twice.tobytes()}], FILTER)


def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds rows sorted by segment; a bit that two tasks set once is set twice."""
    segment = None
    for batch in batches:
        for i in range(len(batch)):
            now, once, twice = (batch.column(c)[i].as_py() for c in range(3))
            once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            if now == segment:
                all_twice |= twice | (all_once & once)
                all_once |= once
                continue
            if segment is not None:
                yield filter_row(segment, all_once, all_twice)
            segment, all_once, all_twice = now, once.copy(), twice.copy()
    if segment is not None:
        yield filter_row(segment, all_once, all_twice)


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id and the digests of lines that it loses: those of ``min_documents`` documents, but for the largest doc_id.

    Rows of one doc_id are one document.  Rows without doc_id count as no
    document and lose every line that is repeated among the others.
    """
    wanted = max(docs.count() * BITS_PER_DOCUMENT, LEAST_BITS)
    bits = min(1 << (wanted - 1).bit_length(), MOST_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, bits, min_length))

    def suspects(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(texts):
            for t in as_bytes(piece):
                keys = list(digests(t, min_length))
                if keys:
                    seen = are_set(shared.value, probes(keys, bits)).all(1)
                    keys = [k for k, s in zip(keys, seen.tolist()) if s]
                out.append(keys)
        return pa.array(out, pa.list_(pa.binary()))

    found = docs.select("doc_id", F.explode(arrow_udf(suspects, "array<binary>")("text")).alias("line"))
    found = saved_table(found, "repeated-lines")
    confirmed = (
        found.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
    )
    # As a table of its own it leaves the join free to split the rows of a line that very many documents hold.
    confirmed = saved_table(confirmed, "confirmed-lines")
    lost = found.join(confirmed, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remaining_text(texts: pa.Array, lines: pa.Array, min_length: int) -> pa.Array:
    out, at = [], 0
    for piece in pieces(texts):
        for text, lost in zip(as_bytes(piece), lines.slice(at, len(piece)).to_pylist()):
            own = text.split(b"\n")
            kept = own
            if lost:
                lost = set(lost)
                kept = [line for line in own if line_digest(line, min_length) not in lost]
            out.append({"text": b"\n".join(kept).decode(), "n_lines": len(own), "n_dropped": len(own) - len(kept)})
        at += len(piece)
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def with_unique_lines(docs: DataFrame, name: str, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with a column ``name``: struct of the text that is left, n_lines before dropping and n_dropped.

    Lines end at LF.  Null and empty texts have one empty line, which stays.
    A document may lose all its lines; its text is then empty.
    """
    lost = repeated_lines(docs.select("doc_id", "text"), min_length, min_documents).select(
        F.col("doc_id").alias(free_name(docs, "lost_id")), F.col("lines").alias(free_name(docs, "lost_lines"))
    )
    key, lines = lost.columns

    def run(texts: pa.Array, lines: pa.Array) -> pa.Array:
        return remaining_text(texts, lines, min_length)

    joined = docs.join(lost, docs["doc_id"].eqNullSafe(lost[key]), "left")
    # Called nondeterministic so that a filter on the result does not make Spark compute it twice.
    left = arrow_udf(run, "struct<text:string,n_lines:bigint,n_dropped:bigint>").asNondeterministic()("text", lines)
    return joined.withColumn(name, left).drop(key, lines)
