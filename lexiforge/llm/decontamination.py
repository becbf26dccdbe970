"""Finding benchmark passages in training documents with suffix arrays.

Each task sorts the word suffixes of a shard of its documents and looks every
benchmark window up in them by binary search.  A window is 13 consecutive words
of an item; an item of fewer words is one window.  Only suffixes that begin
with enough benchmark words to hold a window are sorted, and only as deep as a
window goes, so the array of a shard is small.  The text is not shuffled.

The benchmark goes to the tasks in blocks of bounded size.  A larger benchmark
takes several passes, each of which adds to what the ones before it found.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved_table
from .batches import as_bytes, free_name, pieces

WINDOW = 13
CONTAMINATED_SHARE = 20
BLOCK_BYTES = 8 << 20
FOUND = "struct<n_words:bigint,covered:array<struct<start:int,stop:int>>,matches:array<struct<item_id:string,first_word:int,n_words:int>>>"
FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("covered", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))),
    ]
)
# Words are runs of digits, letters and non-ASCII characters, whose UTF-8 bytes all lie above 0x7F.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def suffix_keys(codes: np.ndarray, places: np.ndarray, depth: int, bits: int, fill: int = 0) -> list[np.ndarray]:
    """The words from each place on, packed into integers that compare like the suffixes.

    A suffix ends at the first code 0, a word that no benchmark item holds or
    the end of a document; ``fill`` stands for all that follows.
    """
    per_key = 63 // bits
    padded = np.concatenate([codes, np.zeros(depth, np.int64)])
    live = np.ones(len(places), bool)
    keys = []
    for first in range(0, depth, per_key):
        key = np.zeros(len(places), np.int64)
        for k in range(first, min(first + per_key, depth)):
            word = padded[places + k]
            live &= word != 0
            key = key << bits | np.where(live, word, fill)
        keys.append(key)
    return keys


def first_not_below(ordered: list[np.ndarray], wanted: list[np.ndarray], or_equal: bool) -> np.ndarray:
    """Binary search: for each wanted key, how many ordered keys lie below it (or are equal to it)."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(wanted[0]), len(ordered[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) >> 1, 0)
        below = np.full(len(low), or_equal)
        for have, want in zip(reversed(ordered), reversed(wanted)):
            at = have[middle]
            below = (at < want) | ((at == want) & below)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class Windows:
    """The distinct windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        words = [words_of((text or "").encode()) for _, text in items]
        self.code = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws), 1)}
        self.bits = (len(self.code) + 1).bit_length()
        self.depth = window
        codes = np.array([c for ws in words for c in (*(self.code[w] for w in ws), 0)], np.int64)
        places, owners, lengths, start = [], [], [], 0
        for i, ws in enumerate(words):
            n = max(len(ws) - window + 1, min(len(ws), 1))
            places += range(start, start + n)
            owners += [i] * n
            lengths += [min(len(ws), window)] * n
            start += len(ws) + 1
        places, owners, lengths = (np.array(x, np.int64) for x in (places, owners, lengths))
        self.shortest = int(lengths.min()) if len(lengths) else 0
        if not self.shortest:
            return
        low = suffix_keys(codes, places, window, self.bits)
        high = suffix_keys(codes, places, window, self.bits, (1 << self.bits) - 1)
        order = np.lexsort((owners, *reversed(low)))
        new = np.zeros(len(order), bool)
        new[0] = True
        for key in low:
            new[1:] |= key[order][1:] != key[order][:-1]
        first = order[new]
        self.low, self.high, self.length = [k[first] for k in low], [k[first] for k in high], lengths[first]
        pairs = np.unique(np.stack([np.cumsum(new) - 1, owners[order]], 1), axis=0)
        self.owner = pairs[:, 1]
        self.owner_from = np.searchsorted(pairs[:, 0], np.arange(len(first) + 1))

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``codes`` where a window begins, and which window."""
        none = np.zeros(0, np.int64)
        if not self.shortest or len(codes) < self.shortest:
            return none, none
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        places = np.flatnonzero(unknown[self.shortest :] == unknown[: -self.shortest])
        if not len(places):
            return none, none
        keys = suffix_keys(codes, places, self.depth, self.bits)
        order = np.lexsort(keys[::-1])
        ordered = [k[order] for k in keys]
        start = first_not_below(ordered, self.low, False)
        stop = first_not_below(ordered, self.high, True)
        which, at = spread(start, stop)
        return places[order[at]], which


def spread(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (range number, value) of the half-open ranges."""
    n = stop - start
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + start[which]


def search_shard(texts: list[bytes], known: list[dict | None], windows: Windows) -> list[dict]:
    """What one shard of texts holds of the windows, added to what earlier passes found."""
    words, lengths = [], []
    for text in texts:
        own = words_of(text)
        lengths.append(len(own))
        words += own
        words.append(b"")
    codes = np.fromiter(map(windows.code.get, words, repeat(0)), np.int64, len(words))
    del words
    begin = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64) + 1)])
    place, which = windows.occurrences(codes)
    change = np.zeros(len(codes) + 1, np.int64)
    if len(place):
        np.add.at(change, place, 1)
        np.add.at(change, place + windows.length[which], -1)
    for i, old in enumerate(known):
        for span in (old or {}).get("covered", ()):
            change[begin[i] + span["start"]] += 1
            change[begin[i] + span["stop"]] -= 1
    edge = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)))
    covered: list[list[dict]] = [[] for _ in texts]
    for start, stop, i in zip(edge[::2].tolist(), edge[1::2].tolist(), (np.searchsorted(begin, edge[::2], "right") - 1).tolist()):
        covered[i].append({"start": start - int(begin[i]), "stop": stop - int(begin[i])})
    matches: list[list[dict]] = [list((old or {}).get("matches", ())) for old in known]
    for i, item, first, n in longest_matches(place, which, begin, windows):
        matches[i].append({"item_id": windows.names[item], "first_word": first, "n_words": n})
    return [{"n_words": n, "covered": c, "matches": m} for n, c, m in zip(lengths, covered, matches)]


def longest_matches(place: np.ndarray, which: np.ndarray, begin: np.ndarray, windows: Windows) -> list[tuple[int, int, int, int]]:
    """Per document and item, the first of the longest runs of consecutive places at which the item's windows begin."""
    if not len(place):
        return []
    hit, at = spread(windows.owner_from[which], windows.owner_from[which + 1])
    item, place, length = windows.owner[at], place[hit], windows.length[which[hit]]
    document = np.searchsorted(begin, place, "right") - 1
    order = np.lexsort((place, item, document))
    item, place, length, document = (x[order] for x in (item, place, length, document))
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(document) != 0) | (np.diff(item) != 0) | (np.diff(place) != 1)
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(place))) + length[first] - 1
    item, place, document = item[first], place[first], document[first]
    order = np.lexsort((place, -run, item, document))
    best = np.ones(len(order), bool)
    best[1:] = (np.diff(document[order]) != 0) | (np.diff(item[order]) != 0)
    keep = order[best]
    return list(zip(*((x[keep]).tolist() for x in (document, item, place - begin[document], run))))


def _search(windows: Broadcast) -> Callable[..., Column]:
    def run(texts: pa.Array, known: pa.Array) -> pa.Array:
        out, at = [], 0
        for piece in pieces(texts):
            out += search_shard(as_bytes(piece), known.slice(at, len(piece)).to_pylist(), windows.value)
            at += len(piece)
        return pa.array(out, FOUND_ARROW)

    return arrow_udf(run, FOUND)


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``name`` of type ``FOUND``.

    It holds the document's number of words, the word ranges that lie inside
    occurring windows, and per occurring item its longest match: the first word
    and the number of words.  Null and empty texts have no words.  An item
    without words never occurs; one without id covers words with a null id.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found: Column = F.lit(None).cast(FOUND)
    for k in range(n_blocks):
        rows = items.where(block == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Windows([(r[0], r[1]) for r in rows], window))
        docs = docs.withColumn(name, _search(shared)(F.col(text), found))
        if k + 1 < n_blocks:
            docs = saved_table(docs, "benchmark-pass")
            found = F.col(name)
    return docs


def n_hit(found: str) -> Column:
    """How many words of a document lie inside an occurring window."""
    return F.aggregate(f"{found}.covered", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])


def contaminated(found: str) -> Column:
    """At least a twentieth of a document's words, and not none, are benchmark text."""
    return (n_hit(found) > 0) & (CONTAMINATED_SHARE * n_hit(found) >= F.col(f"{found}.n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = free_name(docs, "found")
    return with_benchmark_matches(docs, benchmark, found, text).where(~contaminated(found)).select(*[F.col(f"`{c}`") for c in docs.columns])
