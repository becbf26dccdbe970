"""Byte-level BPE encoding and decoding from a file of token ranks.

A text is cut by a split pattern and each match is encoded by itself.  The
bytes of a match start as tokens of their own; again and again the leftmost of
the neighbouring pairs with the lowest rank is joined.  A segment tree over the
byte positions holds the rank of the pair that begins at each live token, so
the next pair stands at its root and a merge updates three positions in
logarithmic time.  A single match of a million bytes therefore stays cheap.
Short matches are merged many at a time, each in its own row of one array.

Ids are binary: little-endian unsigned 32-bit integers, one after another.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .batches import as_strings, pieces

# Contractions, letters, digits and other signs with one space before them, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it; Python's own \s also takes the separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
KNOWN_WORDS = 150_000
NO_PAIR = 1 << 62
# Longer matches are merged one by one and not remembered.
ROW_BYTES = 64
ROWS_AT_ONCE = 4096


def parse_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one split match."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    size = 1 << max(0, n - 2).bit_length()
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    get = ranks.get

    def pair(start: int, stop: int) -> int:
        rank = get(word[start:stop])
        return NO_PAIR if rank is None else rank << 32 | start

    tree = [NO_PAIR] * (2 * size)
    tree[size : size + n - 1] = [pair(i, i + 2) for i in range(n - 1)]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(position: int, value: int) -> None:
        node = size + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other
            if tree[node] == value:
                return
            tree[node] = value

    while (lowest := tree[1]) != NO_PAIR:
        i = lowest & 0xFFFFFFFF
        j = end[i]
        k = end[i] = end[j]
        if k < n:
            before[k] = i
            put(j, NO_PAIR)
            put(i, pair(i, end[k]))
        else:
            if j < n - 1:
                put(j, NO_PAIR)
            put(i, NO_PAIR)
        if before[i] >= 0:
            put(before[i], pair(before[i], k))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


class PairRanks:
    """The rank of two joined tokens, for whole arrays of pairs of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        get, pairs = ranks.get, {}
        self.width = max(ranks.values()) + 1
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = get(token[:k]), get(token[k:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        keys = np.array(list(pairs), np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.array(list(pairs.values()), np.int64)[order], 0)

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Rank and position in one number, as in the tree; NO_PAIR for tokens that do not join."""
        wanted = left * self.width + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at] << 32 | position, NO_PAIR)


def merge_rows(words: list[bytes], size: int, single: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """The packed ids of words of at most ``size`` bytes (a power of two), by one segment tree a row, all merged in step."""
    n = np.array([len(w) for w in words], np.int64)
    token = single[np.frombuffer(b"".join([w.ljust(size, b"\0") for w in words]), np.uint8)].reshape(-1, size)
    place = np.arange(size)
    live = place < n[:, None]
    tree = np.full((len(words), 2 * size), NO_PAIR, np.int64)
    tree[:, size:-1] = np.where(live[:, 1:], pairs.leaves(token[:, :-1], token[:, 1:], place[:-1]), NO_PAIR)
    level = size // 2
    while level:
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        level //= 2
    # One more column than bytes, for the end of the longest words.
    after = np.tile(np.arange(1, size + 2), len(words))
    before = np.tile(np.arange(-1, size), len(words))
    token = np.concatenate([token, np.zeros((len(words), 1), np.int64)], 1).ravel()
    live, tree = live.ravel(), tree.ravel()
    row = np.flatnonzero(tree[1 :: 2 * size] != NO_PAIR)
    while len(row):
        own, root = row * (size + 1), row * 2 * size
        lowest = tree[root + 1]
        i = lowest & 0xFFFFFFFF
        j = after[own + i]
        k = after[own + j]
        token[own + i] = joined = lowest >> 32
        live[row * size + j] = False
        after[own + i] = k
        before[own + k] = i
        p = before[own + i]
        right = np.where(k < n[row], pairs.leaves(joined, token[own + k], i), NO_PAIR)
        left = pairs.leaves(token[own + np.maximum(p, 0)], joined, p)
        tree[root + size + j] = NO_PAIR
        tree[root + size + i] = right
        tree[root + size + np.where(p < 0, i, p)] = np.where(p < 0, right, left)
        node = size + np.stack([i, j, np.where(p < 0, i, p)])
        for _ in range(size.bit_length() - 1):
            node >>= 1
            tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
        row = row[tree[root + 1] != NO_PAIR]
    live = live.reshape(-1, size)
    ids = token.reshape(-1, size + 1)[:, :size][live].astype("<u4").tobytes()
    ends = (4 * np.cumsum(live.sum(1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes with one rank file, remembering the ids of words it has met."""

    def __init__(self, content: str, pattern: str = SPLIT_PATTERN):
        self.ranks = parse_ranks(content)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairRanks(self.ranks)
        self.split = regex.compile(pattern.replace(r"[^\s", rf"[^{WHITE_SPACE}").replace(r"\S", rf"[^{WHITE_SPACE}]").replace(r"\s", f"[{WHITE_SPACE}]")).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self.split(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        new: dict[int, list[str]] = {}
        for w in {w for ws in words for w in ws if w not in known}:
            coded = w.encode()
            if coded in self.ranks:
                known[w] = self.ranks[coded].to_bytes(4, "little")
            else:
                new.setdefault(max(8, 1 << (len(coded) - 1).bit_length()), []).append(w)
        long: dict[str, bytes] = {}
        for size, some in new.items():
            if size <= ROW_BYTES:
                for k in range(0, len(some), ROWS_AT_ONCE):
                    part = some[k : k + ROWS_AT_ONCE]
                    known.update(zip(part, merge_rows([w.encode() for w in part], size, self.single, self.pairs)))
            else:
                long.update((w, array("I", merge_word(w.encode(), self.ranks)).tobytes()) for w in some)
        if long:
            return [b"".join([known[w] if w in known else long[w] for w in ws]) for ws in words]
        return [b"".join([known[w] for w in ws]) for ws in words]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(content: str) -> Codec:
    return Codec(content)


def read_rank_file(path: str) -> str:
    """The rank file's text, read where the job is started; tasks get its content, not its path."""
    with open(path, encoding="ascii") as f:
        return f.read()


def encode(text: str | Column, rank_file: str) -> Column:
    """The ids of each text as binary.  Null and empty texts have none, so they give empty binary.

    Marked as nondeterministic, so that Spark encodes once however often a query uses the ids.
    """
    content = read_rank_file(rank_file)

    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(content)
        return pa.array([ids for piece in pieces(texts) for ids in codec.encode(as_strings(piece))], pa.binary())

    return arrow_udf(run, "binary").asNondeterministic()(text)


def decode(ids: str | Column, rank_file: str) -> Column:
    """The bytes that binary ids stand for.  Null gives null; an id outside the vocabulary is an error."""
    content = read_rank_file(rank_file)

    def run(rows: pa.Array) -> pa.Array:
        codec = _codec(content)
        return pa.array([None if x is None else codec.decode(x) for piece in pieces(rows) for x in piece.to_pylist()], pa.binary())

    return arrow_udf(run, "binary")(ids)


def n_ids(ids: str | Column) -> Column:
    """How many ids a binary holds."""
    return (F.octet_length(ids) / 4).cast("long")
