"""Token ids of documents in binary shards with constant-time access by document key.

The store is a Parquet folder, so any file system that Spark knows can hold it.
One row is one shard of consecutive doc_ids:

- ``ids``: the raw payload, little-endian unsigned integers of 2 bytes where the
  vocabulary allows it and else 4, document after document;
- ``rows``, ``words``: a minimal perfect hash over the shard's document keys;
- ``prints``, ``offsets``, ``lengths``: by hash number, a 32-bit fingerprint of
  the key, which tells a stranger's key, and where its ids stand in the payload;
- ``keys``: the doc_ids in order, for reading a shard as a whole;
- ``part``, ``place``, ``first``, ``last``: where the shard stands in the whole.

A look-up of given keys reads the index and the payload of their shards only.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import as_strings, pieces
from .perfect_hash import PerfectHash, mix

END_ID = 1
SHARD_BYTES = 4 << 20
KNOWN_WORDS = 600_000
# White space for str.split() that the tokenizer itself takes for signs.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Plain characters are white space, visible ASCII and the Latin letters that are one character in every normal form.
ODD_CHARACTER = re.compile(r"[^\s!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]")
PLAIN_WORD = re.compile(r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
# A letter before an ASCII sign, where every token ends.  An apostrophe can begin a token with letters, so it is none.
LETTER_AND_SIGN = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([!-&(-/:-@\[-`{-~])"
ENCODED_BYTES = 4 << 20
# Byte-level tokenizers write bytes that are no visible Latin-1 sign as the characters from U+0100 on.
HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
BYTE_SIGNS = {b: 256 + k for k, b in enumerate(HIDDEN)}
SHARD = (
    "part int, place long, first long, last long, n_documents long, n_ids long, id_bytes int, ids binary, "
    "rows binary, words binary, prints binary, offsets binary, lengths binary, keys binary, no_key binary"
)


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that drops white space and never joins across it.

    Signs are set off from the letters before them, and each different word of
    a call is looked up once.  New words of plain letters go straight to the
    tokenizer's merges; all others through all of its steps.  Texts with
    special tokens or rare separators are encoded whole.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(content)
        self.merges = Tokenizer.from_str(json.dumps(json.loads(content) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + list(SEPARATORS)
        self.known: dict[str, bytes] = {}

    def packed(self, texts: list[str], tokenizer: Tokenizer) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("H" if self.id_bytes == 2 else "I", x.ids).tobytes() for x in found]

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new words to the known ones."""
        plain = [w for w in words if PLAIN_WORD.fullmatch(w)]
        lower = [w.lower() for w in plain]
        signs = [w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_SIGNS) for w in lower]
        self.known.update(zip(plain, self.packed(signs, self.merges)))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self.packed(rest, self.tokenizer)))

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = {i: self.packed([t], self.tokenizer)[0] for i, t in enumerate(texts) if any(s in t for s in self.special)}
        cut = ["" if i in whole else t if ODD_CHARACTER.search(t) else t.lower() for i, t in enumerate(texts)]
        words = pc.utf8_split_whitespace(pc.replace_substring_regex(pa.array(cut, pa.large_string()), LETTER_AND_SIGN, r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn([w for w in different if w not in self.known])
        ids = pa.array([self.known[w] for w in different], pa.large_binary()).take(coded.indices)
        edges = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(words.offsets)].tolist() if len(ids) else [0] * (len(texts) + 1)
        payload = memoryview(ids.buffers()[2] or b"")
        return [whole[i] if i in whole else bytes(payload[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


@lru_cache(maxsize=1)
def _encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def key_hashes(keys: np.ndarray, no_key: np.ndarray) -> np.ndarray:
    """A hash for each row of sorted keys; repeats of a key, and of no key, differ by their place among each other."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (no_key[1:] != no_key[:-1])
    first = np.flatnonzero(new)
    repeat = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    hashes = mix(keys, 1)
    odd = (repeat > 0) | no_key
    hashes[odd] = mix(mix(hashes[odd] + repeat[odd].astype(np.uint64), 2) + no_key[odd].astype(np.uint64), 3)
    return hashes


def shard_row(part: int, place: int, keys: list[int | None], payloads: list[bytes], id_bytes: int) -> dict:
    no_key = np.array([k is None for k in keys], bool)
    numbers = np.array([k or 0 for k in keys], np.int64)
    hashes = key_hashes(numbers, no_key)
    index = PerfectHash.build(hashes)
    slot = index.numbers(hashes)
    lengths = np.array([len(p) for p in payloads], np.int64) // id_bytes
    by_slot = np.zeros((3, len(keys)), np.int64)
    by_slot[:, slot] = mix(hashes, 7) & np.uint64(0xFFFFFFFF), np.cumsum(lengths) - lengths, lengths
    known = [k for k in keys if k is not None]
    return {
        "part": part, "place": place, "first": known[0] if known else None, "last": known[-1] if known else None,
        "n_documents": len(keys), "n_ids": int(lengths.sum()), "id_bytes": id_bytes, "ids": b"".join(payloads),
        "rows": index.rows.tobytes(), "words": index.words.tobytes(), "prints": by_slot[0].astype("<u4").tobytes(),
        "offsets": by_slot[1].tobytes(), "lengths": by_slot[2].tobytes(), "keys": numbers.tobytes(), "no_key": no_key.tobytes(),
    }


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> None:
    """Encodes ``docs`` (doc_id, text), ends each document with ``end_id`` and writes a new store in doc_id order.

    Null texts count as empty and hold the end id only.  Rows without doc_id
    come first; rows of one doc_id stand side by side.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(content), TaskContext.get().partitionId()
        end = np.array([end_id], f"<u{encoder.id_bytes}").tobytes()
        keys, payloads, size, place = [], [], 0, 0
        for batch in batches:
            at = 0
            for piece in pieces(batch.column(1), ENCODED_BYTES):
                keys += batch.column(0).slice(at, len(piece)).to_pylist()
                new = [ids + end for ids in encoder.encode(as_strings(piece))]
                payloads += new
                size += sum(map(len, new))
                at += len(piece)
                if size >= shard_bytes:
                    yield pa.RecordBatch.from_pylist([shard_row(part, place, keys, payloads, encoder.id_bytes)], SHARD_ARROW)
                    place += size // encoder.id_bytes
                    keys, payloads, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([shard_row(part, place, keys, payloads, encoder.id_bytes)], SHARD_ARROW)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


SHARD_ARROW = pa.schema(
    [(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in SHARD.split(", "))]
)


def _look_up(shard: dict, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key hash: whether the shard holds it, and the offset and length of its ids."""
    index = PerfectHash(np.frombuffer(shard["rows"], np.int64), np.frombuffer(shard["words"], "<u8"))
    slot = index.numbers(hashes)
    prints, offsets, lengths = (np.frombuffer(shard[c], t) for c, t in (("prints", "<u4"), ("offsets", np.int64), ("lengths", np.int64)))
    held = (slot >= 0) & (prints[slot] == (mix(hashes, 7) & np.uint64(0xFFFFFFFF)))
    return held, offsets[slot], lengths[slot]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document through its shard's index: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers, whatever the store's width.
    """
    store = spark.read.parquet(path)
    before = store.groupBy("part").agg(F.sum("n_ids").alias("n")).selectExpr("part", "sum(n) over (order by part) - n as before")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                keys, no_key = np.frombuffer(shard["keys"], np.int64), np.frombuffer(shard["no_key"], bool)
                held, offset, length = _look_up(shard, key_hashes(keys, no_key))
                if not held.all():
                    raise ValueError(f"damaged shard {shard['part']}/{shard['place']}: a key is not in its index")
                ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=no_key),
                        pa.array(shard["before"] + shard["place"] + offset),
                        pa.array(length),
                        pa.array([ids[4 * a : 4 * (a + n)] for a, n in zip(offset.tolist(), length.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    # One row for each part of the store, that is for each task that wrote it.
    return store.join(F.broadcast(before), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id and ids (32-bit) of the given documents, in constant time for each; unknown ones have no row.

    The bounds of the shards choose the files' row groups to read.  Of a
    repeated doc_id, its first row in each shard is found.
    """
    wanted = sorted(set(doc_ids))
    if not wanted:
        return spark.createDataFrame([], "doc_id long, ids binary")
    near = spark.read.parquet(path).where((F.col("first") <= wanted[-1]) & (F.col("last") >= wanted[0]))
    near = near.where(F.exists(F.lit(wanted), lambda k: k.between(F.col("first"), F.col("last"))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.array(wanted, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                own = keys[(keys >= shard["first"]) & (keys <= shard["last"])]
                held, offset, length = _look_up(shard, mix(own, 1))
                ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}").astype("<u4")
                rows = [(k, ids[a : a + n].tobytes()) for k, a, n in zip(own[held].tolist(), offset[held].tolist(), length[held].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["doc_id", "ids"])

    columns = ("first", "last", "id_bytes", "ids", "rows", "words", "prints", "offsets", "lengths")
    return near.select(*columns).mapInArrow(find, "doc_id long, ids binary")

