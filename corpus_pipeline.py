"""From raw documents to token ids: the stages of a training corpus, each written before the next reads it.

Every stage takes (spark, docs, root), where ``docs`` has the columns of the
documents table and ``root`` is the folder of the tables, and returns the
documents that it keeps.  The last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.llm import byte_bpe, decontamination, language, line_dedup, simhash
from lexiforge.llm.batches import free_name
from lexiforge.llm.jobs import BYTE_RANKS, tokenizer_file
from lexiforge.session import saved_table
from lexiforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language cannot be told, such as empty ones."""
    return language.in_known_languages(docs, language.train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops lines that three or more documents hold from all but the last of them.  Documents left empty go."""
    name = free_name(docs, "kept")
    kept = line_dedup.with_unique_lines(docs, name).where((F.col(f"{name}.n_dropped") == 0) | F.col(f"{name}.text").rlike(r"\S"))
    changed = {"text": F.col(f"{name}.text"), "n_chars": F.char_length(f"{name}.text").cast("long")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document of the smallest id of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return decontamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, the number of token ids and the ids as little-endian 32-bit integers."""
    ids = docs.select("doc_id", byte_bpe.encode("text", tokenizer_file(BYTE_RANKS)).alias("ids"))
    return ids.select("doc_id", byte_bpe.n_ids("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, root), f"corpus-{name}")
    return docs
