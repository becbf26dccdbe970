"""The text-preparation jobs over the stored tables: each takes (spark, root) and returns one row per record.

``root`` is the folder of the tables, as for all jobs of this library.  The
jobs that tokenize take the folder of the tokenizer files as an argument too,
which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import byte_bpe, decontamination, filter_audit, language, licenses, line_dedup, personal_data, secret_ledger, simhash, token_store, vector_search

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_STEP = 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, and whether it is contaminated.

    ``matches`` gives each item's longest match and where it begins.  Items
    without id count for the words, not among the items.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_matches(docs, read_table(spark, root, "benchmark"), "found").drop("text")
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("found.matches.item_id"))))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        decontamination.n_hit("found").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.contaminated("found").alias("contaminated"),
        F.col("found.matches").alias("matches"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and every web page, with its probability and whether it can be told.

    Documents have a doc_id and pages a page_id.  The text model learns from
    the documents whose language is given.  For pages, the declared language
    and the address count too; for documents, their source takes the place of
    the host.
    """
    docs, pages = read_table(spark, root, "documents"), read_table(spark, root, "pages")
    model = language.train_language_model(docs)
    of_docs = language.identify_languages(docs, model, ["doc_id"], "text", F.lit(None).cast("string"), F.col("source"))
    of_pages = language.identify_languages(pages, model, ["page_id"], "html", language.declared_language("html"), language.host_of("url"), markup=True)
    return of_docs.unionByName(of_pages, allowMissingColumns=True).select("doc_id", "page_id", "language", "confidence", "kept")


def document_token_store(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the ids of all documents to a new token store and reads each document back through its index."""
    path = fresh_dir(spark, "token-store")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    token_store.write_token_store(docs, path, tokenizer_file(WORD_TOKENIZER, tokenizers))
    stored = token_store.read_documents(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each kind its text holds, and where."""
    found = secret_ledger.scan_versions(read_table(spark, root, "documents").select("doc_id", "text"), "doc_id")
    base = ("assign", "access", "hex")
    counts = [F.size(_of_kinds("findings", kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(_spans_text(_of_kinds("findings", *base)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _spans_text(F.col("findings")).alias("spans"), "blob")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the license notices in its text, with coverage and place."""
    docs = read_table(spark, root, "documents").select("doc_id", licenses.license_notices("text").alias("notices"))
    return docs.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every vector whose id is divisible by 20, the 20 other vectors of largest inner product found."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, k=20)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id that links of near duplicates lead to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many are dropped because later documents hold them, and a digest of the rest."""
    kept = line_dedup.with_unique_lines(read_table(spark, root, "documents").select("doc_id", "text"), "kept")
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def document_byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: the number and digest of its byte-level ids, and the digest of what they decode to."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizers)
    ids = read_table(spark, root, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    both = ids.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("decoded"))
    return both.select("doc_id", byte_bpe.n_ids("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each kind its text holds, and where."""
    found = read_table(spark, root, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    base = personal_data.KINDS[:4]
    counts = [F.size(_of_kinds("found", kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(_spans_text(_of_kinds("found", *base)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _spans_text(F.col("found")).alias("spans"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, for every order of the filters and every step of it.

    ``good_lost`` and ``toxic_lost`` count removed documents that are labelled so.
    """
    labels = read_table(spark, root, "labels").groupBy(F.col("doc_id").alias("id"))
    marks = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    verdicts = filter_audit.text_verdicts(read_table(spark, root, "documents")).join(marks, "id", "left")
    lists = [*"ABCDE", "good", "toxic"]
    sizes = filter_audit.overlap_sizes(filter_audit.posting_lists(verdicts, lists), lists)
    return filter_audit.audit_orders(sizes, lists[:5], lists[5:])
