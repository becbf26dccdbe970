"""The language of texts by Bayesian evidence fusion.

Three kinds of evidence are multiplied:

- the text: a naive Bayes model over byte trigrams, trained on labelled texts;
- the language that the markup declares, trusted to a stated degree;
- the place: priors counted over all rows for each address suffix, domain and
  host, each smoothed towards the one before, so a host with few pages leans on
  its domain and a new domain on its suffix.

They only weigh the known languages against each other.  So a text must also fit
them as such: its trigrams must be about as likely as those of labelled texts
that the model has not seen.

The text model is fitted on a bounded number of different texts of each
language; the priors count every row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved_table
from .batches import as_bytes, free_name, pieces

TRIGRAMS = 1 << 16
TEXTS_PER_LANGUAGE = 5_000
TRAINING_TASKS = 8
DRAWS = 1 << 40
# The share of each language's trigrams that is expected to be as in all languages together.
SHARED = 0.1
# Neighbouring trigrams overlap, so each counts for less than an independent observation.
TEXT_WEIGHT = 0.3
DECLARED_TRUST = 0.9
PRIOR_WEIGHT = 10.0
MIN_CONFIDENCE = 0.5
# A text fits if it is at most so many standard deviations less likely than unseen texts of its language.
MAX_MISFIT = 8.0
# What is usual in all languages counts in each as much as so many texts of its own.
FEW_TEXTS = 2.0
# The standard deviation of fits where there are too few texts to tell.
USUAL_SPREAD = 0.2
# Texts of fewer trigrams vary more, and their misfit counts for less.
SHORT_TEXT = 200
MARKUP = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.IGNORECASE | re.DOTALL)


def trigrams(text: bytes) -> np.ndarray:
    """Hashes of the byte trigrams, with A-Z in lower case and all but letters as one kind of gap."""
    codes = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * 65599 + codes[1:-1]) * 65599 + codes[2:]
    return ((mixed ^ (mixed >> 16)) & (TRIGRAMS - 1)).astype(np.int64)


LETTERS = np.array([b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256)], np.uint8)


def likelihoods(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How likely each language (column) makes each trigram (row), given its uses and those of all trigrams.

    A fixed share goes to what all languages together use, so trigrams that no
    language has used speak for none, however few texts a language has.
    """
    together = (counts.sum(1, keepdims=True) + 0.5) / (totals.sum() + 0.5 * TRIGRAMS)
    return (1 - SHARED) * counts / np.maximum(totals, 1) + SHARED * together


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # trigram x language
    usual_fit: np.ndarray | None = None  # for each language the mean fit of texts that the model has not seen
    max_misfit: np.ndarray | None = None

    def __post_init__(self) -> None:
        # Texts may mix languages, so each trigram counts by the language that it fits best.
        self.best = self.log_likelihood.max(1, initial=-np.inf)

    def scores(self, text: bytes) -> list[float] | None:
        """Log-likelihood for each language, or None for a text without letters or in none of the languages."""
        grams = trigrams(text)
        if not len(grams):
            return None
        scores = self.log_likelihood[grams].sum(0, dtype=np.float64)
        if self.usual_fit is not None:
            likely = scores.argmax()
            lacking = self.usual_fit[likely] - self.best[grams].mean(dtype=np.float64)
            if lacking * certainty(len(grams)) ** 0.5 > self.max_misfit[likely]:
                return None
        return (TEXT_WEIGHT * scores).tolist()


def certainty(n: int) -> float:
    return n / (n + SHORT_TEXT)


def unseen_fit(counts: np.ndarray, totals: np.ndarray, grams: np.ndarray, language: int) -> float:
    """The mean log-likelihood of a text's trigrams after the text itself is taken out of the counts."""
    kinds, n = np.unique(grams, return_counts=True)
    others, rest = counts[kinds], totals.copy()
    others[:, language] -= n
    rest[language] -= len(grams)
    return float(np.log(likelihoods(others, rest).max(1)) @ n / len(grams))


def training_texts(labelled: DataFrame, text: str, language: str, max_texts: int) -> DataFrame:
    """(language, text): the different texts of each language, or about ``max_texts`` of them, chosen by a hash."""
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(language).alias("language"), F.col(text).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    sizes = rows.groupBy("language").agg(F.approx_count_distinct("digest").alias("n")).collect()
    drawn = [
        (F.col("language") == r["language"]) & (F.pmod("digest", F.lit(DRAWS)) < int(DRAWS * max_texts / r["n"]))
        for r in sizes
        if r["n"] > max_texts
    ]
    if drawn:
        rare = [r["language"] for r in sizes if r["n"] <= max_texts]
        rows = rows.where(reduce(or_, drawn, F.col("language").isin(rare)))
    return rows.dropDuplicates(["language", "digest"]).select("language", "text")


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", max_texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages of labelled rows, from at most about ``max_texts`` different texts of each.

    How well texts usually fit is measured on the same texts, each with a model
    of all the others.  A language of few texts leans on what is usual in the
    other languages.  A single text cannot be measured; then any text fits.
    """
    rows = saved_table(training_texts(labelled, text, language, max_texts), "language-training").coalesce(TRAINING_TASKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                found = counts.setdefault(name, [0, np.zeros(TRIGRAMS, np.int64)])
                found[0] += 1
                found[1] += np.bincount(trigrams(text), minlength=TRIGRAMS)
        for name, (n, uses) in counts.items():
            yield pa.RecordBatch.from_pydict({"language": [name], "n": [n], "counts": [uses.astype("<i8").tobytes()]})

    found: dict[str, np.ndarray] = {}
    n_texts = 0
    for row in rows.mapInArrow(count, "language string, n long, counts binary").collect():
        found[row["language"]] = found.get(row["language"], 0) + np.frombuffer(row["counts"], "<i8")
        n_texts += row["n"]
    languages = sorted(found)
    counts = np.array([found[x] for x in languages], np.int64).reshape(len(languages), TRIGRAMS).T
    totals = counts.sum(0)
    log_likelihood = np.log(likelihoods(counts, totals)).astype(np.float32)
    if n_texts < 2:
        return LanguageModel(languages, log_likelihood)
    place = {name: k for k, name in enumerate(languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), 4))
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                grams = trigrams(text)
                if len(grams):
                    fit, weight = unseen_fit(counts, totals, grams, place[name]), certainty(len(grams))
                    sums[place[name]] += 1, weight, weight * fit, weight * fit * fit
        yield pa.RecordBatch.from_pydict({"sums": [sums.ravel().tolist()]})

    sums = sum((np.array(r["sums"]) for r in rows.mapInArrow(measure, "sums array<double>").collect()), np.zeros(4 * len(languages)))
    return LanguageModel(languages, log_likelihood, *usual_fits(sums.reshape(-1, 4)))


def usual_fits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each language the usual fit and the greatest misfit, from its number of texts and sums of weights, fits and squared fits.

    Every language gets FEW_TEXTS texts more that fit as those of all languages do.
    """
    n, weight, fit, square = sums.T
    spread = np.maximum(square - fit**2 / np.maximum(weight, 1e-9), 0)
    free = np.maximum(n - 1, 0)
    common_fit = fit.sum() / max(weight.sum(), 1e-9)
    common_spread = (spread.sum() + FEW_TEXTS * USUAL_SPREAD**2) / (free.sum() + FEW_TEXTS)
    usual = (fit + FEW_TEXTS * common_fit) / (weight + FEW_TEXTS)
    return usual, MAX_MISFIT * np.sqrt((spread + FEW_TEXTS * common_spread) / (free + FEW_TEXTS))


def visible_text(page: bytes) -> bytes:
    """The text of a web page without scripts, styles, comments and tags."""
    return html.unescape(MARKUP.sub(b" ", page).decode(errors="replace")).encode()


def declared_language(page: str | Column) -> Column:
    """The primary language subtag of the root element of a web page, in lower case; empty if there is none."""
    column = F.col(page) if isinstance(page, str) else page
    return F.lower(F.regexp_extract(column, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", 1))


def host_of(url: str | Column) -> Column:
    """The host of an address in lower case, or null."""
    column = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.lower(F.regexp_extract(column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def text_scores(text: str | Column, model: LanguageModel, markup: bool = False) -> Column:
    """Log-likelihoods of each text in the order of the model's languages; null for a text without letters or in none of them."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.scores(visible_text(t) if markup else t) for piece in pieces(texts) for t in as_bytes(piece)], pa.list_(pa.float64()))

    return arrow_udf(run, "array<double>")(text)


def posterior(log_weights: Column) -> Column:
    """Probabilities in proportion to the exponentials of an array."""
    weights = F.transform(log_weights, lambda x: F.exp(x - F.array_max(log_weights)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def place_priors(rows: DataFrame, n_languages: int) -> DataFrame:
    """(host, prior) for every host: the languages of its rows, smoothed towards its domain, suffix and all rows.

    ``rows`` has host and likely, the place of the likeliest language by text
    and markup.
    """
    label = F.split("host", r"\.")
    counted = rows.where("likely is not null").groupBy("host", "likely").count()
    hosts = counted.groupBy("host").agg(*[F.sum(F.when(F.col("likely") == k, F.col("count")).otherwise(0)).alias(f"n{k}") for k in range(n_languages)])
    hosts = hosts.withColumn("domain", F.array_join(F.slice(label, F.greatest(F.size(label) - 1, F.lit(1)), 2), ".")).withColumn("suffix", F.element_at(label, -1))
    counts = [F.col(f"n{k}") for k in range(n_languages)]

    def summed(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.array(*[F.coalesce(F.sum(n), F.lit(0)).cast("double") for n in counts]).alias("n"))

    def smoothed(n: str | Column, wider: str) -> Column:
        n = F.col(n) if isinstance(n, str) else n
        total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(n, F.col(wider), lambda own, prior: (own + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT))

    everywhere = np.array(summed().first()["n"])
    everywhere = (everywhere + PRIOR_WEIGHT / n_languages) / (everywhere.sum() + PRIOR_WEIGHT)
    suffixes = summed("suffix").withColumn("everywhere", F.array(*[F.lit(float(p)) for p in everywhere]))
    suffixes = suffixes.select("suffix", smoothed("n", "everywhere").alias("by_suffix"))
    domains = summed("suffix", "domain").join(suffixes, "suffix").select("domain", smoothed("n", "by_suffix").alias("by_domain"))
    return hosts.withColumn("n", F.array(*[n.cast("double") for n in counts])).join(domains, "domain").select("host", smoothed("n", "by_domain").alias("prior"))


def identify_languages(rows: DataFrame, model: LanguageModel, keys: list[str], text: str, declared: Column, host: Column, markup: bool = False) -> DataFrame:
    """keys, language, confidence and kept for every row of ``rows``.

    ``declared`` is a language code, empty or null if unknown; ``host`` may be
    null.  ``kept`` is false for texts without letters or in none of the
    languages, which get no language, and where no language reaches ``MIN_CONFIDENCE``.
    """
    n = len(model.languages)
    if not n:
        return rows.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    trust = [(F.lit(DECLARED_TRUST) if same else F.lit((1 - DECLARED_TRUST) / max(n - 1, 1))) for same in (True, False)]
    known = declared.isin(model.languages)
    evidence = F.array(*[F.when(known, F.log(F.when(declared == name, trust[0]).otherwise(trust[1]))).otherwise(0.0) for name in model.languages])
    scored = rows.select(
        *keys, F.coalesce(host, F.lit("")).alias("host"), text_scores(text, model, markup).alias("by_text"), F.coalesce(evidence, F.array(*[F.lit(0.0)] * n)).alias("by_markup")
    )
    scored = scored.select(*keys, "host", F.zip_with("by_text", "by_markup", lambda a, b: a + b).alias("evidence"))
    scored = saved_table(scored.withColumn("likely", F.array_position("evidence", F.array_max("evidence")) - 1), "language-evidence")
    # As a table of its own it leaves the join free to split the rows of a very common host.
    priors = saved_table(place_priors(scored, n), "language-priors")
    fused = scored.join(priors, "host", "left").select(
        *keys, posterior(F.zip_with("evidence", F.coalesce("prior", F.array(*[F.lit(1.0 / n)] * n)), lambda e, p: e + F.log(p))).alias("posterior")
    )
    best = F.array_max("posterior")
    names = F.array(*[F.lit(x) for x in model.languages])
    return fused.select(
        *keys,
        F.when(best.isNotNull(), F.element_at(names, F.array_position("posterior", best).cast("int"))).alias("language"),
        F.coalesce(best, F.lit(0.0)).alias("confidence"),
        F.coalesce(best >= MIN_CONFIDENCE, F.lit(False)).alias("kept"),
    )


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the documents whose language cannot be told.  Their source is taken for the host."""
    found = identify_languages(docs, model, ["doc_id"], "text", F.lit(None).cast("string"), F.col("source"))
    key = free_name(docs, "rejected_id")
    rejected = saved_table(found.where(~F.col("kept")).select(F.col("doc_id").alias(key)), "rejected-documents")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected[key]), "left_anti")
