"""Part-of-speech prediction: features, labels, repeatable splits and model fitting with Spark ML.

Models are trained with ``pyspark.ml``: features are hashed (``HashingTF``,
no vocabulary pass and no driver-side dictionary), fitting is distributed
(tree aggregation over the partitions), and prediction is a plain projection.

Splits are repeatable and independent of partitioning: a row is held out when
``pmod(xxhash64(key, seed), 5) == 0``, so reruns and recomputation after a
lost executor give the same fifth.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The core parts of speech, in the order that decides an item's single label.
# Every text with adv. also holds v., so adv. comes first.
CORE_LABELS = ["adv.", "v.", "a.", "n."]
HASH_FEATURES = 1 << 18
# Letter features are few (affixes and trigrams of 26 letters), so spelling models use a smaller space.
SPELLING_FEATURES = 1 << 14
HELD_OUT_BUCKETS = 5


def core_label(keywords: Column) -> Column:
    """The first of ``CORE_LABELS`` that the keyword array holds, else null."""
    return F.coalesce(*[F.when(F.array_contains(keywords, k), F.lit(k)) for k in CORE_LABELS])


def held_out(key: Column, seed: int) -> Column:
    """True for the repeatable held-out fifth picked by ``seed``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(HELD_OUT_BUCKETS)) == 0


def spelling_features(word: Column) -> Column:
    """Letter features of a word: prefixes and suffixes of 1-4 letters, letter trigrams with edges, length."""
    w = F.upper(word)
    edged = F.concat(F.lit("^"), w, F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(edged) - 2, F.lit(1))), lambda i: F.concat(F.lit("g:"), F.substring(edged, i, 3)))
    affixes = [F.concat(F.lit(f"s{k}:"), F.substring(w, -k, k)) for k in range(1, 5)] + [
        F.concat(F.lit(f"p{k}:"), F.substring(w, 1, k)) for k in range(1, 5)
    ]
    return F.concat(F.array(*affixes, F.concat(F.lit("len:"), F.length(w).cast("string"))), grams)


def definition_features(definition: Column, words_pattern: str, keywords: list[str]) -> Column:
    """Lower-cased words of a definition, leaving out every word that contains a keyword.

    Marked definitions carry their markers as words; dropping them makes the
    model learn from the rest of the text, which is all that unmarked
    definitions have.
    """
    words = F.regexp_extract_all(definition, F.lit(words_pattern), 0)
    if keywords:
        kws = F.array(*[F.lit(k) for k in keywords])
        words = F.filter(words, lambda w: ~F.exists(kws, lambda k: F.instr(w, k) > 0))
    return F.transform(words, lambda w: F.lower(w))


@dataclass
class Fitted:
    """A fitted model with its held-out evaluation."""

    model: PipelineModel
    n_train: int
    n_heldout: int
    accuracy: float
    majority_label: str
    majority_accuracy: float

    def evaluation(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.n_train, self.n_heldout, self.accuracy, self.majority_label, self.majority_accuracy)],
            "n_train long, n_heldout long, accuracy double, majority_label string, majority_accuracy double",
        )


def _fit_prior(train: DataFrame, num_features: int):
    """A model that always predicts the most frequent training label, with the label shares as probabilities.

    Naive Bayes fitted on all-zero feature vectors learns only the class
    prior (its per-feature weights are equal across labels), so applied to
    real features it still ranks labels by the prior: one aggregation pass.
    """
    zero = HashingTF(inputCol="no_tokens", outputCol="features", numFeatures=num_features)
    rows = zero.transform(train.drop("features").withColumn("no_tokens", F.array().cast("array<string>")))
    return NaiveBayes(labelCol="label_ix", modelType="multinomial", smoothing=1.0).fit(rows)


def _candidates(kind: str) -> list:
    if kind == "logistic":
        return [
            LogisticRegression(labelCol="label_ix", family="multinomial", regParam=r, maxIter=40, tol=1e-5)
            for r in (1e-2, 1e-1)
        ]
    if kind == "bayes":
        return [NaiveBayes(labelCol="label_ix", modelType="multinomial", smoothing=1.0)]
    raise ValueError(f"unknown model kind {kind!r}")


def _accuracy(model, rows: DataFrame) -> tuple[int, int]:
    r = model.transform(rows).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("label_ix")).cast("long")).alias("hits")
    ).first()
    return r["n"], r["hits"] or 0


def fit_and_evaluate(labelled: DataFrame, seed: int, kind: str, num_features: int = HASH_FEATURES) -> Fitted:
    """Train on the rows outside the held-out fifth and score that fifth.

    ``labelled`` has key, tokens (array of strings) and label.  ``kind`` is
    ``logistic`` (multinomial logistic regression at a few penalties) or
    ``bayes`` (multinomial naive Bayes: one aggregation pass, for many rows).
    A validation fifth of the training rows, never the held-out fifth,
    chooses among the candidates; a candidate is adopted only when it beats
    always predicting the most frequent label by two standard errors there,
    otherwise the model predicts that label.  The chosen kind is then refitted
    on all training rows.
    """
    split = labelled.withColumn("heldout", held_out(F.col("key"), seed))
    train = split.where(~F.col("heldout"))
    indexer = StringIndexer(inputCol="label", outputCol="label_ix", handleInvalid="keep").fit(train)
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    featured = hashing.transform(indexer.transform(split)).select("key", "label", "label_ix", "features", "heldout")
    featured = featured.withColumn("validation", held_out(F.col("key"), seed + 1)).persist()
    try:
        train = featured.where(~F.col("heldout"))
        fit_part = train.where(~F.col("validation"))
        val_part = train.where(F.col("validation"))
        counts = train.groupBy("label", "label_ix").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").collect()
        if not counts:
            raise ValueError("no labelled rows to train on")
        n_train = sum(r["n"] for r in counts)
        majority, majority_ix = counts[0]["label"], counts[0]["label_ix"]
        val = val_part.agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("label_ix") == F.lit(majority_ix)).cast("long")).alias("hits")
        ).first()
        n_val, base_hits = val["n"], val["hits"] or 0
        chosen = None
        if n_val:
            base = base_hits / n_val
            margin = 2 * math.sqrt(max(base * (1 - base), 1.0 / n_val) / n_val)
            best = base + margin
            for est in _candidates(kind):
                n, hits = _accuracy(est.fit(fit_part), val_part)
                if hits / n > best:
                    best, chosen = hits / n, est
        classifier = chosen.fit(train) if chosen is not None else _fit_prior(train, num_features)
        to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labelsArray[0])
        test = featured.where(F.col("heldout"))
        scored = to_label.transform(classifier.transform(test)).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("hits"),
            F.sum((F.col("label") == F.lit(majority)).cast("long")).alias("majority_hits"),
        ).first()
        n_test = scored["n"]
        return Fitted(
            model=PipelineModel(stages=[hashing, classifier, to_label]),
            n_train=n_train,
            n_heldout=n_test,
            accuracy=(scored["hits"] or 0) / n_test if n_test else float("nan"),
            majority_label=majority,
            majority_accuracy=(scored["majority_hits"] or 0) / n_test if n_test else float("nan"),
        )
    finally:
        featured.unpersist()


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with ``tokens`` scored: the ``keep`` columns, predicted and confidence (its probability)."""
    out = model.transform(rows)
    return out.select(*keep, "predicted", F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))
