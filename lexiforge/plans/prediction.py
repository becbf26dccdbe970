"""Predicting a core part of speech where the dictionary text gives none.

Two predictors, each trained on the items that do carry a label and scored
on a repeatable held-out fifth before it labels the rest:

* ``marker_from_spelling``: headwords without any of the core markers, from
  the letters of the headword (prefixes, suffixes, letter trigrams, length);
  multinomial logistic regression on hashed features.
* ``marker_from_definition``: entries whose definitions contain no keyword of
  the list, from the words of the definition; multinomial naive Bayes, which
  trains in one aggregation pass however many entries there are.

A label is the first of adv., v., a., n. that the item's keywords hold.  The
held-out accuracy and the accuracy of always predicting the most frequent
training label are logged, and returned by the ``*_evaluation`` jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify
from ..operators import lexicon as lx
from ..operators.keywords import matched_keywords
from ..session import saved_table
from .corpus import segment_entries
from .lexicon import keyword_items

log = logging.getLogger(__name__)

SEED = 17
# Words of a definition: maximal runs of characters other than space, TAB, LF, VT, FF and CR.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def _spelling_data(spark: SparkSession, root: str, list_id: int | None) -> tuple[DataFrame, DataFrame]:
    # Entries feed the labels, the headword list and later the predictions: cut them once.
    entries = saved_table(segment_entries(spark, root).where(F.col("headword").isNotNull()), "entries")
    sets = lx.marker_sets(lx.entry_keywords(entries, keyword_items(spark, root, list_id)))
    heads = entries.select("headword").distinct()
    labelled = heads.join(sets.select("headword", classify.core_label(F.col("keywords")).alias("label")), "headword", "left")
    rows = labelled.select(
        F.col("headword").alias("key"), "headword", classify.spelling_features(F.col("headword")).alias("tokens"), "label"
    )
    return rows.where(F.col("label").isNotNull()), rows.where(F.col("label").isNull())


def fit_spelling(spark: SparkSession, root: str, list_id: int | None = None, seed: int = SEED):
    train, unlabelled = _spelling_data(spark, root, list_id)
    fitted = classify.fit_and_evaluate(train, seed, "logistic", classify.SPELLING_FEATURES)
    log.info(
        "marker_from_spelling: held-out accuracy %.4f over %d headwords; majority '%s' %.4f",
        fitted.accuracy, fitted.n_heldout, fitted.majority_label, fitted.majority_accuracy,
    )
    return fitted, unlabelled


def marker_from_spelling(spark: SparkSession, root: str, list_id: int | None = None, seed: int = SEED) -> DataFrame:
    """Headwords with no core marker: headword, predicted, confidence."""
    fitted, unlabelled = fit_spelling(spark, root, list_id, seed)
    return classify.predict(fitted.model, unlabelled, ["headword"])


def marker_from_spelling_evaluation(spark: SparkSession, root: str, list_id: int | None = None, seed: int = SEED) -> DataFrame:
    """One row: n_train, n_heldout, accuracy, majority_label, majority_accuracy."""
    fitted, _ = fit_spelling(spark, root, list_id, seed)
    return fitted.evaluation(spark)


def _definition_data(spark: SparkSession, root: str, list_id: int | None) -> tuple[DataFrame, DataFrame]:
    items = keyword_items(spark, root, list_id)
    # Training rows and the rows to label both come from the entries: cut them once.
    entries = saved_table(segment_entries(spark, root), "entries")
    marked = entries.select(
        "src_path", "entry_no", "headword", "definition",
        F.transform(matched_keywords(F.col("definition"), items), lambda x: x["keyword"]).alias("markers"),
    ).withColumn("n_markers", F.size("markers"))
    rows = marked.select(
        F.concat_ws("\u0000", "src_path", F.col("entry_no").cast("string")).alias("key"),
        "src_path",
        "entry_no",
        "headword",
        "n_markers",
        classify.definition_features(F.col("definition"), WORD_PATTERN, [k for _, k in items]).alias("tokens"),
        classify.core_label(F.col("markers")).alias("label"),
    )
    return rows.where(F.col("label").isNotNull()), rows.where(F.col("n_markers") == 0)


def fit_definition(spark: SparkSession, root: str, list_id: int | None = None, seed: int = SEED):
    train, unmarked = _definition_data(spark, root, list_id)
    fitted = classify.fit_and_evaluate(train, seed, "bayes")
    log.info(
        "marker_from_definition: held-out accuracy %.4f over %d entries; majority '%s' %.4f",
        fitted.accuracy, fitted.n_heldout, fitted.majority_label, fitted.majority_accuracy,
    )
    return fitted, unmarked


def marker_from_definition(spark: SparkSession, root: str, list_id: int | None = None, seed: int = SEED) -> DataFrame:
    """Entries whose definitions hold no keyword: src_path, entry_no, headword, predicted, confidence."""
    fitted, unmarked = fit_definition(spark, root, list_id, seed)
    return classify.predict(fitted.model, unmarked, ["src_path", "entry_no", "headword"])


def marker_from_definition_evaluation(spark: SparkSession, root: str, list_id: int | None = None, seed: int = SEED) -> DataFrame:
    """One row: n_train, n_heldout, accuracy, majority_label, majority_accuracy."""
    fitted, _ = fit_definition(spark, root, list_id, seed)
    return fitted.evaluation(spark)
