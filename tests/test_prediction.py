"""Part-of-speech predictors: held-out quality, which rows they label, and learning from a planted signal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexiforge.operators import classify
from lexiforge.plans import corpus, lexicon, prediction

LABELS = set(classify.CORE_LABELS)


def _keys(con, sql):
    return {tuple(r) for r in con.execute(sql).fetchall()}


def test_spelling_quality_and_rows(spark, root, duck):
    fitted, unlabelled = prediction.fit_spelling(spark, root)
    assert fitted.n_heldout > 0 and fitted.n_train > 0
    assert fitted.accuracy >= fitted.majority_accuracy
    rows = prediction.classify.predict(fitted.model, unlabelled, ["headword"]).collect()
    want = _keys(
        duck,
        f"""SELECT DISTINCT headword FROM ({corpus.SEGMENT_ENTRIES_SQL}) WHERE headword IS NOT NULL
            EXCEPT SELECT headword FROM ({lexicon.MARKER_SETS_PER_HEADWORD_SQL})
            WHERE list_has_any(keywords, ['n.', 'v.', 'a.', 'adv.'])""",
    )
    assert len(rows) == len(want) and {(r.headword,) for r in rows} == want
    assert all(r.predicted in LABELS and 0.0 <= r.confidence <= 1.0 for r in rows)


def test_definition_quality_and_rows(spark, root, duck):
    fitted, unmarked = prediction.fit_definition(spark, root)
    assert fitted.accuracy >= fitted.majority_accuracy
    rows = prediction.classify.predict(fitted.model, unmarked, ["src_path", "entry_no", "headword"]).collect()
    want = _keys(duck, f"SELECT src_path, entry_no FROM ({lexicon.UNTAGGED_ENTRIES_SQL})")
    assert len(rows) == len(want) and {(r.src_path, r.entry_no) for r in rows} == want
    assert all(r.predicted in LABELS and 0.0 <= r.confidence <= 1.0 for r in rows)


def _made_up_words(n, seed=3):
    """Made-up headwords whose ending carries the label, with one in ten labels flipped."""
    rnd = random.Random(seed)
    endings = {"n.": "NESS", "v.": "IZE", "a.": "FUL"}
    rows = []
    for i in range(n):
        label = rnd.choice(["n.", "n.", "v.", "a."])
        stem = "".join(rnd.choice("ABCDEGHKLMOPRSTUW") for _ in range(rnd.randint(3, 9)))
        shown = label if rnd.random() > 0.1 else rnd.choice(sorted(endings))
        rows.append((f"w{i}", f"{stem}{endings[shown]}", label))
    return rows


def test_spelling_model_learns_a_planted_signal(spark):
    df = spark.createDataFrame(_made_up_words(1500), "key string, headword string, label string")
    labelled = df.select("key", classify.spelling_features(F.col("headword")).alias("tokens"), "label")
    fitted = classify.fit_and_evaluate(labelled, seed=5, kind="logistic", num_features=classify.SPELLING_FEATURES)
    assert fitted.accuracy > fitted.majority_accuracy + 0.15
    unseen = spark.createDataFrame([("QQQIZE",), ("QQQFUL",), ("QQQNESS",)], "headword string")
    got = classify.predict(fitted.model, unseen.select("headword", classify.spelling_features(F.col("headword")).alias("tokens")), ["headword"])
    assert {r.headword: r.predicted for r in got.collect()} == {"QQQIZE": "v.", "QQQFUL": "a.", "QQQNESS": "n."}


def test_definition_model_learns_a_planted_signal(spark):
    """Made-up definitions: a cue word tied to the label among filler words, markers removed from features."""
    rnd = random.Random(11)
    cues = {"n.": "thing", "v.": "to", "a.": "having"}
    filler = "of the a in or with by as for from".split()
    rows = []
    for i in range(1500):
        label = rnd.choice(["n.", "n.", "v.", "a."])
        words = [rnd.choice(filler) for _ in range(6)] + [cues[label]]
        rnd.shuffle(words)
        rows.append((f"e{i}", f"{label} " + " ".join(words), label))
    df = spark.createDataFrame(rows, "key string, definition string, label string")
    labelled = df.select(
        "key", classify.definition_features(F.col("definition"), prediction.WORD_PATTERN, sorted(LABELS)).alias("tokens"), "label"
    )
    assert all(not (set(r.tokens) & LABELS) for r in labelled.select("tokens").collect())
    fitted = classify.fit_and_evaluate(labelled, seed=5, kind="bayes")
    assert fitted.accuracy > 0.95 > fitted.majority_accuracy


def test_held_out_fifth_is_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    a = {r.key for r in df.where(classify.held_out(F.col("key"), 7)).collect()}
    b = {r.key for r in df.repartition(13).where(classify.held_out(F.col("key"), 7)).collect()}
    assert a == b and 800 < len(a) < 1200
