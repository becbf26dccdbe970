"""Near-duplicate definitions: the prefix-filtered join against exhaustive pair comparison."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from lexiforge.operators import similarity as sim
from lexiforge.plans import similarity
from tests.conftest import assert_same_rows


def test_default_threshold_matches_reference_sql(spark, root, duck):
    assert_same_rows(similarity.near_duplicate_definitions(spark, root), duck, similarity.NEAR_DUPLICATE_DEFINITIONS_SQL)


@pytest.mark.parametrize("threshold", [0.1, 0.2])
def test_low_threshold_matches_reference_sql(spark, root, duck, threshold):
    """The tables hold few close definitions, so low thresholds exercise the join on real pairs."""
    got = similarity.near_duplicate_definitions(spark, root, threshold)
    assert_same_rows(got, duck, similarity.near_duplicate_definitions_sql(threshold))


BASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"


def _made_up_rows():
    """Made-up definitions for the test: copies, near copies, short texts and same-volume repeats."""
    words = BASE.split()
    near = " ".join(words[:-1] + ["OMEGA"])
    return [
        ("vol/a", 0, BASE),
        ("vol/b", 3, BASE),  # identical copy in another volume
        ("vol/b", 4, BASE),  # repeated within that volume too
        ("vol/a", 7, BASE),  # repeat in the same volume as the first
        ("vol/c", 1, near),  # last word changed
        ("vol/c", 2, "\t".join(words[:10]) + "\n"),  # other separators, half the words
        ("vol/d", 0, "one two three four five six seven"),  # too short
        ("vol/e", 5, "One two three four five six seven eight"),  # case differs from the next
        ("vol/f", 5, "one two three four five six seven eight"),
        ("vol/é", 9, BASE + " phi"),  # non-ASCII path sorts after ASCII ones by bytes
        ("vol/g", 0, "a a a a a a a a a a"),  # one distinct shingle
        ("vol/h", 0, "a a a a a a a a"),
        ("vol/i", 0, ""),
    ]


def _brute_force(rows, threshold):
    sets = {}
    for path, no, text in rows:
        w = [x for x in __import__("re").split(r"[ \t\n\x0b\f\r]+", text) if x]
        if len(w) >= 8:
            sets[(path, no)] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
    out = set()
    for (ka, sa), (kb, sb) in itertools.combinations(sets.items(), 2):
        if ka[0] == kb[0]:
            continue
        a, b = sorted([ka, kb], key=lambda k: (k[0].encode(), k[1]))
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            out.add((a[0], a[1], b[0], b[1], round(j, 9)))
    return out


@pytest.mark.parametrize("threshold", [1.0, 0.9, 0.8, 0.5, 0.2])
def test_matches_brute_force_on_made_up_rows(spark, threshold):
    rows = _made_up_rows()
    entries = spark.createDataFrame(rows, "src_path string, entry_no long, definition string")
    sh = similarity.definition_shingles(entries).where(F.size("shingles") > 0)
    got = sim.near_duplicate_rows(sh, "src_path", "entry_no", "shingles", threshold).collect()
    got_set = {(r.src_path_a, r.entry_no_a, r.src_path_b, r.entry_no_b, round(r.jaccard, 9)) for r in got}
    assert len(got) == len(got_set)
    assert got_set == _brute_force(rows, threshold)


def test_shingles_are_distinct_runs_of_three_words(spark):
    df = spark.createDataFrame([("a b c a b c",), ("x y",)], "t string")
    got = [r[0] for r in df.select(sim.shingles_of(sim.words_of(F.col("t")))).collect()]
    assert got == [["a b c", "b c a", "c a b"], []]


def test_similar_sets_share_a_part(spark):
    """Sets of all sizes with as many elements changed as the threshold allows are found, without looking at single elements."""
    sets, want = [], set()
    for n in [*range(1, 60), 150, 1000]:
        elems = [f"{n}:{i}" for i in range(n)]
        lost = int(n * 0.1 + 1e-9)
        sets += [(f"{n}a", elems), (f"{n}b", elems[lost:])] if lost else [(f"{n}a", elems)]
        want |= {(f"{n}a", f"{n}b")} if lost else set()
    df = spark.createDataFrame(sets, "key string, elems array<string>").withColumn("hashes", F.transform("elems", lambda x: F.xxhash64(x)))
    found = [(r.key_a, r.key_b) for r in sim.candidates_by_parts(df, 0.9).collect()]
    assert len(found) == len(set(found)) and want <= set(found)
    assert len(found) < 2 * len(want)
    assert {(r.key_a, r.key_b) for r in sim.similar_set_pairs(df, 0.9).collect()} == want
