"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np

from lexiforge.llm import spelling_variants as variants

# Invented words.
STEMS = ["lantern", "harbour", "meadow", "über-über", "aaaa", "abcdefgh", "x" * 300]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_words():
    pick = random.Random(5)
    words = Counter()
    for stem in STEMS:
        words[stem] += 400
        for _ in range(40):
            word = list(stem)
            for _ in range(pick.randrange(1, 4)):
                i = pick.randrange(len(word))
                word[i : i + pick.randrange(2)] = pick.choice(["", "a", "e", "é", "E", "中"])
            words["".join(word)] += pick.choice([1, 2, 3, 30])
    return words


def test_variants_equal_all_pairs(spark, monkeypatch):
    uses = made_words()
    rows = [(w, "clash", 1) for w, n in uses.items() for _ in range(n)] + [(None, "x", 1), ("", "x", 1)] * 3
    df = spark.createDataFrame(rows, "word string, form string, n int").repartition(3)
    uses = {w: n for w, n in uses.items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in uses if one_edit(w, v)] for w in uses}
    form = {w: min(near[w], key=lambda v: (-uses[v], v)) for w in uses if near[w]}
    form = {w: v for w, v in form.items() if uses[v] >= 10 * uses[w]}

    def last(w):
        return last(form[w]) if w in form else w

    want = {(w, form.get(w), last(w), n, len(near[w]), uses.get(form.get(w))) for w, n in uses.items()}
    assert len(form) > 20
    for shard in (variants.SHARD_WORDS, 8):
        monkeypatch.setattr(variants, "SHARD_WORDS", shard)
        assert {tuple(r) for r in variants.spelling_variants(df, min_chars=4).collect()} == want


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string")).isEmpty()


def test_a_word_visits_each_leaf_once():
    words = sorted({w for w in made_words() if len(w) == 7})
    counts = variants.letter_counts(variants.letters_of(words))
    tree = variants.build_tree(counts, np.arange(len(words)), 2)
    visits = [(id(leaf), q) for leaf, asked in variants.search(tree, counts, variants.OPEN_LOSS, variants.OPEN_GAIN) for q in asked]
    assert len(visits) == len(set(visits))


def test_letter_runs(spark):
    df = spark.createDataFrame([("Où est-ce Straße x2y",), (None,)], "text string")
    assert [r[0] for r in df.select(variants.letter_runs("text", 2)).collect()] == [["Où", "est", "ce", "Straße"], None]
