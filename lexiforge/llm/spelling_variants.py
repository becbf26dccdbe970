"""Spelling variants: words that one edit turns into another, and the frequent form that a rare one stands for.

One edit (a letter inserted, deleted or replaced) adds at most one letter and
takes away at most one, so near words have near letter counts.  The distinct
words are dealt by length, and each length is split by letter counts into
shards of about SHARD_WORDS words with a small k-d tree.  Each word goes to its
own shard and to the few others that one edit can reach.  There a second k-d
tree over the shard's letter counts gives the candidates, whose letters are
then compared in order.

The splits between shards come from a sample of at most SAMPLE_WORDS distinct
words.  They decide only how evenly the words are dealt, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved_table

SHARD_WORDS = 1 << 16
SAMPLE_WORDS = 1 << 17
LEAF_WORDS = 8
# Letters are counted by code point modulo this number.
LETTERS = 32
# Letters compared at a time.
CELLS = 1 << 22
# What a search may still change: a letter may be lost or gained while its place holds the open value.
OPEN_LOSS, NO_LOSS = -1, -2
OPEN_GAIN, NO_GAIN = LETTERS, LETTERS + 1

# A leaf holds places of words.  Of a split (letter, most, low, high), ``low`` has the words with at most ``most`` of the letter.
Tree = np.ndarray | tuple[int, int, "Tree", "Tree"]

NEAR_SCHEMA = "word string, n_near long, form string, form_n long"


def letter_runs(text: str | Column, min_chars: int = 1) -> Column:
    """The maximal runs of at least ``min_chars`` letters A-Z, a-z and U+00C0 to U+00FF of a text, in order."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), 0)


def spelling_variants(words: DataFrame, min_chars: int = 7, min_uses: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of at least ``min_chars`` characters and ``min_uses`` uses.

    ``words`` has one row per use in its column ``word``; null is no word and
    other columns don't matter.  Columns: word; form, its most frequent near
    word (of equally frequent ones the first in code-point order) if that has
    at least ``ratio`` times its uses, else null; root, the last word reached
    by going from form to form, or the word itself; n, its uses; n_near, its
    near words; form_n, the uses of its form.  No words give no rows.
    """
    counts = words.where(F.char_length("word") >= max(min_chars, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = saved_table(counts.where(F.col("n") >= min_uses), "word-counts")
    found = counts.join(near_words(counts), "word", "left")
    stands_for = F.col("form_n") >= ratio * F.col("n")
    forms = found.select(
        "word",
        F.when(stands_for, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(stands_for, F.col("form_n")).alias("form_n"),
    )
    forms = saved_table(forms, "word-forms")
    with_root = forms.join(last_forms(forms), "word", "left")
    return with_root.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root of every word that has a form.  Each round doubles the steps taken; uses grow at every step, so they end."""
    links = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        links = saved_table(links, "word-links")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(onward, "root", "left")
        if further.where(F.col("next").isNotNull()).isEmpty():
            return links
        links = further.select("word", F.coalesce("next", "root").alias("root"))


def near_words(counts: DataFrame) -> DataFrame:
    """For every word (distinct, with uses n) that has near words: n_near, and the most frequent one as form and form_n."""
    total = counts.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    # A fixed choice by hash, so that every run deals the words alike.
    drawn = counts.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)).select("word")
    trees = shard_trees([r["word"] for r in drawn.collect()], SHARD_WORDS * share)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from routes(batch["word"], batch["n"], trees)

    dealt = counts.select("word", "n").mapInArrow(deal, "length int, shard int, home boolean, word string, n long")
    partial = dealt.groupBy("length", "shard").applyInArrow(near_in_shard, NEAR_SCHEMA)
    # The greatest count first, then the first word in code-point order.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def letters_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(letters), LETTERS), np.int32)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, column % LETTERS] += 1
    return counts


def build_tree(counts: np.ndarray, places: np.ndarray, leaf_size: float) -> Tree:
    """A k-d tree over the letter counts of the words at ``places``, always split at the letter that halves them best."""
    if len(places) > leaf_size:
        here = counts[places]
        most = here.mean(0).astype(here.dtype)
        share = (here <= most).mean(0)
        letter = int(np.abs(share - 0.5).argmin())
        if share[letter] < 1:
            low = here[:, letter] <= most[letter]
            return letter, int(most[letter]), build_tree(counts, places[low], leaf_size), build_tree(counts, places[~low], leaf_size)
    return places


def search(tree: Tree, counts: np.ndarray, loss: int, gain: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of the tree with the places of the words asked for that can reach them.

    A word passes a split to the far side only by losing or gaining one of its
    letter, each once.  Of two words that differ in one letter, only the one
    with the lesser letter looks for the other: it loses a lesser letter than
    it gains.
    """
    n = len(counts)
    stack = [(tree, np.arange(n), np.full(n, loss, np.int8), np.full(n, gain, np.int8))]
    while stack:
        node, asked, lost, gained = stack.pop()
        if not len(asked):
            continue
        if isinstance(node, np.ndarray):
            yield node, asked
            continue
        letter, most, low, high = node
        has = counts[asked, letter] - (lost == letter) + (gained == letter)
        below = has <= most
        loses = np.flatnonzero((has == most + 1) & (lost == OPEN_LOSS) & (gained > letter))
        gains = np.flatnonzero((has == most) & (gained == OPEN_GAIN) & (lost < letter))
        passed = np.full(len(loses) + len(gains), letter, np.int8)
        for side, stay, cross, loss_of, gain_of in (
            (low, below, loses, passed[: len(loses)], gained[loses]),
            (high, ~below, gains, lost[gains], passed[: len(gains)]),
        ):
            sent = (asked[stay], asked[cross]), (lost[stay], loss_of), (gained[stay], gain_of)
            stack.append((side, *map(np.concatenate, sent)))


def replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether b is a with one letter replaced by a greater one, in the order of ``search``."""
    differ = a != b
    one = np.flatnonzero(differ.sum(1) == 1)
    at = differ[one].argmax(1)
    x, y = a[one, at], b[one, at]
    out = np.zeros(len(a), bool)
    out[one] = (x % LETTERS < y % LETTERS) | ((x % LETTERS == y % LETTERS) & (x < y))
    return out


def inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether b is a with one letter more."""
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= a.shape[1]


def near_pairs(tree: Tree, points: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words asked for and of the tree's words that are one edit from them."""
    same = asked.shape[1] == points.shape[1]
    test, loss = (replaced, OPEN_LOSS) if same else (inserted, NO_LOSS)
    at_once = max(1, CELLS // points.shape[1])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def settle() -> None:
        q, p = (np.concatenate(side) for side in zip(*waiting))
        for k in range(0, len(q), at_once):
            some = slice(k, k + at_once)
            hit = test(asked[q[some]], points[p[some]])
            found.append((q[some][hit], p[some][hit]))

    for leaf, who in search(tree, letter_counts(asked), loss, OPEN_GAIN):
        waiting.append((np.repeat(who, len(leaf)), np.tile(leaf, len(who))))
        size += len(who) * len(leaf)
        if size >= at_once:
            settle()
            waiting, size = [], 0
    if waiting:
        settle()
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    q, p = zip(*found)
    return np.concatenate(q), np.concatenate(p)


def near_in_shard(shard: pa.Table) -> pa.Table:
    """The near words of a shard: among its own words, and between them and the words sent from elsewhere."""
    words, n, home = np.array(shard["word"].to_pylist(), object), shard["n"].to_numpy(), shard["home"].to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    own = np.flatnonzero(home)
    near_of: list[np.ndarray] = []
    near_by: list[np.ndarray] = []
    if len(own):
        points = letters_of(words[own].tolist())
        tree = build_tree(letter_counts(points), np.arange(len(own)), LEAF_WORDS)
        for length in (points.shape[1], points.shape[1] - 1):
            asking = np.flatnonzero(lengths == length)
            if len(asking) and length:
                q, p = near_pairs(tree, points, letters_of(words[asking].tolist()))
                near_of += [asking[q], own[p]]
                near_by += [own[p], asking[q]]
    of, by = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (near_of, near_by))
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, of, rank[by])
    n_near = np.bincount(of, minlength=len(words))
    some = np.flatnonzero(n_near)
    form = order[best[some]]
    return pa.table(
        {"word": pa.array(words[some], pa.string()), "n_near": n_near[some], "form": pa.array(words[form], pa.string()), "form_n": n[form]}
    )


def shard_trees(words: list[str], leaf_size: float) -> dict[int, Tree]:
    """For each word length of the sample, a tree whose leaves hold the numbers of the shards."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    return {length: _number_leaves(build_tree(letter_counts(letters_of(some)), np.arange(len(some)), leaf_size), [0]) for length, some in by_length.items()}


def _number_leaves(tree: Tree, given: list[int]) -> Tree:
    if isinstance(tree, np.ndarray):
        given[0] += 1
        return np.array([given[0] - 1])
    letter, most, low, high = tree
    return letter, most, _number_leaves(low, given), _number_leaves(high, given)


def routes(words: pa.Array, n: pa.Array, trees: dict[int, Tree]) -> Iterator[pa.RecordBatch]:
    """Where each word goes: to its own shard, and to those that hold words it can become by one edit."""
    lengths = np.asarray(pc.utf8_length(words))
    whole = np.array([0])
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        counts = letter_counts(letters_of(words.take(pa.array(places)).to_pylist()))
        same, longer = trees.get(length, whole), trees.get(length + 1, whole)
        own = np.empty(len(places), np.int64)
        for shard, who in search(same, counts, NO_LOSS, NO_GAIN):
            own[who] = shard[0]
        for tree, of_length, loss in ((same, length, OPEN_LOSS), (longer, length + 1, NO_LOSS)):
            for shard, who in search(tree, counts, loss, OPEN_GAIN):
                rows = pa.array(places[who])
                home = (own[who] == shard[0]) if of_length == length else np.zeros(len(who), bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(who), x, np.int32)) for x in (of_length, shard[0])] + [pa.array(home), words.take(rows), n.take(rows)],
                    ["length", "shard", "home", "word", "n"],
                )
