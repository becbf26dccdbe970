"""The language model on invented languages: each has its own letters and words, so the right answer is known."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiforge.llm import language, line_dedup

LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
FOREIGN = "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 20


def texts(name: str, n: int, seed: int, n_words: int = 150) -> list[str]:
    words_of, pick = random.Random(name), random.Random(seed)
    words = ["".join(words_of.choices(LETTERS[name], k=words_of.randint(2, 7))) for _ in range(80)]
    return [" ".join(pick.choices(words, k=n_words)) for _ in range(n)]


def named(spark, model, given: list[str]) -> list[tuple]:
    rows = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    nothing = F.lit(None).cast("string")
    found = language.identify_languages(rows, model, ["doc_id"], "text", nothing, nothing)
    return [(r.language, r.kept) for r in found.orderBy("doc_id").collect()]


@pytest.mark.parametrize("few", [1, 5])
def test_languages_of_few_texts_are_told_and_take_no_foreign_text(spark, few):
    rows = [("aa", t) for t in texts("aa", 60, 1)] + [("bb", t) for t in texts("bb", few, 2)] + [("cc", t) for t in texts("cc", few, 3)]
    rows += [(None, "abc"), ("aa", None), ("bb", "")]
    model = language.train_language_model(spark.createDataFrame(rows, "lang string, text string"))
    new = [texts(name, 1, 9)[0] for name in LETTERS]
    assert named(spark, model, [*new, FOREIGN]) == [("aa", True), ("bb", True), ("cc", True), (None, False)]


def test_copies_count_once_and_each_language_is_bounded(spark):
    copied = texts("aa", 1, 4)[0]
    rows = [("aa", t) for t in texts("aa", 300, 1)] + [("bb", t) for t in texts("bb", 20, 2)] + [("aa", copied)] * 160
    labelled = spark.createDataFrame(rows, "lang string, text string")
    drawn = [r.language for r in language.training_texts(labelled, "text", "lang", 100).collect()]
    assert drawn.count("bb") == 20 and 60 <= drawn.count("aa") <= 140
    assert language.training_texts(labelled, "text", "lang", 1000).count() == 321


def test_declared_language_decides_where_the_text_cannot(spark):
    model = language.train_language_model(spark.createDataFrame([(n, t) for n in ("aa", "bb") for t in texts(n, 40, 1)], "lang string, text string"))
    own = texts("aa", 6, 5) + texts("bb", 6, 6)
    pages = [(i, f"http://{'a' if i < 6 else 'b'}.example.org/{i}", f"<html><body>{t}</body></html>") for i, t in enumerate(own)]
    # A model to which all texts look alike leaves the language to what the page declares.
    undecided = language.LanguageModel(model.languages, np.zeros_like(model.log_likelihood))
    pages.append((22, None, f'<html lang="bb-XX">{own[0]}</html>'))
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")

    def found(by):
        out = language.identify_languages(rows, by, ["page_id"], "html", language.declared_language("html"), language.host_of("url"), markup=True)
        return {r.page_id: r.language for r in out.collect()}

    assert [found(model)[i] for i in range(12)] == ["aa"] * 6 + ["bb"] * 6
    assert found(undecided)[22] == "bb"


def test_hosts_lean_on_their_own_pages_then_on_their_domain(spark):
    rows = [("a.one.org", 0)] * 50 + [("b.one.org", 1)] * 2 + [("two.org", 1)] * 50
    prior = {r.host: r.prior for r in language.place_priors(spark.createDataFrame(rows, "host string, likely int"), 2).collect()}
    assert all(abs(sum(p) - 1) < 1e-9 for p in prior.values())
    assert prior["a.one.org"][0] > 0.9 and prior["two.org"][1] > 0.8
    assert prior["b.one.org"][0] > 0.5


def test_packed_bits_equal_plain_ones():
    pick = np.random.default_rng(3)
    plain, packed = np.zeros(4096, bool), np.zeros(512, np.uint8)
    for n in (0, 1, 300, 2000):
        places = np.unique(pick.integers(0, 4096, n).astype(np.uint64))
        plain[places] = True
        line_dedup.set_bits(packed, places)
        assert (np.packbits(plain) == packed).all()
    every = np.arange(4096, dtype=np.uint64)
    assert (line_dedup.are_set(packed, every) == plain).all()
