"""The core vocabulary, unknown words and the lexicon's history against plain Python."""

import datetime as dt
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from lexiforge.operators.lexicon import lexicon_history
from lexiforge.operators.spelling import nearest_words
from lexiforge.plans import jobs, lexicon

HEADWORD = re.compile(r"(?<![^ \t\n\x0b\f\r])[A-Z]{2,20}(?![^ \t\n\x0b\f\r])")


def core_of(nodes, edges):
    removed, left, n = {}, set(nodes), 0
    while gone := left - {b for a, b in edges if a in left}:
        n += 1
        removed |= dict.fromkeys(gone, n)
        left -= gone
    return {(w, w in left, removed.get(w)) for w in nodes}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(word, known, most):
    by_distance = defaultdict(list)
    for other in known:
        if abs(len(other) - len(word)) <= most:
            by_distance[edits(word, other)].append(other)
    least = min(by_distance, default=most + 1)
    return (least, sorted(by_distance[least])) if least <= most else (None, [])


def test_nearest_words(spark):
    pick = random.Random(5)
    made = {"".join(pick.choices("ABC-", k=pick.randint(1, 7))) for _ in range(400)} | {"X" * 300, "CATS", "DOGGED"}
    known = set(sorted(made)[::3]) | {"CAT"}
    asked = sorted(made - known)
    frames = [spark.createDataFrame([(w,) for w in words], "word string") for words in (asked, sorted(known))]
    for most in (1, 2):
        got = {r.word: (r.distance, r.suggestions) for r in nearest_words(*frames, most).collect()}
        assert {w: got.get(w, (None, [])) for w in asked} == {w: nearest(w, known, most) for w in asked}
    assert nearest_words(frames[0], frames[1].limit(0)).count() == 0


def test_history_of_made_up_deliveries(spark):
    def at(day):
        return dt.datetime(2024, 1, day)

    # delivery, file, day, text; two of one file on one day, and one without lines.
    given = [
        (1, "a", 1, ["CAT x n.", "DOG v."]),
        (2, "a", 3, ["CAT v."]),
        (3, "b", 2, ["DOG", "v. and n."]),
        (4, "b", 5, ["OWL n."]),
        (5, "a", 7, ["CAT n."]),
        (6, "a", 7, ["DOG v.", "OWL n."]),
        (7, "b", 9, []),
        (8, "b", 10, ["﻿CAT n."]),
    ]
    deliveries = spark.createDataFrame([(i, f, at(d), "e", "en") for i, f, d, _ in given], "delivery_id long, src_path string, loaded_at timestamp, edition string, lang string")
    rows = [(i, n, line, at(d), f) for i, f, d, text in given for n, line in enumerate(text)]
    lines = spark.createDataFrame(rows + rows[:2], "delivery_id long, line_no long, line string, loaded_at timestamp, src_path string")
    keywords = ["n.", "v."]

    held = defaultdict(list)
    days = range(1, 12)
    for day in days:
        current = {f: text for _, f, d, text in given if d <= day and text}
        for text in current.values():
            joined = "\n".join(text).removeprefix("﻿")
            for headword, definition in zip(HEADWORD.findall(joined), HEADWORD.split(joined)[1:]):
                for keyword in keywords:
                    if keyword in definition and day not in held[headword, keyword]:
                        held[headword, keyword].append(day)
    want = set()
    for pair, on in held.items():
        for day in on:
            if day - 1 not in on:
                end = next((d for d in days if d > day and d not in on), None)
                want.add((*pair, at(day), at(end) if end else None))
    got = lexicon_history(lines, deliveries, list(enumerate(keywords))).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_history_ends_with_the_present_lexicon(spark, root):
    history = jobs.lexicon_history_job(spark, root)
    now = {tuple(r) for r in history.where(F.col("valid_to").isNull()).select("headword", "keyword").collect()}
    assert now == {tuple(r) for r in lexicon.lexicon(spark, root).collect()}
    assert history.where("valid_to <= valid_from").isEmpty()
