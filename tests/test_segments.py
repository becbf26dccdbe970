"""Segmentation and keyword matching on small cases, for parts and chunks of every size."""

import re

import pytest
from pyspark.sql import functions as F

from lexiforge.operators import lexicon, segments, volumes

# Text, its raw pairs as one record, and its entries.
CASES = [
    ("x CAT n. pet DOG v. go", [(" CAT ", "n. pet"), (" DOG ", "v. go")], [("CAT", "n. pet"), ("DOG", "v. go")]),
    ("\nCAT\nn. pet\n", [("\nCAT\n", "n. pet\n")], [("CAT", "n. pet")]),
    ("CAT\nn. pet\n", [], [("CAT", "n. pet")]),
    ("x CAT\n", [], [("CAT", "")]),
    ("x AA BB y", [(" AA", " "), ("BB ", "y")], [("AA", ""), ("BB", "y")]),
    ("x AA\n\nBB y CC z", [(" AA\n", "\nBB "), ("y", " CC ")], [("AA", ""), ("BB", "y"), ("CC", "z")]),
    (" AA BB y", [(" ", "BB ")], [("AA", ""), ("BB", "y")]),
    ("x A y X-RAY z CAT; w ÉTÉ v", [], []),
    ("x ABCDEFGHIJKLMNOPQRST y ABCDEFGHIJKLMNOPQRSTU z", [(" ABCDEFGHIJKLMNOPQRST ", "y ABCDEFGHIJKLMNOPQRSTU z")], [("ABCDEFGHIJKLMNOPQRST", "y ABCDEFGHIJKLMNOPQRSTU z")]),
    ("x\x0bCAT\x0by", [("\x0bCAT\x0b", "y")], [("CAT", "y")]),
    (" A  BB y", [(" A ", " BB ")], [("BB", "y")]),
    ("", [], []),
]
# Invented entries; the first runs over many lines, and one line holds two headwords.
LINES = ["front n.", "CAT", "n. small", "", "v.", "pet", "DOG v. adv. EEL a.", "tail v.n.", "DOG", "FOX", "none here", "x" * 700 + "n."]
KEYWORDS = ["n.", "adv.", "v.", "n.", "v.n."]


def test_raw_pairs_and_entries_of_small_cases(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(CASES)], "id long, text string")
    raw, entries = {}, {}
    for r in segments.segment_raw(df, ["id"]).orderBy("id", "pair_no").collect():
        raw.setdefault(r.id, []).append((r.raw_key, r.raw_value))
    parts = df.select(F.col("id").cast("string").alias("src_path"), F.lit(0).cast("long").alias("chunk"), F.concat("text", F.lit("\n")).alias("part"))
    for r in segments.entries_from_parts(parts).orderBy("src_path", "entry_no").collect():
        entries.setdefault(int(r.src_path), []).append((r.headword, r.definition))
    for i, (_, pairs, found) in enumerate(CASES):
        assert (raw.get(i, []), entries.get(i, [])) == (pairs, found)


def expected_entries():
    text = "\n".join(LINES)
    heads = list(re.finditer(r"(?<!\S)[A-Z]{2,20}(?!\S)", text))
    ends = [h.start() for h in heads[1:]] + [len(text)]
    return [(i, h[0], text[h.end() : end].strip()) for i, (h, end) in enumerate(zip(heads, ends))]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 100])
def test_entries_run_over_the_edges_of_blocks(spark, n):
    blocks = [("v", k // n, "".join(f"{line}\n" for line in LINES[k : k + n])) for k in range(0, len(LINES), n)]
    df = spark.createDataFrame(blocks, "src_path string, block_no long, text string").repartition(3)
    got = segments.segment_blocks(df).orderBy("entry_no").collect()
    assert [(r.entry_no, r.headword, r.definition) for r in got] == expected_entries()


@pytest.mark.parametrize("chunk_lines", [1, 3, 8192])
@pytest.mark.parametrize("keywords", [KEYWORDS, ["ma", "n.", "x" * 300], []])
def test_keywords_are_found_line_by_line(spark, chunk_lines, keywords):
    rows = [("v", i, line, i == 0) for i, line in enumerate(["﻿" + LINES[0], *LINES[1:]])]
    df = spark.createDataFrame(rows + rows[:3], "src_path string, line_no long, line string, is_first boolean").repartition(3)
    found = lexicon.line_keywords(df, list(enumerate(keywords)), chunk_lines).orderBy("entry_no").collect()
    want = [(i, head, [(o, k) for o, k in enumerate(keywords) if k in text]) for i, head, text in expected_entries()]
    assert [(r.entry_no, r.headword, [tuple(m) for m in r.found]) for r in found] == want


def test_no_text_is_shuffled_to_match_keywords(spark):
    df = spark.createDataFrame([("v", 0, "CAT n.", True)], "src_path string, line_no long, line string, is_first boolean")
    found = lexicon.line_keywords(df, [(i, f"k{i}.") for i in range(20_000)] + [(20_000, "n.")])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"\bline#", plan)
    assert [(r.headword, [m.ord for m in r.found]) for r in found.collect()] == [("CAT", [20_000])]


@pytest.mark.parametrize("n", [1, 2, 5, 100])
def test_blocks_run_over_the_edges_of_chunks(spark, n):
    chunks = [("v", k, "".join(f"{line}\n" for line in LINES[a:b])) for k, (a, b) in enumerate([(0, 1), (1, 4), (4, 11), (11, 12)])]
    df = spark.createDataFrame([*chunks, ("w", 3, "\n")], "src_path string, chunk long, part string").repartition(3)
    want = [("v", k // n, "".join(f"{line}\n" for line in LINES[k : k + n])) for k in range(0, len(LINES), n)]
    got = volumes.block_texts(df, n).select("src_path", "block_no", "text").collect()
    assert sorted(map(tuple, got)) == [*want, ("w", 0, "\n")]


@pytest.mark.parametrize("cut", [lambda df: segments.segment_raw(df, ["src_path"], "part"), segments.raw_fragments], ids=["record", "chunks"])
def test_a_text_is_cut_once_and_not_carried_along_with_its_pieces(spark, tmp_path, cut):
    spark.createDataFrame([("v", 0, "x CAT n.\n")], "src_path string, chunk long, part string").write.parquet(f"{tmp_path}/parts")
    plan = cut(spark.read.parquet(f"{tmp_path}/parts"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert not re.search(r"\b(part|around|p)#", plan.split("Generate")[0])


def test_pieces_of_chunks_are_not_sorted_or_shuffled(spark, tmp_path):
    """Made-up chunks: a heading over two edges, one edge inside a piece, and chunks that hold an LF only."""
    parts = [" x CAT\n", "\n", "DOG\n", "\n", "v. go AND COW\n", "BB y\n"]
    spark.createDataFrame([("v", k, part) for k, part in enumerate(parts)], "src_path string, chunk long, part string").write.parquet(f"{tmp_path}/parts")
    got = segments.raw_fragments(spark.read.parquet(f"{tmp_path}/parts"))
    assert not re.search(r"Window|Sort|Repartition", got._jdf.queryExecution().optimizedPlan().toString())
    rows = got.orderBy("chunk", "at").select("chunk", "opened", "text").collect()
    assert [tuple(r) for r in rows] == [
        (0, 1, " x"), (0, 2, " CAT\n"), (1, 1, "\n"), (2, 0, "DOG\n"), (3, 1, "\n"),
        (4, 0, "v. go"), (4, 1, " AND"), (4, 2, " "), (4, 3, "COW"), (4, 4, "\n"), (5, 1, "BB "), (5, 2, "y\n"),
    ]
