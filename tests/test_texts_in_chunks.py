"""Catalogue jobs cut texts in chunks of lines and never rank or number single lines."""

import re
from datetime import datetime

from lexiforge.plans import volumes


def made_up_tables(spark, folder):
    """Two deliveries of one volume and one of another."""
    day = [datetime(2026, 1, d) for d in (1, 2, 3)]
    made = [(1, "a", day[0]), (2, "a", day[1]), (3, "b", day[2])]
    deliveries = [(i, path, "First", "EN", "LF", None, at) for i, path, at in made]
    texts = {1: ["front", "CAT one", "DOG two"], 2: ["\ufefffront", "more CAT one", "still", "COW two CAT", None], 3: ["none"]}
    lines = [(path, n, line, i, at) for i, path, at in made for n, line in enumerate(texts[i])]
    spark.createDataFrame(deliveries, "delivery_id long, src_path string, edition string, lang string, line_ending string, declared_lines long, loaded_at timestamp").write.parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame(lines + lines[:2], "src_path string, line_no long, line string, delivery_id long, loaded_at timestamp").write.parquet(f"{folder}/volume_lines.parquet")
    return str(folder)


def rows_without_line_windows(df, *columns):
    assert not re.search(r"Window .*line_no", df._jdf.queryExecution().optimizedPlan().toString())
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_volume_summary(spark, tmp_path):
    got = volumes.volume_summary(spark, made_up_tables(spark, tmp_path))
    want = [("a", 2, 5, 3, 2, "front\nmore"), ("b", 3, 1, 0, 0, "none")]
    assert rows_without_line_windows(got, "src_path", "delivery_id", "n_lines", "n_entries", "n_headwords", "front_matter") == want


def test_entries_per_delivery(spark, tmp_path):
    got = volumes.entries_per_delivery(spark, made_up_tables(spark, tmp_path))
    want = [(1, "a", 3, 2, 2, False), (2, "a", 5, 3, 2, True), (3, "b", 1, 0, 0, True)]
    assert rows_without_line_windows(got, "delivery_id", "src_path", "n_lines", "n_entries", "n_headwords", "is_current") == want


def test_redelivery_lexicon_diff(spark, tmp_path):
    got = volumes.redelivery_lexicon_diff(spark, made_up_tables(spark, tmp_path))
    want = [("a", 2, 1, "COW", "added"), ("a", 2, 1, "DOG", "removed")]
    assert rows_without_line_windows(got, "src_path", "delivery_id", "previous_id", "headword", "change") == want


def test_block_edge_loss(spark, tmp_path):
    """Made-up volumes whose third entry runs over the edge of a block; one comes as a single line with CR line ends."""
    day = datetime(2026, 1, 1)
    text = ["front", "CAT one", "COW two", *["more"] * 96, "DOG three", "four", "EEL five", "EEL five"]
    lines = [("a", n, line, 1, day) for n, line in enumerate(text)] + [("b", 0, "\r".join(text), 2, day), ("c", 0, None, 3, day)]
    deliveries = [(i, path, "First", "EN", "LF", None, day) for i, path in ((1, "a"), (2, "b"), (3, "c"))]
    spark.createDataFrame(deliveries, "delivery_id long, src_path string, edition string, lang string, line_ending string, declared_lines long, loaded_at timestamp").write.parquet(f"{tmp_path}/deliveries.parquet")
    spark.createDataFrame(lines, "src_path string, line_no long, line string, delivery_id long, loaded_at timestamp").write.parquet(f"{tmp_path}/volume_lines.parquet")
    got = volumes.block_edge_loss(spark, str(tmp_path)).select("src_path", "n_entries", "n_block_pairs", "n_whole_pairs", "n_matched", "lost")
    assert sorted(map(tuple, got.collect())) == [("a", 5, 5, 5, 4, 1), ("b", 5, 5, 5, 4, 1), ("c", 0, 0, 0, 0, 0)]
