"""Capping and shuffling of lines, held against plain Python on small made-up tables."""

import datetime
import re

import pytest

from lexiforge.plans import corpus, jobs

AT = datetime.datetime(2024, 1, 1)
LINES = ["abcdef", "café", "", None, "abcd", "ab\U0001f600", "é" * 9]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(1, "a.txt", i, line, AT) for i, line in enumerate(LINES)]
    files = [(i, f"{i}.txt", "".join(f"line {k % 3}\n" for k in range(20)), AT) for i in range(3)]
    tables = {
        "volume_lines": (rows + rows[:2], "delivery_id long, src_path string, line_no long, line string, loaded_at timestamp"),
        "deliveries": ([(1, "a.txt", None, None, AT)], "delivery_id long, src_path string, edition string, lang string, loaded_at timestamp"),
        "text_files": (files, "file_id long, src_path string, body string, fetched_at timestamp"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("limit", [1, 4, 5, 100])
def test_lines_are_capped_in_bytes(spark, small, limit):
    def capped(line):
        coded = line.encode()
        return (coded[:limit].decode(errors="replace"), True) if len(coded) > limit else (line, False)

    got = corpus.cap_line_bytes(spark, small, limit).orderBy("line_no").collect()
    assert [(r.line_no, r.line, r.capped) for r in got] == [(i, *capped(line or "")) for i, line in enumerate(LINES)]


def test_a_cap_must_be_positive(spark, small):
    with pytest.raises(ValueError):
        corpus.cap_line_bytes(spark, small, 0)


def test_lines_are_shuffled_repeatably(spark, small):
    got = jobs.shuffle_lines(spark, small, seed=7).collect()
    assert sorted((r.file_id, r.line_no, r.line) for r in got) == [(i, k, f"line {k % 3}") for i in range(3) for k in range(20)]
    by_key = sorted(got, key=lambda r: (r.shuffle_key, r.file_id, r.line_no))
    assert [r.pos for r in by_key] == list(range(60))
    assert [(r.file_id, r.line_no) for r in by_key] != sorted((r.file_id, r.line_no) for r in got)
    key = lambda rows: {(r.file_id, r.line_no): r.shuffle_key for r in rows}
    assert key(jobs.shuffle_lines(spark, small, seed=7).collect()) == key(got)
    assert not set(key(jobs.shuffle_lines(spark, small, seed=8).collect()).values()) & set(key(got).values())


def test_shuffled_volume_lines_are_written_in_order(spark, small, tmp_path):
    placed = jobs.line_shuffle_job(spark, small, str(tmp_path / "out")).orderBy("pos").collect()
    assert sorted(r.line for r in placed) == sorted(line or "" for line in LINES)
    written = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "out").glob("part-*")))
    assert written == "".join(f"{r.shuffle_key}\t{r.line}\n" for r in placed)
    assert [r.shuffle_key for r in placed] == sorted(r.shuffle_key for r in placed)


def test_shuffled_volume_lines_are_sorted_once(spark, small, tmp_path, monkeypatch):
    """The text is written as the sort left it, over all partitions, and the keys are not moved with the lines."""
    orders, write = [], jobs.write_kv_text

    def noted(df, path, key, value, order=None):
        orders.append(order)
        write(df, path, key, value, order)

    monkeypatch.setattr(jobs, "write_kv_text", noted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = jobs.line_shuffle_job(spark, small, str(tmp_path / "out"))
        rows = placed.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 1 and orders == [None]
    assert [r.pos for r in rows] == list(range(len(LINES)))
    assert "".join(p.read_text(encoding="utf-8") for p in parts) == "".join(f"{r.shuffle_key}\t{r.line}\n" for r in rows)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"(?<!Broadcast)Exchange |ExistingRDD\[.*shuffle_key", plan)
