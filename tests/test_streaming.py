"""Streams and incremental jobs: the final tables equal their reference SQL, however the input is
split into batches and whether or not the job is stopped and started again part way."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lexiforge.operators import volumes
from lexiforge.plans import corpus
from lexiforge.streaming import jobs as streams
from lexiforge.streaming import merges
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def landing(root):
    """volume_lines cut into six files in landing order, each loader-retry copy in a later file."""
    table = pq.read_table(f"{root}/volume_lines.parquet").sort_by([("loaded_at", "ascending"), ("delivery_id", "ascending"), ("line_no", "ascending")])
    folder = tempfile.mkdtemp(prefix="landing-")
    n = table.num_rows
    cuts = [0, n // 6, n // 3, n // 2, 2 * n // 3, 5 * n // 6, n]
    files = []
    for i in range(6):
        part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(part, path)
        files.append(path)
    return folder, files


def _staged(files, upto):
    folder = tempfile.mkdtemp(prefix="staged-")
    for f in files[:upto]:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    return folder


CASES = [
    (streams.stream_prefix_counts, streams.STREAM_PREFIX_COUNTS_SQL),
    (streams.stream_daily_landing, streams.STREAM_DAILY_LANDING_SQL),
    (streams.stream_late_lines, streams.STREAM_LATE_LINES_SQL),
    (streams.stream_current_volumes, corpus.CURRENT_VOLUME_MERGE_SQL),
    (streams.stream_lexicon, streams.LEXICON_SUPPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_in_batches_with_restart(spark, root, duck, landing, job, sql):
    folder, files = landing
    staged = _staged(files, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    job(spark, root, out_dir=out, source=staged, files_per_batch=1)
    for f in files[3:]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    result = job(spark, root, out_dir=out, source=staged, files_per_batch=2)
    assert_same_rows(result, duck, sql)


def test_stream_in_one_batch(spark, root, duck):
    assert_same_rows(streams.stream_prefix_counts(spark, root), duck, streams.STREAM_PREFIX_COUNTS_SQL)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lines_landing_before_their_registration_count(spark, root, duck, tmp_path, job, sql):
    deliveries = spark.read.parquet(f"{root}/deliveries.parquet")
    spark.read.parquet(f"{root}/keyword_files.parquet").write.parquet(str(tmp_path / "keyword_files.parquet"))
    registered = str(tmp_path / "deliveries.parquet")
    deliveries.where("delivery_id % 3 != 0").write.parquet(registered)
    source, out = f"{root}/volume_lines.parquet", str(tmp_path / "out")
    job(spark, str(tmp_path), out_dir=out, source=source)
    deliveries.where("delivery_id % 3 = 0").write.mode("append").parquet(registered)
    assert_same_rows(job(spark, str(tmp_path), out_dir=out, source=source), duck, sql)


MERGES = [
    (streams.current_volume_merge, corpus.CURRENT_VOLUME_MERGE_SQL),
    (streams.lexicon_incremental_upsert, streams.LEXICON_SUPPORT_SQL),
]


@pytest.mark.parametrize("job,sql", MERGES, ids=[m[0].__name__ for m in MERGES])
@pytest.mark.parametrize("n_runs", [1, 4])
def test_merge_in_any_number_of_runs(spark, root, duck, tmp_path, job, sql, n_runs):
    """Deliveries registered in order over several runs give the table of a single run."""
    deliveries = pq.read_table(f"{root}/deliveries.parquet").sort_by([("loaded_at", "ascending"), ("delivery_id", "ascending")])
    for run in range(1, n_runs + 1):
        os.makedirs(tmp_path / f"run-{run}")
        for table in ("keyword_files", "volume_lines"):
            os.symlink(f"{root}/{table}.parquet", tmp_path / f"run-{run}" / f"{table}.parquet")
        pq.write_table(deliveries.slice(0, deliveries.num_rows * run // n_runs), tmp_path / f"run-{run}" / "deliveries.parquet")
        result = job(spark, str(tmp_path / f"run-{run}"), out_dir=str(tmp_path / "out"))
    assert_same_rows(result, duck, sql)


def test_a_merge_that_stopped_before_its_last_write_is_done_again(spark, root, duck, tmp_path):
    lines, deliveries = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("volume_lines", "deliveries"))
    newest = volumes.newest_deliveries(volumes.delivery_stats(lines), deliveries)
    out = str(tmp_path / "out")

    def stops(changed):
        merges.lines_of(lines, changed).write.parquet(f"{out}/contents/part=stopped")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        merges.upsert_volumes(spark, out, newest, stops)
    assert_same_rows(streams.current_volume_merge(spark, root, out_dir=out), duck, corpus.CURRENT_VOLUME_MERGE_SQL)


@pytest.mark.parametrize("job", [streams.lexicon_incremental_upsert, streams.stream_lexicon])
def test_another_keyword_list_on_the_same_folder(spark, tmp_path, job):
    """The lexicon after a change of list is that of a fresh run, and the first list's is still there."""
    # Invented rows.
    at = datetime.datetime(2024, 1, 1)
    tables = {
        "volume_lines": ([("a.txt", i, line, 1, at) for i, line in enumerate(["CAT n. x", "DOG v. y"])], merges.LINES_SCHEMA),
        "deliveries": ([(1, "a.txt", None, None, at)], "delivery_id long, src_path string, edition string, lang string, loaded_at timestamp"),
        "keyword_files": ([(1, "one", "n."), (2, "two", "v. x")], "list_id long, name string, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = {1: {("CAT", "n.")}, 2: {("CAT", "x"), ("DOG", "v.")}}
    for list_id in (1, 2, 1):
        got = job(spark, str(tmp_path), out_dir=str(tmp_path / "out"), list_id=list_id).collect()
        assert {(r.headword, r.keyword) for r in got} == want[list_id]
