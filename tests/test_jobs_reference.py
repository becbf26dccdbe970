"""The writing jobs return what their reference SQL states and write exactly their records."""

from __future__ import annotations

import os

import pytest

from lexiforge.plans import corpus, jobs, lexicon
from lexiforge.session import fresh_dir
from tests.conftest import assert_same_rows

CASES = [
    (jobs.sort_by_key, jobs.SORT_BY_KEY_SQL),
    (jobs.curate_markers, jobs.CURATE_MARKERS_SQL),
    (jobs.marker_curation_job, jobs.MARKER_CURATION_JOB_SQL),
    (jobs.write_pairs_text, jobs.WRITE_PAIRS_TEXT_SQL),
    (jobs.prefix_count_job, corpus.VOLUME_PREFIX_COUNTS_SQL),
    (jobs.definition_pairs_job, corpus.BLOCK_RAW_PAIRS_SQL),
    (jobs.lexicon_build_job, lexicon.LEXICON_SQL),
    (jobs.headword_markers_job, lexicon.HEADWORD_MARKERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def _read_records(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                text = fh.read()
            assert text == "" or text.endswith("\n")
            out.append(text)
    return out


def test_prefix_job_writes_sorted_records_and_refuses_existing_folder(spark, root):
    out = fresh_dir(spark, "prefix-job-test")
    counts = jobs.prefix_count_job(spark, root, out)
    parts = _read_records(out)
    lines = "".join(parts).split("\n")[:-1]
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode("utf-8"))
    expected = sorted(f"{r['prefix']}\t{r['n']}" for r in counts.collect())
    assert sorted(lines) == expected
    with pytest.raises(Exception):
        jobs.prefix_count_job(spark, root, out)
    assert _read_records(out) == parts


def test_sort_by_key_positions_follow_byte_order(spark, root):
    rows = jobs.sort_by_key(spark, root).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(len(rows)))
    keys = [(r["headword"].encode(), r["src_path"].encode(), r["entry_no"]) for r in rows]
    assert keys == sorted(keys)
