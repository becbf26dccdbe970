"""The corpus jobs return exactly what their reference SQL states, on the regular and the odd tables."""

from __future__ import annotations

import datetime
import random

import pytest

from lexiforge.operators import segments, volumes
from lexiforge.plans import corpus
from tests.conftest import assert_same_rows

CASES = [
    (corpus.assemble_volume_text, corpus.ASSEMBLE_VOLUME_TEXT_SQL),
    (corpus.current_volume_lines, corpus.CURRENT_VOLUME_MERGE_SQL),
    (corpus.segment_entries, corpus.SEGMENT_ENTRIES_SQL),
    (corpus.segment_blocks, corpus.SEGMENT_ENTRIES_SQL),
    (corpus.line_blocks, corpus.LINE_BLOCKS_SQL),
    (corpus.read_file_lines, corpus.READ_FILE_LINES_SQL),
    (corpus.index_lines, corpus.INDEX_LINES_SQL),
    (corpus.tokenize_text, corpus.TOKENIZE_TEXT_SQL),
    (corpus.extract_prefixes, corpus.EXTRACT_PREFIXES_SQL),
    (corpus.prefix_counts, corpus.PREFIX_COUNTS_SQL),
    (corpus.prefix_counts_by_volume, corpus.PREFIX_COUNTS_BY_VOLUME_SQL),
    (corpus.volume_prefix_counts, corpus.VOLUME_PREFIX_COUNTS_SQL),
    (corpus.documents_prefix_counts, corpus.DOCUMENTS_PREFIX_COUNTS_SQL),
    (corpus.segment_raw, corpus.SEGMENT_RAW_SQL),
    (corpus.block_raw_pairs, corpus.BLOCK_RAW_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_raw_pairs_do_not_depend_on_chunks(spark):
    pick = random.Random(3)
    parts = ["AA", "B", "", "CAT", "x", " DOG ", "Z" * 20, "Z" * 21, "a EEL b", "\tFOX", "GNU HEN", "\r", "é OWL"]
    texts = [[pick.choice(parts) for _ in range(pick.randint(1, 12))] for _ in range(300)]
    day = datetime.datetime(2020, 1, 1)
    lines = [(f"d{v}", f"v{v}", n, line, day) for v, text in enumerate(texts) for n, line in enumerate(text)]
    volume_lines = spark.createDataFrame(lines, "delivery_id string, src_path string, line_no long, line string, loaded_at timestamp")
    deliveries = spark.createDataFrame(
        [(f"d{v}", f"v{v}", day, "1", "en") for v in range(len(texts))], "delivery_id string, src_path string, loaded_at timestamp, edition string, lang string"
    )
    whole = sorted(map(tuple, segments.segment_raw(volumes.volume_text(volume_lines, deliveries), ["src_path"]).collect()))
    assert len(whole) > 300
    for chunk_lines in (1, 2, 5):
        assert sorted(map(tuple, segments.segment_raw_volumes(volume_lines, deliveries, chunk_lines).collect())) == whole
