"""The catalogue, audit and statistics jobs return exactly what their reference SQL states."""

from __future__ import annotations

import pytest

from lexiforge.plans import volumes
from tests.conftest import assert_same_rows

CASES = [
    (volumes.volume_summary, volumes.VOLUME_SUMMARY_SQL),
    (volumes.edition_coverage, volumes.EDITION_COVERAGE_SQL),
    (volumes.edition_headword_diff, volumes.EDITION_HEADWORD_DIFF_SQL),
    (volumes.entries_per_delivery, volumes.ENTRIES_PER_DELIVERY_SQL),
    (volumes.redelivery_lexicon_diff, volumes.REDELIVERY_LEXICON_DIFF_SQL),
    (volumes.delivery_completeness_check, volumes.DELIVERY_COMPLETENESS_CHECK_SQL),
    (volumes.encoding_audit, volumes.ENCODING_AUDIT_SQL),
    (volumes.long_line_report, volumes.LONG_LINE_REPORT_SQL),
    (volumes.line_length_histogram, volumes.LINE_LENGTH_HISTOGRAM_SQL),
    (volumes.headword_initial_index, volumes.HEADWORD_INITIAL_INDEX_SQL),
    (volumes.headword_entry_counts, volumes.HEADWORD_ENTRY_COUNTS_SQL),
    (volumes.homograph_headwords, volumes.HOMOGRAPH_HEADWORDS_SQL),
    (volumes.duplicate_definitions, volumes.DUPLICATE_DEFINITIONS_SQL),
    (volumes.text_file_duplicates, volumes.TEXT_FILE_DUPLICATES_SQL),
    (volumes.heading_rejects, volumes.HEADING_REJECTS_SQL),
    (volumes.prefix_volume_frequency, volumes.PREFIX_VOLUME_FREQUENCY_SQL),
    (volumes.top_prefixes, volumes.TOP_PREFIXES_SQL),
    (volumes.prefix_first_seen, volumes.PREFIX_FIRST_SEEN_SQL),
    (volumes.daily_prefix_counts, volumes.DAILY_PREFIX_COUNTS_SQL),
    (volumes.volume_ingest, volumes.VOLUME_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
