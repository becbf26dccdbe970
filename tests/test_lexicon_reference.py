"""The keyword and lexicon jobs return exactly what their reference SQL states."""

from __future__ import annotations

import pytest

from lexiforge.plans import lexicon
from tests.conftest import assert_same_rows

CASES = [
    (lexicon.read_keyword_list, lexicon.READ_KEYWORD_LIST_SQL),
    (lexicon.tag_keywords, lexicon.TAG_KEYWORDS_SQL),
    (lexicon.entry_markers, lexicon.ENTRY_MARKERS_SQL),
    (lexicon.untagged_entries, lexicon.UNTAGGED_ENTRIES_SQL),
    (lexicon.lexicon, lexicon.LEXICON_SQL),
    (lexicon.marker_sets_per_headword, lexicon.MARKER_SETS_PER_HEADWORD_SQL),
    (lexicon.headword_markers, lexicon.HEADWORD_MARKERS_SQL),
    (lexicon.marker_frequency_by_volume, lexicon.MARKER_FREQUENCY_BY_VOLUME_SQL),
    (lexicon.marker_cooccurrence, lexicon.MARKER_COOCCURRENCE_SQL),
    (lexicon.keyword_list_audit, lexicon.KEYWORD_LIST_AUDIT_SQL),
    (lexicon.keyword_overlap_audit, lexicon.KEYWORD_OVERLAP_AUDIT_SQL),
    (lexicon.lexicon_by_list, lexicon.LEXICON_BY_LIST_SQL),
    (lexicon.corpus_token_tagging, lexicon.CORPUS_TOKEN_TAGGING_SQL),
    (lexicon.marker_share_by_edition, lexicon.MARKER_SHARE_BY_EDITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
