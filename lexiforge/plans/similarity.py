"""Near-duplicate definitions across volumes: a sign of one edition copying another.

A definition's shingles are its distinct runs of 3 consecutive words; two
entries are near duplicates when the Jaccard similarity of their shingle sets
reaches the threshold.  Only definitions of at least ``MIN_WORDS`` words take
part, and only entries of different volumes are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import similarity as sim
from .corpus import ENTRIES_CTES, segment_entries

MIN_WORDS = 8
SHINGLE_WORDS = 3
THRESHOLD = 0.9


def definition_shingles(entries: DataFrame, min_words: int = MIN_WORDS, k: int = SHINGLE_WORDS) -> DataFrame:
    """Entries with at least ``min_words`` words: src_path, entry_no, shingles (sorted, distinct)."""
    w = entries.select("src_path", "entry_no", sim.words_of(F.col("definition")).alias("w"))
    return w.where(F.size("w") >= min_words).select("src_path", "entry_no", sim.shingles_of(F.col("w"), k).alias("shingles"))


def near_duplicate_definitions(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Entry pairs of different volumes with shingle Jaccard >= ``threshold``.

    Columns: src_path_a, entry_no_a, src_path_b, entry_no_b, jaccard (exact),
    side a before side b by src_path bytes then entry number.  Every pair at
    or above the threshold is returned.
    """
    sh = definition_shingles(segment_entries(spark, root)).where(F.size("shingles") > 0)
    return sim.near_duplicate_rows(sh, "src_path", "entry_no", "shingles", threshold)


def near_duplicate_definitions_sql(threshold: float = THRESHOLD) -> str:
    """Reference SQL (DuckDB): every pair compared through its shared shingles."""
    return NEAR_DUPLICATE_PAIRS_SQL + f"\nWHERE jaccard >= {float(threshold)!r}"


NEAR_DUPLICATE_PAIRS_SQL = "WITH " + ENTRIES_CTES + r""",
entry_words AS (
  SELECT src_path, entry_no, regexp_extract_all(definition, '[^ \t\n\x0B\f\r]+') AS w FROM entries),
shingles AS (
  SELECT DISTINCT src_path, entry_no, array_to_string(w[i:i + 2], ' ') AS s
  FROM (SELECT src_path, entry_no, w, unnest(range(1, len(w) - 1)) AS i FROM entry_words WHERE len(w) >= 8)),
sizes AS (SELECT src_path, entry_no, count(*) AS n FROM shingles GROUP BY src_path, entry_no),
shared AS (
  SELECT a.src_path AS src_path_a, a.entry_no AS entry_no_a, b.src_path AS src_path_b, b.entry_no AS entry_no_b,
         count(*) AS k
  FROM shingles a JOIN shingles b ON a.s = b.s AND a.src_path < b.src_path
  GROUP BY 1, 2, 3, 4)
SELECT src_path_a, entry_no_a, src_path_b, entry_no_b, jaccard FROM (
  SELECT s.*, s.k / (na.n + nb.n - s.k) AS jaccard
  FROM shared s
  JOIN sizes na ON na.src_path = s.src_path_a AND na.entry_no = s.entry_no_a
  JOIN sizes nb ON nb.src_path = s.src_path_b AND nb.entry_no = s.entry_no_b)"""

NEAR_DUPLICATE_DEFINITIONS_SQL = near_duplicate_definitions_sql()
