"""Jobs over the raw inputs: current volumes, volume text, lines, blocks, files and tokens.

Every function takes a SparkSession and the root folder of the input tables
(``<root>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import cap_utf8_bytes
from ..operators import files, prefixes, segments, volumes
from ..session import saved_table
from ..sources.tables import read_table


def _vl(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "volume_lines"), read_table(spark, root, "deliveries")


def current_volume_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each volume's current lines: src_path, line_no, line, delivery_id, loaded_at."""
    return volumes.current_lines(*_vl(spark, root))


def assemble_volume_text(spark: SparkSession, root: str) -> DataFrame:
    """Each volume's normalised text: src_path, text, n_lines."""
    return volumes.volume_text(*_vl(spark, root))


def volume_lines_numbered(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the volume texts: src_path, line_no, byte_offset, line."""
    return volumes.volume_lines_logical(*_vl(spark, root)).drop("chunk")


def line_blocks(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Runs of ``n`` lines of each volume text: src_path, block_no, byte_offset, n_lines, text."""
    lines = volumes.volume_lines_logical(*_vl(spark, root))
    return blocks_of(lines, n)


def blocks_of(lines: DataFrame, n: int) -> DataFrame:
    grouped = lines.groupBy("src_path", F.floor(F.col("line_no") / n).cast("long").alias("block_no")).agg(
        F.min("byte_offset").alias("byte_offset"),
        F.count(F.lit(1)).alias("n_lines"),
        volumes.ordered_concat(F.col("line_no"), F.concat(F.col("line"), F.lit("\n"))).alias("text"),
    )
    return grouped.select("src_path", "block_no", "byte_offset", "n_lines", "text")


def cap_line_bytes(spark: SparkSession, root: str, max_bytes: int = 4096) -> DataFrame:
    """Lines of the volume texts capped to ``max_bytes`` UTF-8 bytes: src_path, line_no, line, capped."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    lines = volumes.volume_lines_logical(*_vl(spark, root))
    return lines.select(
        "src_path",
        "line_no",
        cap_utf8_bytes(F.col("line"), max_bytes).alias("line"),
        (F.octet_length("line") > max_bytes).alias("capped"),
    )


def segment_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the volume texts: src_path, entry_no, headword, definition."""
    return segments.segment_entries(*_vl(spark, root))


def segment_blocks(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Entries rebuilt from ``n``-line blocks; equal to ``segment_entries`` for every n."""
    return segments.segment_blocks(line_blocks(spark, root, n))


def segment_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw pairs of each whole volume text taken as one record: src_path, pair_no, raw_key, raw_value."""
    return segments.segment_raw_volumes(*_vl(spark, root))


def block_raw_pairs(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Raw pairs of each ``n``-line block: src_path, block_no, pair_no, raw_key, raw_value."""
    return block_raw_pairs_of(saved_chunks(spark, root), n)


def block_raw_pairs_of(chunks: DataFrame, n: int) -> DataFrame:
    return segments.segment_raw(volumes.block_texts(chunks, n), ["src_path", "block_no"])


def saved_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The volume texts in chunks of lines, as a saved table: src_path, chunk, part."""
    return saved_table(volumes.volume_chunks(*_vl(spark, root)), "volume-chunks")


def read_file_lines(spark: SparkSession, root: str) -> DataFrame:
    return files.file_lines(read_table(spark, root, "text_files"))


def index_lines(spark: SparkSession, root: str) -> DataFrame:
    return files.index_file_lines(read_table(spark, root, "text_files"))


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    return files.file_tokens(read_table(spark, root, "text_files"))


def extract_prefixes(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Tokens of the text files that give a prefix: file_id, pos, token, prefix."""
    return prefixes.extract_prefixes(tokenize_text(spark, root), stem)


def prefix_counts(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Occurrences of each prefix over all text file bodies: prefix, n."""
    return prefixes.count_prefixes(read_table(spark, root, "text_files"), "body", stem)


def volume_prefix_counts(spark: SparkSession, root: str, stem: str = ".", by_volume: bool = False) -> DataFrame:
    """Occurrences of each prefix over the volume texts: [src_path,] prefix, n.

    No token crosses a line, so the prefixes are taken from the landed rows and
    only they are shuffled to drop copies of a row.
    """
    lines, deliveries = _vl(spark, root)
    rows = volumes.landed_rows_of(lines, volumes.saved_deliveries(lines, deliveries))
    found = prefixes.prefixes_of(volumes.line_piece(F.col("line"), F.col("is_first")), stem)
    once = rows.select("src_path", "line_no", found.alias("prefixes")).where(F.size("prefixes") > 0).dropDuplicates(["src_path", "line_no"])
    by = ["src_path"] if by_volume else []
    return once.select(*by, F.explode("prefixes").alias("prefix")).groupBy(*by, "prefix").agg(F.count(F.lit(1)).alias("n"))


def prefix_counts_by_volume(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Occurrences of each prefix in each volume text: src_path, prefix, n."""
    return volume_prefix_counts(spark, root, stem, by_volume=True)


def documents_prefix_counts(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Prefix counts over a general prose collection: prefix, n, n_docs."""
    docs = read_table(spark, root, "documents")
    occ = prefixes.prefix_rows(docs, ["doc_id"], "text", stem)
    per_doc = occ.groupBy("prefix", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("prefix").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# views named after the input tables.  The common table expressions are shared
# by the statements of the other plan modules.

CURRENT_LINES_CTES = r"""
landed AS (SELECT DISTINCT delivery_id FROM volume_lines),
current_delivery AS (
  SELECT d.src_path, d.delivery_id, d.edition, d.lang, d.loaded_at AS registered_at
  FROM deliveries d JOIN landed USING (delivery_id)
  QUALIFY row_number() OVER (PARTITION BY d.src_path ORDER BY d.loaded_at DESC, d.delivery_id DESC) = 1),
current_lines AS (
  SELECT c.src_path, v.line_no, first(v.line) AS line, first(v.delivery_id) AS delivery_id,
         first(v.loaded_at) AS loaded_at
  FROM volume_lines v JOIN current_delivery c USING (delivery_id) GROUP BY c.src_path, v.line_no)"""

VOLUME_TEXT_CTES = CURRENT_LINES_CTES + r""",
pieces AS (
  SELECT src_path, line_no, replace(replace(
      CASE WHEN line_no = min(line_no) OVER (PARTITION BY src_path) AND starts_with(coalesce(line, ''), chr(65279))
           THEN substr(coalesce(line, ''), 2) ELSE coalesce(line, '') END || chr(10),
      chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS piece
  FROM current_lines),
volume_text AS (SELECT src_path, string_agg(piece, '' ORDER BY line_no) AS text FROM pieces GROUP BY src_path),
volume_line_rows AS (
  SELECT src_path, CAST(generate_subscripts(l, 1) - 1 AS BIGINT) AS line_no, unnest(l) AS line
  FROM (SELECT src_path, string_split(text, chr(10))[1:-2] AS l FROM volume_text))"""

ENTRIES_CTES = VOLUME_TEXT_CTES + r""",
runs AS (
  SELECT src_path, i, run, regexp_full_match(run, '[A-Z]{2,20}') AS is_head
  FROM (SELECT src_path, unnest(r) AS run, generate_subscripts(r, 1) AS i
        FROM (SELECT src_path, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+') AS r FROM volume_text))),
numbered AS (SELECT *, sum(CAST(is_head AS BIGINT)) OVER (PARTITION BY src_path ORDER BY i) - 1 AS entry_no FROM runs),
entries AS (
  SELECT src_path, CAST(entry_no AS BIGINT) AS entry_no, max(run) FILTER (WHERE is_head) AS headword,
         trim(coalesce(string_agg(run, '' ORDER BY i) FILTER (WHERE NOT is_head), ''),
              ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS definition
  FROM numbered WHERE entry_no >= 0 GROUP BY src_path, entry_no)"""

# Keyword-file separators: Java whitespace spelled out for RE2.
KEYWORD_RUN_RE2 = r"[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+"

KEYWORDS_CTES = r"""
keyword_list AS (
  SELECT list_id, CAST(generate_subscripts(k, 1) - 1 AS BIGINT) AS ord, unnest(k) AS keyword
  FROM (SELECT list_id, regexp_extract_all(
          CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '""" + KEYWORD_RUN_RE2 + r"""') AS k
        FROM keyword_files WHERE name = 'pos-markers-ordered'))"""

TEXT_FILE_LINES_CTES = r"""
file_text AS (
  SELECT file_id, src_path, replace(replace(
      CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
      chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS t
  FROM text_files WHERE body IS NOT NULL),
file_line_rows AS (
  SELECT file_id, src_path, CAST(generate_subscripts(l, 1) - 1 AS BIGINT) AS line_no, unnest(l) AS line
  FROM (SELECT file_id, src_path,
          CASE WHEN t = '' THEN []
               WHEN suffix(t, chr(10)) THEN string_split(t, chr(10))[1:-2]
               ELSE string_split(t, chr(10)) END AS l
        FROM file_text))"""

TOKEN_RE2 = r"[^ \t\n\r\f]+"

ASSEMBLE_VOLUME_TEXT_SQL = "WITH " + VOLUME_TEXT_CTES + r"""
SELECT src_path, text, CAST(length(text) - length(replace(text, chr(10), '')) AS BIGINT) AS n_lines FROM volume_text"""

CURRENT_VOLUME_MERGE_SQL = "WITH " + CURRENT_LINES_CTES + r"""
SELECT src_path, line_no, line, delivery_id, loaded_at FROM current_lines"""

SEGMENT_ENTRIES_SQL = "WITH " + ENTRIES_CTES + r"""
SELECT src_path, entry_no, headword, definition FROM entries"""

LINE_BLOCKS_SQL = "WITH " + VOLUME_TEXT_CTES + r""",
offsets AS (
  SELECT *, CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY src_path ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset
  FROM volume_line_rows)
SELECT src_path, CAST(line_no // 100 AS BIGINT) AS block_no, CAST(min(byte_offset) AS BIGINT) AS byte_offset,
       CAST(count(*) AS BIGINT) AS n_lines, string_agg(line || chr(10), '' ORDER BY line_no) AS text
FROM offsets GROUP BY src_path, line_no // 100"""

READ_FILE_LINES_SQL = "WITH " + TEXT_FILE_LINES_CTES + r"""
SELECT file_id, src_path, line_no, line FROM file_line_rows"""

INDEX_LINES_SQL = "WITH " + TEXT_FILE_LINES_CTES + r"""
SELECT file_id, line_no,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset, line
FROM file_line_rows"""

TOKENIZE_TEXT_SQL = r"""
SELECT file_id, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS pos, unnest(t) AS token
FROM (SELECT file_id, regexp_extract_all(body, '""" + TOKEN_RE2 + r"""') AS t FROM text_files WHERE body IS NOT NULL)"""

EXTRACT_PREFIXES_SQL = r"""
SELECT file_id, pos, token, substr(token, 1, instr(token, '.') - 1) AS prefix
FROM (""" + TOKENIZE_TEXT_SQL + r""") WHERE instr(token, '.') > 1"""

PREFIX_COUNTS_SQL = r"""
SELECT prefix, CAST(count(*) AS BIGINT) AS n FROM (""" + EXTRACT_PREFIXES_SQL + r""") GROUP BY prefix"""

VOLUME_PREFIXES_CTES = VOLUME_TEXT_CTES + r""",
volume_prefixes AS (
  SELECT src_path, substr(token, 1, instr(token, '.') - 1) AS prefix
  FROM (SELECT src_path, unnest(regexp_extract_all(text, '""" + TOKEN_RE2 + r"""')) AS token FROM volume_text)
  WHERE instr(token, '.') > 1)"""

PREFIX_COUNTS_BY_VOLUME_SQL = "WITH " + VOLUME_PREFIXES_CTES + r"""
SELECT src_path, prefix, CAST(count(*) AS BIGINT) AS n FROM volume_prefixes GROUP BY src_path, prefix"""

VOLUME_PREFIX_COUNTS_SQL = "WITH " + VOLUME_PREFIXES_CTES + r"""
SELECT prefix, CAST(count(*) AS BIGINT) AS n FROM volume_prefixes GROUP BY prefix"""

DOCUMENTS_PREFIX_COUNTS_SQL = r"""
SELECT prefix, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT doc_id) AS BIGINT) AS n_docs
FROM (SELECT doc_id, substr(token, 1, instr(token, '.') - 1) AS prefix
      FROM (SELECT doc_id, unnest(regexp_extract_all(text, '""" + TOKEN_RE2 + r"""')) AS token FROM documents)
      WHERE instr(token, '.') > 1)
GROUP BY prefix"""

RAW_PAIRS_CTES = r"""
raw_runs AS (
  SELECT rec, i, run, regexp_full_match(run, '[A-Z]{2,20}') AS is_caps,
         CAST(sum(length(run)) OVER (PARTITION BY rec ORDER BY i) AS BIGINT) AS stop
  FROM (SELECT rec, unnest(r) AS run, generate_subscripts(r, 1) AS i
        FROM (SELECT rec, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+') AS r FROM records))),
cuts AS (
  SELECT rec, unnest([stop - length(run) - 1, stop + 1]) AS cut
  FROM raw_runs JOIN records USING (rec) WHERE is_caps AND i > 1 AND stop < length(text)
  UNION SELECT rec, unnest([0, length(text)]) FROM records),
bounds AS (SELECT rec, cut, lead(cut) OVER (PARTITION BY rec ORDER BY cut) AS nxt FROM cuts),
raw_pieces AS (
  SELECT rec, list(substr(text, cut + 1, nxt - cut) ORDER BY cut) AS p
  FROM bounds JOIN records USING (rec) WHERE nxt IS NOT NULL AND nxt > cut GROUP BY rec),
aligned AS (
  SELECT rec, CASE WHEN regexp_full_match(p[1], '[ \t\n\x0B\f\r][A-Z]+[ \t\n\x0B\f\r]') THEN p ELSE p[2:] END AS p
  FROM raw_pieces),
raw_pairs AS (
  SELECT rec, CAST(pair_no AS BIGINT) AS pair_no, p[2 * pair_no + 1] AS raw_key, p[2 * pair_no + 2] AS raw_value
  FROM (SELECT rec, p, unnest(range(len(p) // 2)) AS pair_no FROM aligned))"""

SEGMENT_RAW_SQL = "WITH " + VOLUME_TEXT_CTES + r""",
records AS (SELECT src_path AS rec, text FROM volume_text WHERE text <> ''),""" + RAW_PAIRS_CTES + r"""
SELECT rec AS src_path, pair_no, raw_key, raw_value FROM raw_pairs"""

BLOCK_RAW_PAIRS_SQL = "WITH " + VOLUME_TEXT_CTES + r""",
blocks AS (
  SELECT src_path, CAST(line_no // 100 AS BIGINT) AS block_no, string_agg(line || chr(10), '' ORDER BY line_no) AS text
  FROM volume_line_rows GROUP BY src_path, line_no // 100),
records AS (SELECT struct_pack(src_path := src_path, block_no := block_no) AS rec, text FROM blocks),""" + RAW_PAIRS_CTES + r"""
SELECT rec.src_path AS src_path, rec.block_no AS block_no, pair_no, raw_key, raw_value FROM raw_pairs"""
