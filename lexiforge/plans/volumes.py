"""Catalogue, audit and statistics jobs over volumes, deliveries, entries and prefixes.

Counts per delivery, volume or headword are taken in two steps (first per
finer key, then per group) or with partial aggregation, so that one very
large delivery or one very frequent headword never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import BOM, NBSP, REPLACEMENT, trim_heading_whitespace
from ..operators import prefixes, segments, volumes
from ..session import fresh_dir, saved_table
from ..sources.tables import read_table
from .corpus import (
    prefix_counts_by_volume,
    CURRENT_LINES_CTES,
    ENTRIES_CTES,
    TOKEN_RE2,
    VOLUME_PREFIXES_CTES,
    VOLUME_TEXT_CTES,
    _vl,
    block_raw_pairs_of,
    saved_chunks,
    segment_entries,
    volume_prefix_counts,
)

DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def normalize_edition(edition: Column) -> Column:
    e = F.lower(F.trim(edition))
    return F.when(e.isNull() | (e == ""), F.lit("unknown")).otherwise(e)


def with_total(df: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Attach a one-row aggregate as a column (an equi-join on a constant, broadcast)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.toDF(name).withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def edition_of_volumes(spark: SparkSession, root: str) -> DataFrame:
    """src_path and normalised edition of every volume with a current delivery."""
    cur = volumes.current_deliveries(*_vl(spark, root))
    return cur.select("src_path", normalize_edition(F.col("edition")).alias("edition"))


def volume_summary(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue row per current volume: edition, lang, delivery, size, entries, front matter."""
    vl, dl = _vl(spark, root)
    cut = segments.cut_parts(volumes.volume_chunks(vl, dl))
    out = volumes.current_deliveries(vl, dl).join(segments.entry_counts(cut), "src_path").join(segments.front_matter(cut), "src_path")
    return out.select(
        "src_path",
        normalize_edition(F.col("edition")).alias("edition"),
        F.lower(F.trim("lang")).alias("lang"),
        "delivery_id",
        "n_lines",
        "n_entries",
        "n_headwords",
        "front_matter",
    )


def edition_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per edition: current volumes, entries and distinct headwords."""
    eds = edition_of_volumes(spark, root)
    vols = eds.groupBy("edition").agg(F.count(F.lit(1)).alias("n_volumes"))
    ent = segment_entries(spark, root).join(eds, "src_path").groupBy("edition").agg(
        F.count(F.lit(1)).alias("n_entries"), F.countDistinct("headword").alias("n_headwords")
    )
    out = vols.join(ent, "edition", "left")
    return out.select(
        "edition",
        F.col("n_volumes").cast("long"),
        F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        F.coalesce("n_headwords", F.lit(0)).cast("long").alias("n_headwords"),
    )


def prefix_share_by_edition(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Per edition and prefix of its volumes: n occurrences and their share of the edition's prefixes."""
    counts = prefix_counts_by_volume(spark, root, stem).join(edition_of_volumes(spark, root), "src_path")
    per = counts.groupBy("edition", "prefix").agg(F.sum("n").alias("n"))
    totals = per.groupBy("edition").agg(F.sum("n").alias("total"))
    return per.join(totals, "edition").select("edition", "prefix", "n", (F.col("n") / F.col("total")).alias("share"))


def edition_headword_diff(
    spark: SparkSession, root: str, edition_a: str = "revised", edition_b: str = "first"
) -> DataFrame:
    """Headwords with entries in edition_a and none in edition_b: headword, n_entries_a."""
    a, b = edition_a.strip().lower() or "unknown", edition_b.strip().lower() or "unknown"
    ent = segment_entries(spark, root).join(edition_of_volumes(spark, root), "src_path")
    in_a = ent.where(F.col("edition") == a).groupBy("headword").agg(F.count(F.lit(1)).alias("n_entries_a"))
    in_b = ent.where(F.col("edition") == b).select("headword").distinct()
    return in_a.join(in_b, "headword", "left_anti")


def entries_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery with rows: lines, entries, distinct headwords, and whether it is current."""
    vl, dl = _vl(spark, root)
    counts = segments.entry_counts(segments.cut_parts(volumes.delivery_chunks(vl, volumes.delivery_stats(vl))))
    paths = vl.groupBy("delivery_id").agg(F.first("src_path").alias("src_path"))
    cur = volumes.current_deliveries(vl, dl).select("delivery_id", F.lit(True).alias("is_current"))
    out = counts.withColumn("delivery_id", F.col("src_path").cast("long")).drop("src_path").join(paths, "delivery_id").join(cur, "delivery_id", "left")
    return out.select(
        "delivery_id", "src_path", "n_lines", "n_entries", "n_headwords", F.coalesce("is_current", F.lit(False)).alias("is_current")
    )


def redelivery_lexicon_diff(spark: SparkSession, root: str) -> DataFrame:
    """Headwords added or removed by each redelivery compared with the delivery before it.

    Only the texts of files that were delivered again are cut.  Each text's
    headwords stand once for the pair that it ends and once for the pair that it
    begins; a headword that a pair has from one side only is a change.
    """
    vl, dl = _vl(spark, root)
    stats = volumes.delivery_stats(vl)
    order = Window.partitionBy("src_path").orderBy("loaded_at", "delivery_id")
    landed = dl.join(stats.select("delivery_id"), "delivery_id").select("src_path", "delivery_id", F.lag("delivery_id").over(order).alias("previous_id"))
    pairs = saved_table(landed.where(F.col("previous_id").isNotNull()), "delivery-pairs")
    sides = pairs.select("*", F.explode(F.array("delivery_id", "previous_id")).alias("text_id"))
    texts = volumes.delivery_chunks(vl, stats.join(sides.select(F.col("text_id").alias("delivery_id")), "delivery_id", "left_semi"))
    entries = segments.entries_from_parts(texts)
    heads = entries.select(F.col("src_path").cast("long").alias("text_id"), "headword").distinct()
    both = sides.join(heads, "text_id").groupBy("src_path", "delivery_id", "previous_id", "headword").agg(
        F.max(F.col("text_id") == F.col("delivery_id")).alias("later"), F.max(F.col("text_id") == F.col("previous_id")).alias("earlier")
    )
    change = F.when(F.col("later"), "added").otherwise("removed")
    return both.where(F.col("later") != F.col("earlier")).select("src_path", "delivery_id", "previous_id", "headword", change.alias("change"))


def delivery_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: received lines, gaps, repeats, late rows and a status, written as a report table."""
    vl, dl = _vl(spark, root)
    reg = dl.select("delivery_id", F.col("loaded_at").alias("registered_at"))
    per_line = (
        vl.select("delivery_id", "line_no", "loaded_at")
        .join(reg, "delivery_id")
        .groupBy("delivery_id", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum(
                (F.unix_micros("loaded_at") - F.unix_micros("registered_at") > F.lit(DAY_MICROS)).cast("long")
            ).alias("late"),
        )
    )
    per_delivery = per_line.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.max("line_no").alias("max_line_no"),
        F.sum("copies").alias("rows"),
        F.sum("late").alias("late"),
    )
    out = dl.join(per_delivery, "delivery_id", "left")
    received = F.coalesce("received", F.lit(0)).cast("long")
    missing = F.when(received == 0, F.lit(0)).otherwise(F.col("max_line_no") + 1 - received).cast("long")
    status = (
        F.when(received == 0, "empty")
        .when(missing > 0, "gap")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") != received, "mismatch")
        .otherwise("complete")
    )
    report = out.select(
        "delivery_id",
        "src_path",
        received.alias("received"),
        F.col("max_line_no").cast("long"),
        missing.alias("missing"),
        (F.coalesce("rows", F.lit(0)) - received).cast("long").alias("repeated"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        F.col("declared_lines").cast("long"),
        status.alias("status"),
    )
    return saved_table(report, "delivery_completeness")


def encoding_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery present in volume_lines: counts of lines with encoding and line-end trouble."""
    vl, dl = _vl(spark, root)
    rows = vl.dropDuplicates(["delivery_id", "line_no"])
    line = F.col("line")

    def flag(cond: Column) -> Column:
        return F.sum(F.when(line.isNotNull() & cond, 1).otherwise(0)).cast("long")

    agg = rows.groupBy("delivery_id").agg(
        F.first("src_path").alias("src_path"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(line.isNull().cast("long")).alias("n_null"),
        flag(line.endswith("\r")).alias("n_trailing_cr"),
        flag(F.instr(F.expr("substring(line, 1, char_length(line) - 1)"), "\r") > 0).alias("n_inner_cr"),
        flag(F.instr(line, BOM) > 0).alias("n_bom"),
        flag(F.instr(line, REPLACEMENT) > 0).alias("n_replacement"),
        flag(line.rlike("[\\x0B\\f]")).alias("n_control"),
        flag(F.instr(line, " ") > 0).alias("n_nbsp"),
        flag(line.rlike("[^\\x00-\\x7F]")).alias("n_non_ascii"),
        F.coalesce(F.max(F.char_length(line)), F.lit(0)).cast("long").alias("max_line_chars"),
    )
    out = agg.join(dl.select("delivery_id", F.col("line_ending").alias("declared_ending")), "delivery_id", "left")
    return out.select(
        "delivery_id", "src_path", F.col("n_rows").cast("long"), F.col("n_null").cast("long"), "n_trailing_cr",
        "n_inner_cr", "n_bom", "n_replacement", "n_control", "n_nbsp", "n_non_ascii", "max_line_chars",
        "declared_ending",
    )


def long_line_report(spark: SparkSession, root: str, max_bytes: int = 4096) -> DataFrame:
    """Per volume: lines, lines over ``max_bytes``, the longest line's bytes and its first line number."""
    lines = volumes.volume_lines_logical(*_vl(spark, root))
    b = F.octet_length("line").cast("long")
    agg = lines.groupBy("src_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((b > max_bytes).cast("long")).alias("n_over"),
        F.max(F.struct(b.alias("bytes"), (-F.col("line_no")).alias("neg_line"))).alias("m"),
    )
    return agg.select(
        "src_path",
        F.col("n_lines").cast("long"),
        F.col("n_over").cast("long"),
        F.col("m.bytes").alias("max_line_bytes"),
        (-F.col("m.neg_line")).alias("longest_line_no"),
    )


def line_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the current volumes by power-of-two byte-length bucket."""
    lines = volumes.volume_lines_logical(*_vl(spark, root))
    n = F.octet_length("line").cast("long")
    b = lines.select(n.alias("n")).select(
        F.expr("CASE WHEN n = 0 THEN 0L ELSE shiftleft(1L, length(bin(n)) - 1) END").alias("bucket_lo"), "n"
    )
    agg = b.groupBy("bucket_lo").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n").alias("bytes"))
    return agg.select(
        "bucket_lo",
        F.when(F.col("bucket_lo") == 0, F.lit(0).cast("long")).otherwise(2 * F.col("bucket_lo") - 1).alias("bucket_hi"),
        F.col("n_lines").cast("long"),
        F.col("bytes").cast("long"),
    )


def headword_initial_index(spark: SparkSession, root: str) -> DataFrame:
    """Per initial letter: distinct headwords, entries and volumes."""
    e = segment_entries(spark, root).withColumn("initial", F.substring("headword", 1, 1))
    return e.groupBy("initial").agg(
        F.countDistinct("headword").alias("n_headwords"),
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("src_path").alias("n_volumes"),
    )


def headword_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per headword: entries, volumes, empty definitions, total and longest definition length."""
    e = segment_entries(spark, root).withColumn("len", F.char_length("definition").cast("long"))
    return e.groupBy("headword").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("src_path").alias("n_volumes"),
        F.sum((F.col("definition") == "").cast("long")).alias("n_empty"),
        F.sum("len").alias("def_chars"),
        F.max("len").alias("max_def_chars"),
    )


def homograph_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Headwords with two or more entries in one volume."""
    e = segment_entries(spark, root)
    g = e.groupBy("src_path", "headword").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min("entry_no").alias("first_entry_no"),
        F.max("entry_no").alias("last_entry_no"),
    )
    return g.where(F.col("n_entries") >= 2)


def duplicate_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty definitions held by two or more entries."""
    e = segment_entries(spark, root).where(F.col("definition") != "")
    g = e.groupBy("definition").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("headword").alias("n_headwords"),
        F.countDistinct("src_path").alias("n_volumes"),
    )
    return g.where(F.col("n_entries") >= 2)


def text_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Stored text files with identical bodies.

    Bodies are grouped by their SHA-256 digest and byte length, so whole
    files never travel through the shuffle.
    """
    t = read_table(spark, root, "text_files").where(F.col("body").isNotNull())
    keyed = t.select(
        F.sha2("body", 256).alias("h"),
        F.octet_length("body").alias("b"),
        "file_id",
        "src_path",
        F.char_length("body").cast("long").alias("body_chars"),
    )
    g = keyed.groupBy("h", "b").agg(
        F.min("file_id").alias("keep_id"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.count(F.lit(1)).alias("n_files"),
        F.countDistinct("src_path").alias("n_paths"),
        F.first("body_chars").alias("body_chars"),
    )
    return g.where(F.col("n_files") >= 2).select("keep_id", "file_ids", "n_files", "n_paths", "body_chars")


# A whole word (run of non-heading-whitespace) holding at least one capital A-Z.
CAPITAL_TOKEN_PATTERN = r"(?<![^ \t\n\x0B\f\r])[^ \t\n\x0B\f\r]*[A-Z][^ \t\n\x0B\f\r]*"


def heading_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Capitalised tokens that are not headwords, with the reason, occurrences and volumes."""
    pieces = volumes.volume_pieces(*_vl(spark, root))
    toks = pieces.select("src_path", F.explode(F.regexp_extract_all("piece", F.lit(CAPITAL_TOKEN_PATTERN), 0)).alias("token"))
    cand = toks.where(~F.col("token").rlike(r"\p{Ll}") & ~F.col("token").rlike(r"\A[A-Z]{2,20}\z"))
    reason = (
        F.when(F.col("token").rlike(r"\A[A-Z]{21,}\z"), "too_long")
        .when(F.col("token").rlike(r"\A[^A-Z\p{L}]*[A-Z][^A-Z\p{L}]*\z"), "single")
        .when(F.col("token").rlike(r"[\p{L}&&[^A-Z]]"), "non_ascii")
        .otherwise("punctuation")
    )
    per = cand.groupBy("token", "src_path").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_volumes"))
    return g.select("token", reason.alias("reason"), F.col("n").cast("long"), F.col("n_volumes").cast("long"))


def block_edge_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per volume: entries, block pairs, whole-text pairs, and entries the block pairs reproduce."""
    chunks = saved_chunks(spark, root)
    entries = segments.entries_from_parts(chunks).select("src_path", "headword", "definition", F.lit(1).alias("entry"), F.lit(0).alias("pair"))
    blocks = block_raw_pairs_of(chunks, 100).select(
        "src_path",
        trim_heading_whitespace(F.col("raw_key")).alias("headword"),
        trim_heading_whitespace(F.col("raw_value")).alias("definition"),
        F.lit(0).alias("entry"),
        F.lit(1).alias("pair"),
    )
    # Entries meet the block pairs of the same text by its digest, so the texts stay where they were cut.
    # The headword's length keeps apart texts that are equal only when joined.
    text = F.concat(F.char_length("headword").cast("string"), F.lit(":"), "headword", "definition")
    same = entries.union(blocks).groupBy("src_path", F.unhex(F.sha2(text, 256)).alias("digest"))
    counts = same.agg(F.sum("entry").alias("entries"), F.sum("pair").alias("pairs")).groupBy("src_path").agg(
        F.sum("entries").alias("n_entries"),
        F.sum("pairs").alias("n_block_pairs"),
        F.sum(F.when(F.col("pairs") > 0, F.col("entries"))).alias("n_matched"),
    )
    whole = segments.raw_pairs_from_parts(chunks).groupBy("src_path").agg(F.count(F.lit(1)).alias("n_whole_pairs"))
    texts = chunks.select("src_path").distinct()
    out = texts.join(counts, "src_path", "left").join(whole, "src_path", "left")
    return out.select(
        "src_path",
        _zero(F.col("n_entries")).alias("n_entries"),
        _zero(F.col("n_block_pairs")).alias("n_block_pairs"),
        _zero(F.col("n_whole_pairs")).alias("n_whole_pairs"),
        _zero(F.col("n_matched")).alias("n_matched"),
        (_zero(F.col("n_entries")) - _zero(F.col("n_matched"))).alias("lost"),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def prefix_volume_frequency(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Per prefix: occurrences, volumes holding it and their share of all volumes."""
    by_vol = volume_prefix_counts(spark, root, stem, by_volume=True)
    per = by_vol.groupBy("prefix").agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("n_volumes"))
    n_vols = volumes.current_deliveries(*_vl(spark, root)).agg(F.count(F.lit(1)).alias("v"))
    return with_total(per, n_vols, "v").select("prefix", "n", "n_volumes", (F.col("n_volumes") / F.col("v")).alias("share"))


def top_prefixes(spark: SparkSession, root: str, stem: str = ".", k: int = 20) -> DataFrame:
    """The ``k`` most frequent prefixes over the volumes, ranked; ties by prefix bytes."""
    counts = volume_prefix_counts(spark, root, stem)
    top = counts.orderBy(F.col("n").desc(), F.col("prefix").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("prefix").asc()))
    return top.select(rank.cast("long").alias("rank"), "prefix", F.col("n").cast("long"))


def prefix_first_seen(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Per prefix: when and where it first landed, and how many landed rows give it."""
    vl = read_table(spark, root, "volume_lines").where(F.col("line").isNotNull())
    per_row = vl.select(
        "loaded_at", "src_path", "line_no",
        F.explode(F.array_distinct(prefixes.prefixes_of(F.col("line"), stem))).alias("prefix"),
    )
    g = per_row.groupBy("prefix").agg(
        F.min(F.struct("loaded_at", "src_path", "line_no")).alias("f"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.select(
        "prefix",
        F.col("f.loaded_at").alias("first_loaded_at"),
        F.col("f.src_path").alias("first_src_path"),
        F.col("f.line_no").alias("first_line_no"),
        F.col("n_rows").cast("long"),
    )


def daily_prefix_counts(spark: SparkSession, root: str, stem: str = ".") -> DataFrame:
    """Per UTC day of landing and prefix: occurrences in that day's distinct landed rows."""
    vl = read_table(spark, root, "volume_lines").where(F.col("line").isNotNull())
    rows = vl.dropDuplicates(["delivery_id", "line_no"])
    occ = rows.select(utc_day(F.col("loaded_at")).alias("day"), F.explode(prefixes.prefixes_of(F.col("line"), stem)).alias("prefix"))
    return occ.groupBy("day", "prefix").agg(F.count(F.lit(1)).alias("n"))


def volume_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean line table and the quarantine below ``out_dir``; return the clean table as written.

    Each table is written whole by one job commit and a rerun overwrites it
    with identical content, so a stop part way and a rerun give the same
    tables, with no row twice and none lost.
    """
    out_dir = out_dir or fresh_dir(spark, "volume_ingest")
    clean, quarantine = ingest_split(spark, root)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def ingest_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean landed lines and the quarantined rows.

    Returns (clean, quarantine).  clean: one row per (delivery_id, line_no) of
    the good rows, values byte for byte.  quarantine: the bad rows with a
    reason, ``null_line`` or ``unknown_delivery``.
    """
    vl, dl = _vl(spark, root)
    known = dl.select("delivery_id", F.lit(True).alias("known"))
    tagged = vl.join(known, "delivery_id", "left").withColumn(
        "reason",
        F.when(F.col("known").isNull(), "unknown_delivery").when(F.col("line").isNull(), "null_line"),
    )
    clean = tagged.where(F.col("reason").isNull()).dropDuplicates(["delivery_id", "line_no"]).select(
        "delivery_id", "src_path", "line_no", "line", "loaded_at"
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "delivery_id", "src_path", "line_no", "line", "loaded_at", "reason"
    )
    return clean, quarantine



# Reference SQL (DuckDB dialect) for the jobs above.

EDITIONS_CTES = r""",
eds AS (SELECT src_path, delivery_id, coalesce(nullif(lower(trim(edition)), ''), 'unknown') AS edition,
               lower(trim(lang)) AS lang FROM current_delivery)"""

DELIVERY_ENTRIES_CTES = r"""
dlines AS (
  SELECT delivery_id, line_no, first(line) AS line, first(src_path) AS src_path
  FROM volume_lines GROUP BY delivery_id, line_no),
dpieces AS (
  SELECT delivery_id, src_path, line_no, replace(replace(
      CASE WHEN line_no = min(line_no) OVER (PARTITION BY delivery_id) AND starts_with(coalesce(line, ''), chr(65279))
           THEN substr(coalesce(line, ''), 2) ELSE coalesce(line, '') END || chr(10),
      chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS piece
  FROM dlines),
dtext AS (SELECT delivery_id, any_value(src_path) AS src_path, string_agg(piece, '' ORDER BY line_no) AS text
          FROM dpieces GROUP BY delivery_id),
druns AS (
  SELECT delivery_id, i, run, regexp_full_match(run, '[A-Z]{2,20}') AS is_head
  FROM (SELECT delivery_id, unnest(r) AS run, generate_subscripts(r, 1) AS i
        FROM (SELECT delivery_id, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+') AS r FROM dtext))),
dheads AS (
  SELECT delivery_id, run AS headword, row_number() OVER (PARTITION BY delivery_id ORDER BY i) AS entry_no
  FROM druns WHERE is_head)"""

VOLUME_SUMMARY_SQL = "WITH " + ENTRIES_CTES + EDITIONS_CTES + r""",
fm AS (
  SELECT src_path, trim(coalesce(string_agg(run, '' ORDER BY i), ''),
                        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS front_matter
  FROM numbered WHERE entry_no < 0 GROUP BY src_path),
ent AS (SELECT src_path, count(*) AS n_entries, count(DISTINCT headword) AS n_headwords FROM entries GROUP BY src_path)
SELECT v.src_path, d.edition, d.lang, d.delivery_id,
       CAST(length(v.text) - length(replace(v.text, chr(10), '')) AS BIGINT) AS n_lines,
       CAST(coalesce(e.n_entries, 0) AS BIGINT) AS n_entries, CAST(coalesce(e.n_headwords, 0) AS BIGINT) AS n_headwords,
       coalesce(f.front_matter, '') AS front_matter
FROM volume_text v JOIN eds d USING (src_path) LEFT JOIN ent e USING (src_path) LEFT JOIN fm f USING (src_path)"""

EDITION_COVERAGE_SQL = "WITH " + ENTRIES_CTES + EDITIONS_CTES + r"""
SELECT d.edition, CAST(count(DISTINCT d.src_path) AS BIGINT) AS n_volumes, CAST(count(e.entry_no) AS BIGINT) AS n_entries,
       CAST(count(DISTINCT e.headword) AS BIGINT) AS n_headwords
FROM eds d LEFT JOIN entries e USING (src_path) GROUP BY d.edition"""

EDITION_HEADWORD_DIFF_SQL = "WITH " + ENTRIES_CTES + EDITIONS_CTES + r""",
ee AS (SELECT e.headword, d.edition FROM entries e JOIN eds d USING (src_path))
SELECT headword, CAST(count(*) AS BIGINT) AS n_entries_a FROM ee
WHERE edition = 'revised' AND headword NOT IN (SELECT headword FROM ee WHERE edition = 'first')
GROUP BY headword"""

ENTRIES_PER_DELIVERY_SQL = "WITH " + CURRENT_LINES_CTES + "," + DELIVERY_ENTRIES_CTES + r"""
SELECT t.delivery_id, t.src_path, CAST(length(t.text) - length(replace(t.text, chr(10), '')) AS BIGINT) AS n_lines,
       CAST((SELECT count(*) FROM dheads h WHERE h.delivery_id = t.delivery_id) AS BIGINT) AS n_entries,
       CAST((SELECT count(DISTINCT headword) FROM dheads h WHERE h.delivery_id = t.delivery_id) AS BIGINT) AS n_headwords,
       t.delivery_id IN (SELECT delivery_id FROM current_delivery) AS is_current
FROM dtext t"""

REDELIVERY_LEXICON_DIFF_SQL = "WITH " + DELIVERY_ENTRIES_CTES + r""",
seq AS (
  SELECT d.src_path, d.delivery_id,
         lag(d.delivery_id) OVER (PARTITION BY d.src_path ORDER BY d.loaded_at, d.delivery_id) AS previous_id
  FROM deliveries d WHERE d.delivery_id IN (SELECT delivery_id FROM volume_lines)),
hw AS (SELECT DISTINCT delivery_id, headword FROM dheads)
SELECT s.src_path, s.delivery_id, s.previous_id, a.headword, 'added' AS change
FROM seq s JOIN hw a ON a.delivery_id = s.delivery_id
WHERE s.previous_id IS NOT NULL AND (s.previous_id, a.headword) NOT IN (SELECT (delivery_id, headword) FROM hw)
UNION ALL
SELECT s.src_path, s.delivery_id, s.previous_id, b.headword, 'removed' AS change
FROM seq s JOIN hw b ON b.delivery_id = s.previous_id
WHERE s.previous_id IS NOT NULL AND (s.delivery_id, b.headword) NOT IN (SELECT (delivery_id, headword) FROM hw)"""

DELIVERY_COMPLETENESS_CHECK_SQL = r"""
WITH per AS (
  SELECT v.delivery_id, count(DISTINCT v.line_no) AS received, max(v.line_no) AS max_line_no, count(*) AS n_rows,
         count(*) FILTER (WHERE epoch_us(v.loaded_at) - epoch_us(d.loaded_at) > 86400000000) AS late
  FROM volume_lines v JOIN deliveries d USING (delivery_id) GROUP BY v.delivery_id)
SELECT d.delivery_id, d.src_path, CAST(coalesce(p.received, 0) AS BIGINT) AS received, p.max_line_no,
       CAST(CASE WHEN coalesce(p.received, 0) = 0 THEN 0 ELSE p.max_line_no + 1 - p.received END AS BIGINT) AS missing,
       CAST(coalesce(p.n_rows, 0) - coalesce(p.received, 0) AS BIGINT) AS repeated,
       CAST(coalesce(p.late, 0) AS BIGINT) AS late, d.declared_lines,
       CASE WHEN coalesce(p.received, 0) = 0 THEN 'empty'
            WHEN p.max_line_no + 1 - p.received > 0 THEN 'gap'
            WHEN d.declared_lines IS NULL THEN 'undeclared'
            WHEN d.declared_lines <> p.received THEN 'mismatch'
            ELSE 'complete' END AS status
FROM deliveries d LEFT JOIN per p USING (delivery_id)"""

ENCODING_AUDIT_SQL = r"""
WITH rows AS (
  SELECT delivery_id, line_no, first(line) AS line, first(src_path) AS src_path FROM volume_lines GROUP BY delivery_id, line_no)
SELECT r.delivery_id, any_value(r.src_path) AS src_path, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE r.line IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE suffix(r.line, chr(13))) AS BIGINT) AS n_trailing_cr,
       CAST(count(*) FILTER (WHERE contains(substr(r.line, 1, length(r.line) - 1), chr(13))) AS BIGINT) AS n_inner_cr,
       CAST(count(*) FILTER (WHERE contains(r.line, chr(65279))) AS BIGINT) AS n_bom,
       CAST(count(*) FILTER (WHERE contains(r.line, chr(65533))) AS BIGINT) AS n_replacement,
       CAST(count(*) FILTER (WHERE contains(r.line, chr(11)) OR contains(r.line, chr(12))) AS BIGINT) AS n_control,
       CAST(count(*) FILTER (WHERE contains(r.line, chr(160))) AS BIGINT) AS n_nbsp,
       CAST(count(*) FILTER (WHERE regexp_matches(r.line, '[^\x00-\x7F]')) AS BIGINT) AS n_non_ascii,
       CAST(coalesce(max(length(r.line)), 0) AS BIGINT) AS max_line_chars,
       any_value(d.line_ending) AS declared_ending
FROM rows r LEFT JOIN deliveries d USING (delivery_id) GROUP BY r.delivery_id"""

LONG_LINE_REPORT_SQL = "WITH " + VOLUME_TEXT_CTES + r"""
SELECT src_path, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE strlen(line) > 4096) AS BIGINT) AS n_over,
       CAST(max(strlen(line)) AS BIGINT) AS max_line_bytes,
       CAST(arg_min(line_no, (-strlen(line), line_no)) AS BIGINT) AS longest_line_no
FROM volume_line_rows GROUP BY src_path"""

LINE_LENGTH_HISTOGRAM_SQL = "WITH " + VOLUME_TEXT_CTES + r""",
b AS (SELECT strlen(line) AS n, CASE WHEN strlen(line) = 0 THEN 0
             ELSE CAST(1 AS BIGINT) << (length(bin(strlen(line))) - 1) END AS lo FROM volume_line_rows)
SELECT CAST(lo AS BIGINT) AS bucket_lo, CAST(CASE WHEN lo = 0 THEN 0 ELSE 2 * lo - 1 END AS BIGINT) AS bucket_hi,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(n) AS BIGINT) AS bytes
FROM b GROUP BY lo"""

HEADWORD_INITIAL_INDEX_SQL = "WITH " + ENTRIES_CTES + r"""
SELECT substr(headword, 1, 1) AS initial, CAST(count(DISTINCT headword) AS BIGINT) AS n_headwords,
       CAST(count(*) AS BIGINT) AS n_entries, CAST(count(DISTINCT src_path) AS BIGINT) AS n_volumes
FROM entries GROUP BY 1"""

HEADWORD_ENTRY_COUNTS_SQL = "WITH " + ENTRIES_CTES + r"""
SELECT headword, CAST(count(*) AS BIGINT) AS n_entries, CAST(count(DISTINCT src_path) AS BIGINT) AS n_volumes,
       CAST(count(*) FILTER (WHERE definition = '') AS BIGINT) AS n_empty,
       CAST(sum(length(definition)) AS BIGINT) AS def_chars, CAST(max(length(definition)) AS BIGINT) AS max_def_chars
FROM entries GROUP BY headword"""

HOMOGRAPH_HEADWORDS_SQL = "WITH " + ENTRIES_CTES + r"""
SELECT src_path, headword, CAST(count(*) AS BIGINT) AS n_entries, min(entry_no) AS first_entry_no,
       max(entry_no) AS last_entry_no
FROM entries GROUP BY src_path, headword HAVING count(*) >= 2"""

DUPLICATE_DEFINITIONS_SQL = "WITH " + ENTRIES_CTES + r"""
SELECT definition, CAST(count(*) AS BIGINT) AS n_entries, CAST(count(DISTINCT headword) AS BIGINT) AS n_headwords,
       CAST(count(DISTINCT src_path) AS BIGINT) AS n_volumes
FROM entries WHERE definition <> '' GROUP BY definition HAVING count(*) >= 2"""

TEXT_FILE_DUPLICATES_SQL = r"""
SELECT min(file_id) AS keep_id, list(file_id ORDER BY file_id) AS file_ids, CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(DISTINCT src_path) AS BIGINT) AS n_paths, CAST(any_value(length(body)) AS BIGINT) AS body_chars
FROM text_files WHERE body IS NOT NULL GROUP BY body HAVING count(*) >= 2"""

HEADING_REJECTS_SQL = "WITH " + VOLUME_TEXT_CTES + r""",
w AS (SELECT src_path, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS token FROM volume_text),
c AS (SELECT * FROM w WHERE regexp_matches(token, '[A-Z]') AND NOT regexp_matches(token, '\p{Ll}')
      AND NOT regexp_full_match(token, '[A-Z]{2,20}'))
SELECT token,
       CASE WHEN regexp_full_match(token, '[A-Z]{21,}') THEN 'too_long'
            WHEN length(regexp_replace(token, '[^A-Z]', '', 'g')) = 1
                 AND NOT regexp_matches(regexp_replace(token, '[A-Z]', '', 'g'), '\p{L}') THEN 'single'
            WHEN regexp_matches(regexp_replace(token, '[A-Z]', '', 'g'), '\p{L}') THEN 'non_ascii'
            ELSE 'punctuation' END AS reason,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT src_path) AS BIGINT) AS n_volumes
FROM c GROUP BY token"""

PREFIX_VOLUME_FREQUENCY_SQL = "WITH " + VOLUME_PREFIXES_CTES + r"""
SELECT prefix, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT src_path) AS BIGINT) AS n_volumes,
       count(DISTINCT src_path) / (SELECT count(*) FROM volume_text) AS share
FROM volume_prefixes GROUP BY prefix"""

TOP_PREFIXES_SQL = "WITH " + VOLUME_PREFIXES_CTES + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, prefix) AS BIGINT) AS rank, prefix, n
FROM (SELECT prefix, CAST(count(*) AS BIGINT) AS n FROM volume_prefixes GROUP BY prefix)
ORDER BY n DESC, prefix LIMIT 20"""

PREFIX_FIRST_SEEN_SQL = r"""
WITH p AS (
  SELECT DISTINCT rid, loaded_at, src_path, line_no, substr(token, 1, instr(token, '.') - 1) AS prefix
  FROM (SELECT row_number() OVER () AS rid, loaded_at, src_path, line_no,
               unnest(regexp_extract_all(line, '""" + TOKEN_RE2 + r"""')) AS token
        FROM volume_lines WHERE line IS NOT NULL)
  WHERE instr(token, '.') > 1)
SELECT prefix, min(loaded_at) AS first_loaded_at, arg_min(src_path, (loaded_at, src_path, line_no)) AS first_src_path,
       arg_min(line_no, (loaded_at, src_path, line_no)) AS first_line_no, CAST(count(*) AS BIGINT) AS n_rows
FROM p GROUP BY prefix"""

DAILY_PREFIX_COUNTS_SQL = r"""
WITH rows AS (
  SELECT delivery_id, line_no, first(line) AS line, first(loaded_at) AS loaded_at
  FROM volume_lines WHERE line IS NOT NULL GROUP BY delivery_id, line_no)
SELECT DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS day,
       substr(token, 1, instr(token, '.') - 1) AS prefix, CAST(count(*) AS BIGINT) AS n
FROM (SELECT loaded_at, unnest(regexp_extract_all(line, '""" + TOKEN_RE2 + r"""')) AS token FROM rows)
WHERE instr(token, '.') > 1 GROUP BY 1, 2"""

VOLUME_INGEST_SQL = r"""
SELECT delivery_id, first(src_path) AS src_path, line_no, first(line) AS line, first(loaded_at) AS loaded_at
FROM volume_lines WHERE line IS NOT NULL AND delivery_id IN (SELECT delivery_id FROM deliveries)
GROUP BY delivery_id, line_no"""
