"""Long keyword lists, byte-exact records, chains of references, and deliveries that land after a finished run."""

import os

from pyspark.sql import functions as F

from lexiforge.operators import lexicon
from lexiforge.operators.keywords import load_keywords
from lexiforge.plans import jobs, volumes
from lexiforge.streaming import jobs as streams


def test_a_list_of_20000_keywords_is_matched(spark):
    # Invented keywords.
    body = "\n".join(f"k{i}." for i in range(20_000))
    files = spark.createDataFrame([(1, "long", body)], "list_id long, name string, body string")
    entries = spark.createDataFrame([("a", 0, "WORD", "see k7. and k19999. here")], "src_path string, entry_no long, headword string, definition string")
    found = lexicon.tag_keywords(lexicon.entry_keywords(entries, load_keywords(files, 1))).collect()
    assert [(r.ord, r.keyword) for r in found] == [(7, "k7."), (19999, "k19999.")]


def test_an_empty_list_matches_nothing(spark):
    entries = spark.createDataFrame([("a", 0, "WORD", "text")], "src_path string, entry_no long, headword string, definition string")
    assert lexicon.tag_keywords(lexicon.entry_keywords(entries, [])).count() == 0


def test_records_keep_a_leading_byte_order_mark(spark, tmp_path):
    body = "x ﻿﻿ab.c"
    spark.createDataFrame([(1, "p", body, None)], "file_id long, src_path string, body string, fetched_at timestamp").write.parquet(str(tmp_path / "text_files.parquet"))
    got = jobs.write_pairs_text(spark, str(tmp_path)).collect()
    assert [r.record for r in got] == ["﻿﻿ab\t1"]


def test_a_headword_ends_where_its_token_ends(spark):
    rows = spark.createDataFrame([("WORD",), ("WORD ",), ("WORD\u0085",)], "token string")
    from lexiforge.functions.text import HEADWORD_TOKEN_PATTERN

    assert [r.token for r in rows.where(F.col("token").rlike(HEADWORD_TOKEN_PATTERN)).collect()] == ["WORD"]


def test_deliveries_and_rows_that_land_later_are_applied(spark, root, tmp_path):
    lines, part, out = spark.read.parquet(f"{root}/volume_lines.parquet"), str(tmp_path / "tables"), str(tmp_path / "out")
    spark.read.parquet(f"{root}/deliveries.parquet").write.parquet(os.path.join(part, "deliveries.parquet"))
    landed = os.path.join(part, "volume_lines.parquet")
    early = (F.col("delivery_id") % 3 != 0) & (F.col("line_no") % 5 != 0)
    lines.where(early).write.parquet(landed)
    streams.current_volume_merge(spark, part, out_dir=out)
    lines.where(~early).write.mode("append").parquet(landed)
    resumed, fresh = streams.current_volume_merge(spark, part, out_dir=out), streams.current_volume_merge(spark, root)
    assert resumed.count() == fresh.count()
    assert resumed.exceptAll(fresh).isEmpty()
    assert streams.current_volume_merge(spark, part, out_dir=out).count() == fresh.count()


def test_the_completeness_report_is_written(spark, root):
    assert volumes.delivery_completeness_check(spark, root).inputFiles()
