"""From entries and a keyword list to tags, marker lists and the headword lexicon.

``items`` is a keyword list as (ord, keyword) pairs (see ``keywords.load_keywords``).
A definition *contains* a keyword when the keyword occurs in it as a literal,
case-sensitive substring, so ``adv.`` also contains ``v.``.

The operators take ``found``: one row per entry with src_path, entry_no,
headword and ``found``, the list items that its definition contains, in list
order.  ``line_keywords`` makes it from the lines of texts, ``entry_keywords``
from whole entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_headword, strip_leading_bom
from ..session import saved_table
from .keywords import heading_or_keyword_pattern, keyword_index, matched_keywords
from .volumes import CHUNK_LINES, chunk_of, delivery_stats, landed_rows_of

ENTRY_KEYS = ["src_path", "entry_no"]
# Entries per partial string when markers of one headword are concatenated.
MARKER_RUN = 4096


def entry_keywords(entries: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """``found`` for entries with a definition column."""
    return entries.select(*ENTRY_KEYS, "headword", matched_keywords(F.col("definition"), items).alias("found"))


def line_keywords(rows: DataFrame, items: list[tuple[int, str]], chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``found`` for the entries of texts given as lines: src_path, line_no, line, is_first, in any order and with copies.

    Neither a headword nor a keyword crosses a line.  So each line is reduced to
    its headwords and the keywords found in its words before anything is
    shuffled, and no text is.  Entries are numbered from the headwords: exactly
    within a chunk of lines, and between chunks by their totals.
    """
    text = F.when(F.col("is_first"), strip_leading_bom(F.col("line"))).otherwise(F.col("line"))
    found_words = F.regexp_extract_all(text, F.lit(heading_or_keyword_pattern(items)), 0)
    words = saved_table(rows.select("src_path", "line_no", F.posexplode(found_words).alias("at", "word")), "marked-words")
    is_head = is_headword(F.col("word"))
    # Saved, so that the planner knows its size and sends it to the lines where it is small.
    index = saved_table(keyword_index(words.where(~is_head), items), "keyword-index")
    marked = words.withColumn("headword", F.when(is_head, F.col("word"))).join(index, "word", "left")
    told = marked.select("src_path", chunk_of(F.col("line_no"), chunk_lines).alias("chunk"), "line_no", "at", "headword", F.when(F.col("headword").isNull(), F.col("found")).alias("found"))
    told = told.where(F.col("headword").isNotNull() | F.col("found").isNotNull()).repartition("src_path", "chunk").distinct()

    so_far = Window.partitionBy("src_path", "chunk").orderBy("line_no", "at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = told.withColumn("nth", F.count("headword").over(so_far))
    every = F.array_distinct(F.flatten(F.collect_set("found")))
    in_chunk = numbered.groupBy("src_path", "chunk", "nth").agg(F.max("headword").alias("headword"), every.alias("found"))
    earlier = Window.partitionBy("src_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = told.groupBy("src_path", "chunk").agg(F.count("headword").alias("n"))
    bases = totals.select("src_path", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    entries = in_chunk.join(bases, ["src_path", "chunk"]).withColumn("entry_no", F.col("base") + F.col("nth") - 1).where(F.col("entry_no") >= 0)
    # Only an entry that runs over the edge of a chunk has more than one row here.
    return entries.groupBy(*ENTRY_KEYS).agg(F.max("headword").alias("headword"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))


def entry_markers(found: DataFrame) -> DataFrame:
    """One row per entry: src_path, entry_no, headword, markers (in list order), n_markers."""
    return found.select(*ENTRY_KEYS, "headword", F.col("found.keyword").alias("markers"), F.size("found").cast("long").alias("n_markers"))


def tag_keywords(found: DataFrame) -> DataFrame:
    """One row per entry and list item its definition contains: src_path, entry_no, headword, ord, keyword."""
    return found.select(*ENTRY_KEYS, "headword", F.explode("found").alias("m")).select(*ENTRY_KEYS, "headword", "m.ord", "m.keyword")


def untagged_entries(entries: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Entries whose definition contains no keyword of the list."""
    return entries.where(F.size(matched_keywords(F.col("definition"), items)) == 0).select(
        *ENTRY_KEYS, "headword", "definition"
    )


def lexicon_pairs(found: DataFrame) -> DataFrame:
    """Distinct (headword, keyword) such that some definition of the headword contains the keyword."""
    return tag_keywords(found).select("headword", "keyword").distinct()


def lexicon_support(found: DataFrame) -> DataFrame:
    """Per (headword, keyword): n_volumes, the distinct volumes whose entries support the pair."""
    t = tag_keywords(found).select("headword", "keyword", "src_path").distinct()
    return t.groupBy("headword", "keyword").agg(F.count(F.lit(1)).alias("n_volumes"))


def marker_sets(found: DataFrame) -> DataFrame:
    """Per headword with a match: keywords (distinct, by first place in the list), n_keywords."""
    first = tag_keywords(found).groupBy("headword", "keyword").agg(F.min("ord").alias("ord"))
    grouped = first.groupBy("headword").agg(F.array_sort(F.collect_list(F.struct("ord", "keyword"))).alias("k"))
    return grouped.select(
        "headword",
        F.transform("k", lambda x: x["keyword"]).alias("keywords"),
        F.size("k").cast("long").alias("n_keywords"),
    )


def headword_markers(found: DataFrame) -> DataFrame:
    """Per distinct headword: markers, every match of every definition concatenated.

    Entries are walked by src_path bytes then position, and within an entry
    the list in its order, with no separator; no match gives ''.  Matches are
    first joined per run of ``MARKER_RUN`` entries of a volume, so a headword
    defined very often reaches its final group as a few partial strings.
    """
    em = entry_markers(found).select(
        "headword",
        "src_path",
        "entry_no",
        F.array_join("markers", "").alias("m"),
    )
    runs = em.groupBy("headword", "src_path", F.floor(F.col("entry_no") / MARKER_RUN).alias("run")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("entry_no", "m"))), lambda x: x["m"]), ""
        ).alias("m")
    )
    out = runs.groupBy("headword").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("src_path", "run", "m"))), lambda x: x["m"]), ""
        ).alias("markers")
    )
    return out


def lexicon_history(volume_lines: DataFrame, deliveries: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """When each pair of the lexicon held: headword, keyword, valid_from, valid_to (null if it still does).

    A delivery counts from its registration until the next one of its file is
    registered.  Periods in which any volume supports a pair are joined where
    they overlap or touch.
    """
    landed = deliveries.select("delivery_id", "src_path", "loaded_at").join(delivery_stats(volume_lines), "delivery_id")
    following = Window.partitionBy("src_path").orderBy("loaded_at", "delivery_id")
    periods = landed.select("delivery_id", "first_line_no", F.col("loaded_at").alias("start"), F.lead("loaded_at").over(following).alias("stop"))
    # Of deliveries registered at one moment only the last ever counts.
    periods = saved_table(periods.where(F.col("stop").isNull() | (F.col("stop") > F.col("start"))), "delivery-periods")
    # Each delivery is a text of its own here, named by its id.
    texts = periods.select("delivery_id", "first_line_no", F.col("delivery_id").cast("string").alias("src_path"))
    found = tag_keywords(line_keywords(landed_rows_of(volume_lines, texts), items)).select(F.col("src_path").cast("long").alias("delivery_id"), "headword", "keyword").distinct()
    held = found.join(periods, "delivery_id").groupBy("headword", "keyword", "start").agg(F.max(F.struct(F.col("stop").isNull().alias("open"), "stop")).alias("until"))

    earlier = Window.partitionBy("headword", "keyword").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("headword", "keyword").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    before = held.withColumn("before", F.max("until").over(earlier))
    begins = F.col("before").isNull() | (~F.col("before.open") & (F.col("before.stop") < F.col("start")))
    numbered = before.withColumn("period", F.sum(begins.cast("long")).over(so_far))
    joined = numbered.groupBy("headword", "keyword", "period").agg(F.min("start").alias("valid_from"), F.max("until").alias("until"))
    return joined.select("headword", "keyword", "valid_from", F.col("until.stop").alias("valid_to"))
