"""Cutting dictionary text into entries.

Documented segmentation (``entries_from_parts``): a headword is a maximal run
of 2 to 20 capitals A-Z bounded by heading whitespace (space, TAB, LF, VT, FF,
CR) or the text edge; its entry is the text up to the next headword, trimmed
of heading whitespace.  Text before the first headword is front matter.

The text arrives in *parts* (chunks or blocks of lines) that each end in LF.
Entries are cut inside each part.  Only the text before a part's first headword
is moved: it goes to the part where its entry began (``with_tails``).  So no
whole volume is ever held in one row, and the entries are the same whatever the
size of the parts.

Raw segmentation (``segment_raw``) reproduces the original mapper on one
record: cut at the start and end of every heading (one whitespace character,
2 to 20 capitals, one whitespace character), keep the non-empty pieces and pair
them by position.  ``segment_raw_volumes`` gives the same pairs for volumes cut
in chunks of lines, and never holds a whole volume in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import count_char, headwords, split_at_headwords, trim_heading_whitespace
from ..session import saved_table
from .volumes import CHUNK_LINES, ordered_concat, volume_chunks

_WS = r"[ \t\n\x0B\f\r]"
# Zero-width cut points before and after every heading.  Looking back for two capitals first spares
# nearly every place in a text the search for headings of all lengths.
RAW_CUT_PATTERN = rf"(?={_WS}[A-Z]{{2,20}}{_WS})|(?<=[A-Z]{{2}}{_WS})(?<={_WS}[A-Z]{{2,20}}{_WS})"
# A first piece that is a heading with any number of capitals starts the pairing.
RAW_OPENING_PATTERN = rf"\A{_WS}[A-Z]+{_WS}\z"
# A heading has at most 22 characters.
RAW_CONTEXT = 22


def with_tails(cut: DataFrame) -> DataFrame:
    """Adds ``starts_before`` and ``tail`` to texts that are cut in parts, so that nothing ends at the edge of a part.

    ``cut`` has src_path, chunk (the part's place in its text), n_starts (how
    many entries begin in the part) and lead (its text before the first of
    them).  It is read several times, so it should be a saved table.
    ``starts_before`` counts the entries that begin in earlier parts.  ``tail``
    is the text that continues the last entry begun in this part: the leads of
    the parts up to and including the next in which one begins, or null.  The
    running totals hold numbers only, not text.
    """
    keys = ["src_path", "chunk"]
    earlier = Window.partitionBy("src_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    marks = cut.select(*keys, "n_starts").select(
        *keys,
        F.coalesce(F.sum("n_starts").over(earlier), F.lit(0)).alias("starts_before"),
        F.last(F.when(F.col("n_starts") > 0, F.col("chunk")), ignorenulls=True).over(earlier).alias("owner"),
    )
    leads = cut.select(*keys, "lead").where(F.col("lead") != "").join(marks.where(F.col("owner").isNotNull()), keys)
    tails = leads.groupBy("src_path", F.col("owner").alias("part_of")).agg(ordered_concat(F.col("chunk"), F.col("lead")).alias("tail"))
    return cut.join(marks.drop("owner"), keys).join(tails.withColumnRenamed("part_of", "chunk"), keys, "left")


def cut_parts(parts: DataFrame) -> DataFrame:
    """Texts given in parts (src_path, chunk, part), cut at the headwords inside each part; a saved table.

    Columns: src_path, chunk, n_lines (LFs), n_starts, lead, and headword and
    definition, arrays with one element for each entry that begins in the part.
    """
    texts = split_at_headwords(F.col("part"))
    cut = parts.select("src_path", "chunk", count_char(F.col("part"), "\n").alias("n_lines"), headwords(F.col("part")).alias("headword"), texts.alias("texts"))
    cut = cut.select(
        "src_path",
        "chunk",
        "n_lines",
        F.size("headword").cast("long").alias("n_starts"),
        F.element_at("texts", 1).alias("lead"),
        "headword",
        F.slice("texts", F.lit(2), F.size("headword")).alias("definition"),
    )
    return saved_table(cut, "cut-parts")


def entries_from_cut(cut: DataFrame) -> DataFrame:
    """Entries of the texts that ``cut_parts`` has cut: src_path, entry_no, headword, definition."""
    whole = with_tails(cut)
    rows = whole.select("src_path", "starts_before", "n_starts", "tail", F.posexplode(F.arrays_zip("headword", "definition")).alias("i", "e"))
    tail = F.when(F.col("i") == F.col("n_starts") - 1, F.coalesce("tail", F.lit(""))).otherwise("")
    return rows.select(
        "src_path",
        (F.col("starts_before") + F.col("i")).alias("entry_no"),
        "e.headword",
        trim_heading_whitespace(F.concat("e.definition", tail)).alias("definition"),
    )


def front_matter(cut: DataFrame) -> DataFrame:
    """Per text of ``cut_parts``, the trimmed text before its first headword (the whole text if it has none)."""
    first = cut.where("n_starts > 0").groupBy("src_path").agg(F.min("chunk").alias("first"))
    leads = cut.select("src_path", "chunk", "lead").join(first, "src_path", "left").where(F.col("first").isNull() | (F.col("chunk") <= F.col("first")))
    text = leads.groupBy("src_path").agg(ordered_concat(F.col("chunk"), F.col("lead")).alias("t"))
    return text.select("src_path", trim_heading_whitespace(F.col("t")).alias("front_matter"))


def entry_counts(cut: DataFrame) -> DataFrame:
    """Per text of ``cut_parts``: src_path, n_lines, n_entries, n_headwords (distinct)."""
    sizes = cut.groupBy("src_path").agg(F.sum("n_lines").alias("n_lines"))
    entries = entries_from_cut(cut).groupBy("src_path", "headword").agg(F.count(F.lit(1)).alias("n"))
    counts = entries.groupBy("src_path").agg(F.sum("n").alias("n_entries"), F.count(F.lit(1)).alias("n_headwords"))
    return sizes.join(counts, "src_path", "left").select(
        "src_path", "n_lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_entries", "n_headwords")]
    )


def entries_from_parts(parts: DataFrame) -> DataFrame:
    """Entries of texts given in parts (src_path, chunk, part): src_path, entry_no, headword, definition."""
    return entries_from_cut(cut_parts(parts))


def segment_entries(volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Entries of every current volume text: src_path, entry_no, headword, definition."""
    return entries_from_parts(volume_chunks(volume_lines, deliveries, chunk_lines))


def segment_text(df: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Entries of texts held whole in one column, cut in place: keys, entry_no, headword, definition."""
    cut = df.select(*keys, headwords(F.col(text)).alias("headword"), split_at_headwords(F.col(text)).alias("parts"))
    # The first part is the front matter.
    both = cut.select(*keys, "headword", F.slice("parts", F.lit(2), F.size("headword")).alias("definition"))
    rows = both.select(*keys, F.posexplode(F.arrays_zip("headword", "definition")).alias("entry_no", "e"))
    return rows.select(
        *keys, F.col("entry_no").cast("long").alias("entry_no"), "e.headword", trim_heading_whitespace(F.col("e.definition")).alias("definition")
    )


def segment_blocks(blocks: DataFrame) -> DataFrame:
    """Entries of volumes delivered as line blocks (src_path, block_no, text).

    Block edges are no boundary: an entry that runs across blocks comes out
    whole, and the result equals ``segment_entries`` for every block size.
    """
    return entries_from_parts(blocks.select("src_path", F.col("block_no").alias("chunk"), F.col("text").alias("part")))


# A sense begins a line with ``Defn:`` or with a number and a full stop that end a word.
SENSE_PATTERN = r"(?:\A|(?<=\n))[ \t\x0B\f]*+(?:Defn:|([0-9]++)\.(?![^ \t\n\x0B\f]))"


def sense_texts(definition: Column) -> Column:
    """The trimmed texts of a definition's senses, in order."""
    parts = F.transform(F.split(definition, SENSE_PATTERN, -1), trim_heading_whitespace)
    return F.slice(parts, F.lit(2), F.size(parts))


def entry_senses(entries: DataFrame) -> DataFrame:
    """One row per sense: the columns of ``entries`` but definition, and sense_no, label, form, sense.

    ``form`` is the text before the first sense; ``label`` is the number as
    printed, null for ``Defn:``.  Entries without a sense give no row.
    """
    kept = [c for c in entries.columns if c != "definition"]
    cut = entries.select(
        *kept,
        trim_heading_whitespace(F.element_at(F.split("definition", SENSE_PATTERN, 2), 1)).alias("form"),
        sense_texts(F.col("definition")).alias("sense"),
        F.regexp_extract_all("definition", F.lit(SENSE_PATTERN), 1).alias("label"),
    )
    rows = cut.select(*kept, "form", F.posexplode(F.arrays_zip("label", "sense")).alias("sense_no", "s"))
    return rows.select(
        *kept, F.col("sense_no").cast("long").alias("sense_no"), F.nullif("s.label", F.lit("")).alias("label"), "form", "s.sense"
    )


def raw_pieces(text: Column) -> Column:
    """Non-empty pieces of a record cut at the start and end of every heading."""
    return F.filter(F.split(text, RAW_CUT_PATTERN, -1), lambda p: p != "")


def segment_raw(records: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Raw (key, value) pairs of each record exactly as the original mapper cuts them.

    Output: keys, pair_no, raw_key, raw_value.  Keys keep their whitespace.
    """
    cut = records.select(*keys, raw_pieces(F.col(text)).alias("p"))
    start = F.when(F.get("p", F.lit(0)).rlike(RAW_OPENING_PATTERN), 0).otherwise(1)
    aligned = cut.select(*keys, "p", start.alias("start"))
    # The pairs themselves are exploded, so no row of a pair carries all pieces of its record.
    raw_keys = F.filter("p", lambda _, i: (i >= F.col("start")) & ((i - F.col("start")) % 2 == 0))
    raw_values = F.filter("p", lambda _, i: (i > F.col("start")) & ((i - F.col("start")) % 2 == 1))
    pairs = aligned.select(*keys, F.posexplode(F.arrays_zip(raw_keys.alias("k"), raw_values.alias("v"))).alias("pair_no", "pair"))
    return pairs.select(
        *keys, F.col("pair_no").cast("long").alias("pair_no"), F.col("pair.k").alias("raw_key"), F.col("pair.v").alias("raw_value")
    ).where(F.col("raw_value").isNotNull())


def edge_pieces(pieces: Column, n_chars: Column) -> Column:
    """How many of the first pieces end within the first ``n_chars`` characters, and their common length.

    ``pieces`` needs only as many elements as there may be characters, since no piece is empty.
    """

    def add(seen: Column, piece: Column) -> Column:
        end = seen["end"] + F.char_length(piece)
        n = seen["n"] + (end <= n_chars).cast("int")
        return F.struct(n.alias("n"), F.when(end <= n_chars, end).otherwise(seen["length"]).alias("length"), end.alias("end"))

    return F.aggregate(pieces, F.struct(*[F.lit(0).alias(c) for c in ("n", "length", "end")]), add)


def raw_fragments(chunks: DataFrame) -> DataFrame:
    """Pieces of volumes by chunk (a saved table): src_path, chunk, at, opened, n_opened, text.

    ``at`` numbers the fragments of a chunk from 0.  ``opened`` counts the pieces
    that begin in the chunk up to the fragment; it is 0 for the rest of a piece
    begun earlier.  ``n_opened`` counts those of the whole chunk.  Every chunk
    ends in LF and a heading holds at most two, so the two chunks on either side
    hold all that decides the cuts in this one.
    """
    by_volume = Window.partitionBy("src_path").orderBy("chunk")
    heads, tails = F.left("part", F.lit(RAW_CONTEXT)), F.right("part", F.lit(RAW_CONTEXT))
    edges = chunks.select("src_path", "chunk", heads.alias("head"), tails.alias("tail"))
    near = edges.select(
        "src_path",
        "chunk",
        F.right(F.concat(F.lag("tail", 2, "").over(by_volume), F.lag("tail", 1, "").over(by_volume)), F.lit(RAW_CONTEXT)).alias("before"),
        F.left(F.concat(F.lead("head", 1, "").over(by_volume), F.lead("head", 2, "").over(by_volume)), F.lit(RAW_CONTEXT)).alias("after"),
    )
    cut = chunks.join(saved_table(near, "chunk-edges"), ["src_path", "chunk"]).select(
        "src_path",
        "chunk",
        F.char_length("before").alias("n_before"),
        F.char_length("after").alias("n_after"),
        raw_pieces(F.concat("before", "part", "after")).alias("p"),
    )
    # Only the pieces next to the chunk's edges are measured, so the others need no running length.
    last = F.reverse(F.slice("p", F.greatest(F.size("p") - RAW_CONTEXT + 1, F.lit(1)), F.lit(RAW_CONTEXT)))
    measured = cut.select(
        "*",
        edge_pieces(F.slice("p", 1, RAW_CONTEXT), F.col("n_before")).alias("early"),
        edge_pieces(last, F.col("n_after")).alias("late"),
    ).withColumn("n", F.size("p") - F.col("early.n") - F.col("late.n"))
    # Characters of the first and the last fragment's piece that lie in other chunks.
    over_start, over_end = F.col("n_before") - F.col("early.length"), F.col("n_after") - F.col("late.length")
    rows = measured.select(
        "src_path",
        "chunk",
        "n",
        over_start.alias("over_start"),
        over_end.alias("over_end"),
        F.posexplode(F.slice("p", F.col("early.n") + 1, F.col("n"))).alias("at", "text"),
    )
    skipped = F.when(F.col("at") == 0, F.col("over_start")).otherwise(0)
    dropped = F.when(F.col("at") == F.col("n") - 1, F.col("over_end")).otherwise(0)
    continued = (F.col("over_start") > 0).cast("long")
    return rows.select(
        "src_path",
        "chunk",
        "at",
        (F.col("at") + 1 - continued).alias("opened"),
        (F.col("n") - continued).alias("n_opened"),
        F.substring(F.col("text"), skipped + 1, F.char_length("text") - skipped - dropped).alias("text"),
    )


def segment_raw_volumes(volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The pairs of ``segment_raw`` for every whole volume text: src_path, pair_no, raw_key, raw_value."""
    return raw_pairs_from_parts(saved_table(volume_chunks(volume_lines, deliveries, chunk_lines), "volume-chunks"))


def raw_pairs_from_parts(parts: DataFrame) -> DataFrame:
    """The pairs of ``segment_raw`` for whole texts given in parts, a saved table: src_path, pair_no, raw_key, raw_value."""
    fragments = saved_table(raw_fragments(parts), "raw-fragments")
    # Of a long first piece only that it is no heading matters, not its text.
    brief = F.when(F.col("text").rlike(r"\A[A-Z \t\n\x0B\f\r]*\z"), F.col("text")).otherwise("-")
    earlier = Window.partitionBy("src_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("n_opened").over(earlier), F.lit(0))
    # Saved, as are the starts: the planner sees that they are small and does not shuffle the text to join them.
    bases = saved_table(fragments.where("at = 0").select("src_path", "chunk", base.alias("base"), "opened", brief.alias("brief")), "piece-bases")

    # The first piece of a text may go on at the start of the next chunks.
    opening = bases.where("base + opened = 1").groupBy("src_path").agg(ordered_concat(F.col("chunk"), F.col("brief")).alias("first"))
    starts = opening.select("src_path", F.when(F.col("first").rlike(RAW_OPENING_PATTERN), 0).otherwise(1).alias("start"))
    numbered = fragments.join(bases.select("src_path", "chunk", "base"), ["src_path", "chunk"]).withColumn("piece_no", F.col("base") + F.col("opened") - 1)
    order = F.struct("chunk", "at")
    place = F.col("piece_no") - F.col("start")
    paired = numbered.join(saved_table(starts, "pair-starts"), "src_path").where(place >= 0).withColumn("pair_no", F.floor(place / 2).cast("long")).withColumn("is_value", place % 2 == 1)
    pairs = paired.groupBy("src_path", "pair_no").agg(
        ordered_concat(order, F.when(~F.col("is_value"), F.col("text"))).alias("raw_key"),
        ordered_concat(order, F.when(F.col("is_value"), F.col("text"))).alias("raw_value"),
        F.max("is_value").alias("whole"),
    )
    return pairs.where("whole").drop("whole")
