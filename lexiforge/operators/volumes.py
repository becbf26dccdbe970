"""Current volumes: which delivery of each file counts, its lines, and where each line sits in the volume text.

A volume is a dictionary text file delivered line by line into ``volume_lines``.
A file may be delivered again; the delivery registered last (greatest
``deliveries.loaded_at``, then greatest ``delivery_id``) among those with at
least one landed row is the *current* one.  Its rows, with loader retries
collapsed, are the volume's current lines.  The *volume text* joins them in
``line_no`` order, each followed by LF, turns CR LF and lone CR into LF and
drops one U+FEFF at the very start.

Positions in the volume text (logical line numbers, byte and character
offsets, how many headwords precede a line) are running sums over a volume.
One volume can hold a large share of all rows, so no running sum is ever taken
over a whole volume in one task.  Lines are grouped into *chunks* of
``line_no div chunk_lines`` and shuffled once on ``(src_path, chunk)``; the
sums are taken exactly within each chunk, and a small table of chunk totals
supplies each chunk's starting point.  Every later step reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    count_char,
    headwords,
    normalize_line_ends,
    strip_leading_bom,
)
from ..session import saved_table

CHUNK_LINES = 8192


def delivery_stats(volume_lines: DataFrame) -> DataFrame:
    """Per delivery with landed rows: the least line number and the number of rows (partial aggregation, tiny output)."""
    return volume_lines.groupBy("delivery_id").agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_rows"))


def current_deliveries(volume_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per src_path: its current delivery and that delivery's attributes.

    Columns: src_path, delivery_id, registered_at, first_line_no, edition, lang.
    """
    return newest_deliveries(delivery_stats(volume_lines), deliveries).drop("n_rows")


def newest_deliveries(stats: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``current_deliveries`` from the ``delivery_stats`` of the landed rows, with n_rows."""
    landed = deliveries.join(stats, "delivery_id")
    best = landed.groupBy("src_path").agg(
        F.max(
            F.struct(
                F.col("loaded_at").alias("registered_at"),
                "delivery_id",
                "first_line_no",
                "n_rows",
                "edition",
                "lang",
            )
        ).alias("d")
    )
    return best.select("src_path", "d.*")


def chunk_of(line_no: Column, chunk_lines: int) -> Column:
    """``line_no div chunk_lines``, typed non-null (line numbers never are).

    A non-null chunk keeps the optimizer from adding a not-null filter on one
    use of the shuffled lines and not on another, so every use of the lines
    within one job shares a single exchange instead of rescanning them.
    """
    return F.coalesce(F.floor(line_no / F.lit(chunk_lines)).cast("long"), F.lit(0).cast("long"))


def current_line_rows(
    volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Current lines, one row per (src_path, line_no), hash-partitioned on (src_path, chunk).

    Columns: src_path, chunk, line_no, line, delivery_id, loaded_at, is_first.
    ``is_first`` marks the volume's least line number, where the text starts.
    """
    return line_rows_of(volume_lines, saved_deliveries(volume_lines, deliveries), chunk_lines)


def saved_deliveries(volume_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The current deliveries (src_path, delivery_id, first_line_no) as a saved table.

    The planner knows the size of a saved table and broadcasts it where it is
    small, so that joining it with the lines does not shuffle their text.
    """
    cur = current_deliveries(volume_lines, deliveries).select("src_path", "delivery_id", "first_line_no")
    return saved_table(cur, "current-deliveries")


def landed_rows_of(volume_lines: DataFrame, cur: DataFrame) -> DataFrame:
    """Landed rows of the given deliveries, copies included: src_path, line_no, line, delivery_id, loaded_at, is_first."""
    is_first = F.col("line_no") == F.col("first_line_no")
    rows = volume_lines.select("delivery_id", "line_no", "line", "loaded_at").join(cur, "delivery_id")
    return rows.select("src_path", "line_no", "line", "delivery_id", "loaded_at", is_first.alias("is_first"))


def line_rows_of(volume_lines: DataFrame, cur: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``current_line_rows`` for given current deliveries (src_path, delivery_id, first_line_no)."""
    rows = landed_rows_of(volume_lines, cur).withColumn("chunk", chunk_of(F.col("line_no"), chunk_lines))
    return rows.repartition("src_path", "chunk").dropDuplicates(["src_path", "chunk", "line_no"])


def current_lines(volume_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The current lines of every volume as delivered: one row per src_path and line_no.

    Lines of older deliveries never appear, not even for line numbers the
    current delivery lacks.  A null line stays null.
    """
    return current_line_rows(volume_lines, deliveries).select(
        "src_path", "line_no", "line", "delivery_id", "loaded_at"
    )


def line_piece(line: Column, is_first: Column) -> Column:
    """A line's contribution to the volume text: normalised, followed by LF."""
    raw = F.concat(F.coalesce(line, F.lit("")), F.lit("\n"))
    return normalize_line_ends(F.when(is_first, strip_leading_bom(raw)).otherwise(raw))


def _running(col: str, window: Window) -> Column:
    return F.coalesce(F.sum(col).over(window), F.lit(0)).cast("long")


def with_positions(
    pieces: DataFrame, measures: dict[str, str], order: str = "line_no", key: str = "src_path"
) -> DataFrame:
    """Add ``<name>_before``: the sum of ``measures[name]`` over all earlier pieces of the volume.

    ``pieces`` must carry src_path, chunk and ``order`` and be partitioned on
    (src_path, chunk).  Sums inside a chunk come from a window over that chunk
    only; chunk starting points come from a running sum over the small table
    of chunk totals.
    """
    in_chunk = Window.partitionBy(key, "chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = pieces.groupBy(key, "chunk").agg(
        *[F.sum(m).cast("long").alias(f"{name}_total") for name, m in measures.items()]
    )
    over_chunks = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        key,
        "chunk",
        *[_running(f"{name}_total", over_chunks).alias(f"{name}_base") for name in measures],
    )
    local = pieces.select(
        "*", *[_running(m, in_chunk).alias(f"{name}_local") for name, m in measures.items()]
    )
    joined = local.join(bases, [key, "chunk"])
    return joined.select(
        *[c for c in local.columns if not c.endswith("_local")],
        *[(F.col(f"{name}_base") + F.col(f"{name}_local")).alias(f"{name}_before") for name in measures],
    )


def volume_pieces(
    volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Current lines as pieces of the volume text, with their positions.

    Columns: src_path, chunk, line_no, delivery_id, loaded_at, piece (the
    normalised line plus LF; may hold several LFs when the file used lone CR
    line ends), n_lf, n_bytes, n_chars, heads (headwords in the piece) and the
    running ``lf_before``, ``bytes_before``, ``chars_before``,
    ``heads_before`` over the earlier pieces of the volume.
    """
    rows = current_line_rows(volume_lines, deliveries, chunk_lines)
    return make_pieces(rows, "src_path", ["delivery_id", "loaded_at"])


def make_pieces(rows: DataFrame, key: str, extra: list[str]) -> DataFrame:
    """Pieces with measures and running positions from rows partitioned on (key, chunk)."""
    pieces = rows.select(
        key,
        "chunk",
        "line_no",
        *extra,
        line_piece(F.col("line"), F.col("is_first")).alias("piece"),
    ).select(
        "*",
        count_char(F.col("piece"), "\n").alias("n_lf"),
        F.octet_length("piece").cast("long").alias("n_bytes"),
        F.char_length("piece").cast("long").alias("n_chars"),
        F.size(headwords(F.col("piece"))).cast("long").alias("n_heads"),
    )
    return with_positions(
        pieces, {"lf": "n_lf", "bytes": "n_bytes", "chars": "n_chars", "heads": "n_heads"}, key=key
    )


def text_chunks(rows: DataFrame) -> DataFrame:
    """Texts in chunks of lines, from the lines that ``line_rows_of`` gives: src_path, chunk, part."""
    pieces = rows.select(
        "src_path", "chunk", "line_no", line_piece(F.col("line"), F.col("is_first")).alias("piece")
    )
    return pieces.groupBy("src_path", "chunk").agg(ordered_concat(F.col("line_no"), F.col("piece")).alias("part"))


def volume_chunks(volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The volume texts in chunks of lines: src_path, chunk, part."""
    return text_chunks(current_line_rows(volume_lines, deliveries, chunk_lines))


def block_texts(chunks: DataFrame, n: int) -> DataFrame:
    """Runs of ``n`` lines of texts given in chunks of lines, a saved table: src_path, block_no, text.

    Blocks are cut inside each chunk, so text is shuffled by the block, not by the line.
    """
    earlier = Window.partitionBy("src_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunks.select("src_path", "chunk", count_char(F.col("part"), "\n").alias("n_lines"))
    places = saved_table(sizes.select("src_path", "chunk", "n_lines", _running("n_lines", earlier).alias("before")), "chunk-places")
    lines = chunks.join(places, ["src_path", "chunk"]).select("src_path", "chunk", "n_lines", "before", F.split("part", "\n", -1).alias("lines"))

    def block(no: Column) -> Column:
        first = F.greatest(no * n - F.col("before"), F.lit(0))
        end = F.least((no + 1) * n - F.col("before"), F.col("n_lines"))
        text = F.array_join(F.slice("lines", (first + 1).cast("int"), (end - first).cast("int")), "\n")
        return F.struct(no.alias("block_no"), F.concat(text, F.lit("\n")).alias("text"))

    numbers = F.sequence(F.floor(F.col("before") / n), F.floor((F.col("before") + F.col("n_lines") - 1) / n))
    blocks = lines.select("src_path", "chunk", F.explode(F.transform(numbers, block)).alias("b"))
    return blocks.groupBy("src_path", "b.block_no").agg(ordered_concat(F.col("chunk"), F.col("b.text")).alias("text"))


def delivery_chunks(volume_lines: DataFrame, stats: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Each delivery's own text (its rows only, built like a volume text) in chunks of lines.

    ``stats`` holds the ``delivery_stats`` of the deliveries wanted.  The columns
    are those of ``volume_chunks``; src_path is the delivery's id as a string.
    """
    texts = stats.select(F.col("delivery_id").cast("string").alias("src_path"), "delivery_id", "first_line_no")
    return text_chunks(line_rows_of(volume_lines, saved_table(texts, "delivery-texts"), chunk_lines))


def volume_text(volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per volume: src_path, text (the whole normalised volume text), n_lines (its LF count).

    The text of a volume is necessarily one value.  The operators of this
    library never build it: they work on ``volume_pieces``.  It is assembled
    per chunk first, so the final step only joins one string per chunk.
    """
    per_chunk = volume_chunks(volume_lines, deliveries, chunk_lines)
    per_volume = per_chunk.groupBy("src_path").agg(ordered_concat(F.col("chunk"), F.col("part")).alias("text"))
    return per_volume.select("src_path", "text", count_char(F.col("text"), "\n").alias("n_lines"))


def ordered_concat(order: Column, value: Column, sep: str = "") -> Column:
    """Aggregate: the values of a group joined in ``order`` (an ordered string aggregate)."""
    items = F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
    return F.array_join(F.transform(items, lambda x: x["v"]), sep)


def volume_lines_logical(
    volume_lines: DataFrame, deliveries: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """The lines of the volume texts (split at LF), numbered from 0 per volume.

    Columns: src_path, chunk, line_no (logical), byte_offset (UTF-8 bytes of the
    volume text before the line), line.  A piece from a file with lone CR line
    ends yields several lines.
    """
    pieces = volume_pieces(volume_lines, deliveries, chunk_lines)
    return logical_lines(pieces)


def logical_lines(pieces: DataFrame) -> DataFrame:
    exploded = pieces.select(
        "src_path",
        "chunk",
        F.col("line_no").alias("src_line_no"),
        "lf_before",
        "bytes_before",
        F.posexplode(F.expr("slice(split(piece, '\\n', -1), 1, n_lf)")).alias("k", "line"),
    )
    within = Window.partitionBy("src_path", "chunk", "src_line_no").orderBy("k").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return exploded.select(
        "src_path",
        "chunk",
        (F.col("lf_before") + F.col("k")).alias("line_no"),
        (
            F.col("bytes_before")
            + F.coalesce(F.sum(F.octet_length("line") + 1).over(within), F.lit(0))
        ).cast("long").alias("byte_offset"),
        "line",
    )
