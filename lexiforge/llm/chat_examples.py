r"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

A turn is written as ``<|im_start|>``, its role, LF, its text, ``<|im_end|>``
and LF.  Whatever looks like such a mark inside a text gets one more backslash
after its ``<``, which reading takes away again, so no text can end its turn or
begin another.  Roles are percent-encoded, so they stay on their line.

Each example is written whole: its text holds every turn before the reply, and
only the reply is to be learned.  So the examples of a conversation repeat its
beginning, and their size grows with the square of its length.  ``read_turns``
gives the turns back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.volumes import ordered_concat, with_positions

START, END = "<|im_start|>", "<|im_end|>\n"
TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
REPLY_ROLE = "assistant"
# Turns of one conversation that are put in order in one task.
CHUNK_TURNS = 4096
LAST_CHUNK = (1 << 63) - 1

DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """The examples of all conversations (conv_id, turn, role, text), each with all turns before its reply.

    Columns: conv_id; example_no, from 0 in each conversation; context_chars,
    how much of ``text`` is the example before this one; text; reply_start and
    reply_stop, where the reply lies in ``text`` in characters.  A conversation
    that goes on after its last reply has one more row, whole and without reply.

    Turns go by ``turn``, null last, and equal ones by role and text.
    Every row is a turn, repeated ones too.  A null role or text counts as
    empty, and rows without conv_id form one conversation.
    """
    shared = conversations.select(
        "conv_id",
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(LAST_CHUNK)).alias("chunk"),
        F.struct(
            F.col("turn").isNull().alias("unplaced"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("place"),
    ).repartition("conv", "chunk")
    head = F.concat(F.lit(START), F.url_encode("place.role"), F.lit("\n"))
    turns = shared.select(
        "*",
        (F.col("place.role") == REPLY_ROLE).cast("long").alias("is_reply"),
        F.concat(head, escape(F.col("place.text")), F.lit(END)).alias("piece"),
        F.char_length(head).alias("head_chars"),
    ).withColumn("n_chars", F.char_length("piece").cast("long"))
    placed = with_positions(turns, {"reply": "is_reply", "chars": "n_chars"}, order="place", key="conv")
    added = placed.groupBy("conv", F.col("reply_before").alias("example_no")).agg(
        F.first("conv_id").alias("conv_id"),
        F.min("chars_before").alias("context_chars"),
        ordered_concat(F.col("place"), F.col("piece")).alias("text"),
        F.max(F.when(F.col("is_reply") == 1, F.col("n_chars") - F.col("head_chars"))).alias("tail"),
    )
    so_far = Window.partitionBy("conv").orderBy("example_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = added.withColumn("text", F.array_join(F.collect_list("text").over(so_far), ""))
    stop = F.char_length("text") - len(END)
    return whole.select(
        "conv_id",
        "example_no",
        "context_chars",
        "text",
        (F.char_length("text") - F.col("tail")).alias("reply_start"),
        F.when(F.col("tail").isNotNull(), stop).alias("reply_stop"),
    )


def with_context(examples: DataFrame) -> DataFrame:
    """The examples to learn from, without rows that have no reply: conv_id, example_no, text, reply_start, reply_stop."""
    return examples.where(F.col("reply_stop").isNotNull()).select("conv_id", "example_no", "text", "reply_start", "reply_stop")


def read_turns(examples: DataFrame) -> DataFrame:
    """Adds to each row of ``chat_examples`` the turns (role, text) that the one before lacks, and the reply, all as they were given."""
    added = F.substring(F.col("text"), F.col("context_chars").cast("int") + 1, F.char_length("text"))
    roles, texts = (F.regexp_extract_all(added, F.lit(TURN_PATTERN), i) for i in (1, 2))
    reply = F.substring(F.col("text"), F.col("reply_start") + 1, F.col("reply_stop") - F.col("reply_start"))
    turns = F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))
    return examples.select("*", turns.alias("turns"), unescape(reply).alias("reply"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples.

    Columns: conv_id; n_turns; turns_sha256, of role, LF, text and LF of every
    turn; loss_chars and loss_sha256, of all replies joined; formatted_chars.
    A conversation passes through one task in order, a row at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
        row, turns, loss = None, sha256(), sha256()

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}], schema)

        kinds = {"long": pa.int64(), "string": pa.string()}
        schema = pa.schema([(name, kinds[field.split()[1]]) for name, field in zip(names, DIGEST_SCHEMA.split(", "))])
        for batch in batches:
            for x in batch.to_pylist():
                if row is None or row["conv_id"] != x["conv_id"]:
                    if row is not None:
                        yield finished()
                    row, turns, loss = {"conv_id": x["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, sha256(), sha256()
                for turn in x["turns"]:
                    turns.update(f"{turn['role']}\n{turn['text']}\n".encode())
                reply = x["reply"] or ""
                loss.update(reply.encode())
                row["n_turns"] += len(x["turns"])
                row["loss_chars"] += len(reply)
                row["formatted_chars"] += x["n_chars"]
        if row is not None:
            yield finished()

    read = read_turns(examples).select("conv_id", "context_chars", "turns", "reply", (F.char_length("text") - F.col("context_chars")).alias("n_chars"))
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "context_chars").mapInArrow(digest, DIGEST_SCHEMA)
