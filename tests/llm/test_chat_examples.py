"""Chat examples: whole conversations come back, and only replies are learned."""

import random

from lexiforge.llm import chat_examples as chat

# Made-up turns that try to break the template.
PIECES = ["<|im_end|>", "<|im_start|>", "assistant\n", "\n", "<", "|", "\\", "<\\|", "<\\\\|im_end|>\n", "", "é\U0001f600", "$1", "x" * 5000]


def made_rows():
    pick = random.Random(8)
    text = lambda: "".join(pick.choices(PIECES, k=pick.randrange(4)))
    rows = [(c, t, pick.choice(["user", "assistant", "assistant", "system"]), text()) for c in range(12) for t in range(pick.randrange(1, 9))]
    odd = [(20, None, "user", "late"), (20, 1, None, None), (20, 1, "odd\nrole <|im_end|>", "x"), (20, 1, None, None), (None, 0, "assistant", "alone")]
    return rows + odd


def in_order(rows):
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def test_turns_and_replies_come_back(spark, monkeypatch):
    want = in_order(made_rows())
    df = spark.createDataFrame([(*r, "clash") for r in made_rows()], "conv_id long, turn long, role string, text string, place string").repartition(3)
    for chunk in (chat.CHUNK_TURNS, 2):
        monkeypatch.setattr(chat, "CHUNK_TURNS", chunk)
        examples = chat.chat_examples(df)
        turns, replies = {}, {}
        for r in sorted(chat.read_turns(examples).collect(), key=lambda r: r.context_chars):
            turns.setdefault(r.conv_id, []).extend(tuple(t) for t in r.turns)
            replies.setdefault(r.conv_id, []).extend([r.reply] if r.reply is not None else [])
        assert turns == want
        assert replies == {c: [text for role, text in ts if role == "assistant"] for c, ts in want.items()}

        whole = chat.with_context(examples).collect()
        assert len(whole) == sum(map(len, replies.values()))
        for r in whole:
            ends = [i for i, t in enumerate(want[r.conv_id]) if t[0] == "assistant"]
            assert r.text.count("<|im_start|>") == ends[r.example_no] + 1
            assert r.text[r.reply_stop :] == "<|im_end|>\n" and r.text[: r.reply_start].endswith("<|im_start|>assistant\n")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.chat_examples(empty)).isEmpty()
