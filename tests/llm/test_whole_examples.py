"""Each stored example holds the whole conversation up to its reply."""

from lexiforge.llm import chat_examples as chat


def test_examples_hold_all_turns_before_the_reply(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    found = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("example_no").collect()
    turns = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows]
    assert [r.text for r in found] == ["".join(turns[:n]) for n in (2, 4, 5)]
    assert [r.reply_stop and r.text[r.reply_start : r.reply_stop] for r in found] == ["b", "d", None]
