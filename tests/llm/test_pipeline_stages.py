"""The stage of the corpus pipeline that drops repeated lines, on made-up documents."""

import corpus_pipeline

LINE = "All visitors must sign the book at the door."


def test_documents_left_without_text_go_and_columns_stay(spark):
    # The first document has nothing but the repeated line and blank ones.
    texts = [f"{LINE}\n\n{LINE}\n", f"{LINE}\nown text", f"{LINE}\nlast text"]
    docs = spark.createDataFrame([(i, t, len(t), f"k{i}") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, kept string")
    out = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "own text", 8, "k1"), (2, texts[2], len(texts[2]), "k2")]
