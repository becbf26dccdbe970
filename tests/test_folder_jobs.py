"""The jobs on a folder of text files: line ends, byte-order marks, empty files, written records and errors."""

import pytest
from pyspark.errors import AnalysisException

from lexiforge.plans import folders

# Invented entries.
TEXT = "Front e.g. matter\nCAT\nn. A small beast.\nDOG\nv. t. To follow. i.e. e.g.\n"


@pytest.fixture()
def folder(tmp_path):
    path = tmp_path / "texts"
    path.mkdir()
    for name, text in {"lf.txt": TEXT, "crlf.txt": "\ufeff" + TEXT.replace("\n", "\r\n"), "cr.txt": TEXT.replace("\n", "\r")[:-1], "empty.txt": ""}.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def written(path):
    return [line for part in sorted(path.glob("part-*")) for line in part.read_text(encoding="utf-8").split("\n")[:-1]]


def test_prefixes(spark, folder, tmp_path):
    got = folders.folder_prefix_job(spark, folder, str(tmp_path / "out")).collect()
    want = {"e": 6, "i": 3, "n": 3, "v": 3, "t": 3, "beast": 3, "follow": 3}
    assert {r.prefix: r.n for r in got} == want
    assert written(tmp_path / "out") == [f"{p}\t{n}" for p, n in sorted(want.items())]
    with pytest.raises(AnalysisException):
        folders.folder_prefix_job(spark, folder, str(tmp_path / "out"))


def test_definitions_are_cut_from_blocks_of_lines(spark, folder, tmp_path):
    got = folders.folder_definition_job(spark, folder, str(tmp_path / "out"), n=3)
    by_file = {name: sorted((r.block_no, r.pair_no, r.raw_key, r.raw_value) for r in got.collect() if r.file_name == name) for name in ("lf.txt", "crlf.txt", "cr.txt")}
    assert by_file["lf.txt"] == by_file["crlf.txt"] == by_file["cr.txt"] == [(0, 0, "\nCAT\n", "n. A small beast.\n")]
    whole = folders.folder_definition_job(spark, folder, n=100).where("file_name = 'cr.txt'").orderBy("pair_no").collect()
    assert [(r.raw_key, r.raw_value) for r in whole] == [("\nCAT\n", "n. A small beast."), ("\nDOG\n", "v. t. To follow. i.e. e.g.\n")]
    assert written(tmp_path / "out")[:3] == ["", "CAT", "\tn. A small beast."]


def test_lexicon_from_a_keyword_file(spark, folder, tmp_path):
    keywords = tmp_path / "keywords.txt"
    keywords.write_bytes("\ufeffn.\r\nv.\tt. n.".encode())
    got = folders.folder_lexicon_job(spark, folder, str(keywords), str(tmp_path / "out")).collect()
    assert sorted((r.headword, r.keyword) for r in got) == [("CAT", "n."), ("CAT", "t."), ("DOG", "t."), ("DOG", "v.")]
    assert sorted(written(tmp_path / "out")) == ["CAT\tn.", "CAT\tt.", "DOG\tt.", "DOG\tv."]
    (tmp_path / "none.txt").write_bytes(b"")
    assert folders.folder_lexicon_job(spark, folder, str(tmp_path / "none.txt")).isEmpty()
    with pytest.raises(AnalysisException):
        folders.folder_lexicon_job(spark, folder, str(tmp_path / "missing.txt"))
