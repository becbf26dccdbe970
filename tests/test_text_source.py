"""Reading a folder of text files: every line end kind, blank lines and a byte-order mark survive a round trip."""

from __future__ import annotations

import os
import tempfile

import pytest

from lexiforge.operators import files
from lexiforge.sources.text import read_folder_lines, read_text_folder

# Made-up file bodies for the test.
BODIES = {
    "lf.txt": "CAT n. A small animal.\n\nDOG n. A friend.\n",
    "crlf.txt": "﻿RUN v. To go fast.\r\nWALK v. To go.\r\n",
    "cr.txt": "RED a. A colour.\rBLUE a. Another.",
    "empty.txt": "",
}
EXPECTED = {
    "lf.txt": ["CAT n. A small animal.", "", "DOG n. A friend."],
    "crlf.txt": ["RUN v. To go fast.", "WALK v. To go."],
    "cr.txt": ["RED a. A colour.", "BLUE a. Another."],
    "empty.txt": [],
}


def test_folder_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="lexiforge-text-")
    os.makedirs(os.path.join(folder, "sub"))
    for name, body in BODIES.items():
        sub = "sub" if name == "cr.txt" else ""
        with open(os.path.join(folder, sub, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    tf = read_text_folder(spark, folder)
    # Zero-length files are skipped by the scan; every other file is one row with its own id.
    names = {os.path.basename(r.src_path) for r in tf.collect()}
    assert names == {k for k, v in BODIES.items() if v}
    assert tf.select("file_id").distinct().count() == len(names)
    got = {}
    for r in files.file_lines(tf).orderBy("src_path", "line_no").collect():
        got.setdefault(os.path.basename(r.src_path), []).append(r.line)
    assert {k: got.get(k, []) for k in BODIES} == EXPECTED


@pytest.mark.parametrize("split_bytes", [45, 200, 1 << 20])
def test_lines_of_split_files_are_numbered_from_the_file_start(spark, tmp_path, split_bytes):
    # Made-up lines with every kind of line end, so that splits also fall between CR and LF.
    ends = ["\n", "\r\n", "\r", "\n\n"]
    bodies = {f"f{i}.txt": "﻿" * (i % 2) + "".join(f"{'é' * (k % 5)} line {k}{ends[(k * i) % 4]}" for k in range(40)) + "last" for i in range(4)}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = read_folder_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_name, r.line_no, r.line) for r in lines.collect()}
    want = {name: body.lstrip("﻿").replace("\r\n", "\n").replace("\r", "\n").split("\n") for name, body in bodies.items()}
    assert got == {(name, i, line) for name, ls in want.items() for i, line in enumerate(ls)}
