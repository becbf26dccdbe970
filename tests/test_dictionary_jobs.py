"""Senses, the merged dictionary, the reverse index, edition comparisons and closed reference groups against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest

from lexiforge.operators import segments
from lexiforge.plans import corpus, lexicon, volumes

WS = " \t\n\x0b\f\r"
HEADWORD = re.compile(r"(?<![^ \t\n\x0b\f\r])[A-Z]{2,20}(?![^ \t\n\x0b\f\r])")


@pytest.fixture(scope="module")
def entries(spark, root):
    return corpus.segment_entries(spark, root).collect()


@pytest.fixture(scope="module")
def file_entries(spark, root):
    latest = {}
    for r in spark.read.parquet(f"{root}/dictionary_files.parquet").where("body is not null").collect():
        latest[r.src_path] = max(latest.get(r.src_path, r), r, key=lambda x: (x.fetched_at, x.file_id))
    out = []
    for r in latest.values():
        text = r.body.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        bodies = HEADWORD.split(text)[1:]
        out += [(r.src_path, h, b.strip(WS)) for h, b in zip(HEADWORD.findall(text), bodies)]
    return out


def senses_of(definition):
    """(label, text) of each sense and the form text, line by line."""
    form, senses = [], []
    for line in definition.split("\n"):
        m = re.match(r"[ \t\x0b\f]*(?:Defn:|([0-9]+)\.(?=[ \t\x0b\f]|\Z))", line)
        if m:
            senses.append((m[1], [line[m.end() :]]))
        else:
            (senses[-1][1] if senses else form).append(line)
    return "\n".join(form).strip(WS), [(label, "\n".join(t).strip(WS)) for label, t in senses]


def test_senses_of_made_up_definitions(spark):
    rows = [("A", "n.\n1. One\n1.5 more\n 2.\nDefn: Last\n12.x"), ("B", "no sense"), ("C", "Defn:"), ("D", "3.\tx\n\n4. See Word.")]
    got = segments.entry_senses(spark.createDataFrame(rows, "headword string, definition string")).collect()
    assert [(r.headword, r.sense_no, r.label, r.form, r.sense) for r in sorted(got, key=lambda r: (r.headword, r.sense_no))] == [
        ("A", 0, "1", "n.", "One\n1.5 more"),
        ("A", 1, "2", "n.", ""),
        ("A", 2, None, "n.", "Last\n12.x"),
        ("C", 0, None, "", ""),
        ("D", 0, "3", "", "x"),
        ("D", 1, "4", "", "See Word."),
    ]


def word_of(token):
    core = re.sub(r"\A[^A-Za-z]+|[^A-Za-z]+\Z", "", token)
    return core.upper() if core and not any(c.isalpha() and not c.isascii() for c in core) else None


def test_prefix_shares_add_up(spark, root):
    shares, n = Counter(), Counter()
    for r in volumes.prefix_share_by_edition(spark, root).collect():
        shares[r.edition] += r.share
        n[r.prefix] += r.n
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    assert n == {r.prefix: r.n for r in corpus.volume_prefix_counts(spark, root).collect()}


def test_text_marker_profile(spark, root):
    sets = {r.headword: r.keywords for r in lexicon.marker_sets_per_headword(spark, root).collect()}
    keywords = {k for _, k in lexicon.keyword_items(spark, root)}
    want = {}
    for f in spark.read.parquet(f"{root}/text_files.parquet").collect():
        words = [w for w in map(word_of, re.findall(r"[^ \t\n\r\f]+", f.body or "")) if w]
        for k in keywords if words else ():
            n = sum(k in sets.get(w, ()) for w in words)
            want[f.file_id, k] = n, round(n / len(words), 9)
    assert {(r.file_id, r.keyword): (r.n_words, round(r.share, 9)) for r in lexicon.text_marker_profile(spark, root).collect()} == want


def test_marker_changes_between_editions(spark, root, entries):
    edition = {r.src_path: r.edition for r in volumes.edition_of_volumes(spark, root).collect()}
    keywords = list(dict.fromkeys(k for _, k in lexicon.keyword_items(spark, root)))
    found = {"first": defaultdict(set), "revised": defaultdict(set)}
    for e in entries:
        if edition[e.src_path] in found:
            found[edition[e.src_path]][e.headword].update(k for k in keywords if k in e.definition)
    a, b = found["first"], found["revised"]
    want = {h: tuple([k for k in keywords if k in s[h]] for s in (a, b)) for h in a.keys() & b.keys() if a[h] != b[h]}
    assert {r.headword: (r.markers_a, r.markers_b) for r in lexicon.headword_marker_changes_by_edition(spark, root).collect()} == want
    assert lexicon.headword_marker_changes_by_edition(spark, root, " First", "first").isEmpty()


def closed_groups(defined, edges):
    """Groups by plain search from every headword."""
    reach = {}
    for start in defined:
        seen, todo = set(), [start]
        while todo:
            for n in edges[todo.pop()] - seen:
                seen.add(n)
                todo.append(n)
        reach[start] = seen
    return {h: (min(r), len(r)) for h, r in reach.items() if h in r and len(r) > 1 and not any(defined[n] for n in r) and all(h in reach[n] for n in r)}
