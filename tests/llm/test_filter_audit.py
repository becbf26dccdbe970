"""The filter audit against filters applied one after another, and its merge of lists against plain sets."""

import random
from collections import defaultdict
from itertools import permutations

from lexiforge.llm import filter_audit as audit


def test_difference_sizes_equal_sets():
    pick = random.Random(2)
    for _ in range(200):
        lists = [sorted(pick.sample(range(60), pick.choice([0, 1, 5, 40]))) for _ in range(pick.randrange(1, 6))]
        want = defaultdict(int)
        for x in set().union(*lists):
            want[sum(1 << i for i, ids in enumerate(lists) if x in ids)] += 1
        assert audit.difference_sizes(lists) == want


def test_orders_equal_filters_in_turn(spark):
    pick = random.Random(4)
    rows = [(i * 1000 - 50_000, pick.choice(["a", "b"]), *(pick.choice([True, False, None]) for _ in range(4))) for i in range(150)]
    rows += [rows[0], rows[1], (None, "a", True, True, True, True)]
    df = spark.createDataFrame(rows, "id long, part string, F boolean, G boolean, H boolean, good boolean").repartition(3)
    lists = ["F", "G", "H", "good"]
    sizes = audit.overlap_sizes(audit.posting_lists(df, lists, range_bits=14), lists)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit.audit_orders(sizes, lists[:3], lists[3:]).collect()}

    want, removed_in_all = {}, defaultdict(int)
    for part in "ab":
        docs = [({f for f, x in zip("FGH", r[2:5]) if x}, bool(r[5])) for r in set(rows) if r[1] == part and r[0] is not None]
        for order in permutations("FGH"):
            left, gone = docs, []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[0]]
                redundant = sum(f in d[0] for d in gone)
                left, gone = [d for d in left if f not in d[0]], gone + out
                removed_in_all[part, f] += len(out)
                want[part, "".join(order), step] = (len(left), len(out), redundant, sum(d[0] == {f} for d in docs), sum(d[1] for d in out))
    want = {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert got == want


def test_verdicts_on_odd_texts(spark):
    texts = [None, "", "A B c|", "word " * 200, " ".join(map(str, range(100))), "word " * 200, "x" * 50_000]
    rows = [(i, t, None if i == 0 else "en", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string")
    got = {r.id: (r.part, "".join(f for f in "ABCDE" if r[f])) for r in audit.text_verdicts(df).collect()}
    assert got == {0: ("", "A"), 1: ("en", "AE"), 2: ("en", "ACD"), 3: ("en", "B"), 4: ("en", ""), 5: ("en", "BE"), 6: ("en", "A")}
    assert audit.text_verdicts(df.limit(0)).isEmpty()
