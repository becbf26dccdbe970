"""How document filters interact: what each one removes, alone and after others, in every order.

``posting_lists`` keeps, for each part of the corpus, filter and range of ids,
the sorted ids that fail the filter.  ``difference_sizes`` merges the lists of
one range, galloping over stretches that only one list holds, and counts the
ids that are in exactly these lists and in no other.  Every union or difference
of lists, and so all that an order of the filters does (``audit_orders``), is a
sum of these counts over the ranges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from itertools import permutations
from math import factorial, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.keywords import constant_rows
from ..session import saved_table

# A range holds two to this power of ids, which bounds the lists that are merged at a time.
RANGE_BITS = 16
# The list of all ids of a part.
EVERY = ""

WORD = r"[^\x20\x09-\x0D]+"


def text_verdicts(docs: DataFrame) -> DataFrame:
    """Which of five filters each document fails: id, part, and the booleans A to E.

    A: fewer than 100 words.  B: fewer than 80 % of the words are different.
    C: more than 10 % of the characters are capitals A-Z.  D: holds one of
    ``#$%&*|``.  E: a document of smaller doc_id has the same text.  A null
    text counts as empty.  ``part`` is the document's lang, empty for null.
    """
    text = docs.select(F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.select("*", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"))
    n_chars = F.char_length("text")
    n_capitals = n_chars - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))
    judged = words.select(
        "id",
        "part",
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * n_capitals.cast("long") > 10 * n_chars).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    judged = saved_table(judged, "filter-verdicts")
    # Joined by id, so that the copies of one text do not meet in one task.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).select("id", "digest", F.lit(False).alias("E"))
    return judged.join(firsts, ["id", "digest"], "left").select("id", "part", *"ABCD", F.coalesce("E", F.lit(True)).alias("E"))


def posting_lists(verdicts: DataFrame, lists: list[str], range_bits: int = RANGE_BITS) -> DataFrame:
    """part, id_range, list, ids: the sorted ids for which the boolean column named ``list`` is true.

    ``verdicts`` has id, part and these columns; null counts as false.  One
    more list, EVERY, holds all ids of the part.  A repeated id counts once,
    under all that any of its rows fails, and rows without id are left out.
    """
    names = F.array(F.lit(EVERY), *[F.when(F.col(c), F.lit(c)) for c in lists])
    rows = verdicts.where(F.col("id").isNotNull()).select(
        "part", F.shiftright("id", range_bits).alias("id_range"), F.explode(F.array_compact(names)).alias("list"), "id"
    )
    return rows.groupBy("part", "id_range", "list").agg(F.array_sort(F.collect_set("id")).alias("ids"))


def difference_sizes(lists: list[list[int]]) -> Counter[int]:
    """For each set of lists, as bits of a number, how many ids are in exactly these.  The lists are sorted, without repeats."""
    sizes: Counter[int] = Counter()
    at = [0] * len(lists)
    first = [ids[0] if ids else inf for ids in lists]
    while (least := min(first)) < inf:
        holders = [i for i, x in enumerate(first) if x == least]
        steps = 1
        if len(holders) == 1:
            i = holders[0]
            steps = gallop(lists[i], at[i], min((x for x in first if x != least), default=inf)) - at[i]
        for i in holders:
            at[i] += steps
            first[i] = lists[i][at[i]] if at[i] < len(lists[i]) else inf
        sizes[sum(1 << i for i in holders)] += steps
    return sizes


def gallop(ids: list[int], start: int, limit: float) -> int:
    """The place of the first id from ``start`` on that is not below ``limit``, found in steps of doubled length."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        step *= 2
    return bisect_left(ids, limit, start + step // 2, min(start + step, len(ids)))


def overlap_sizes(postings: DataFrame, lists: list[str]) -> DataFrame:
    """part and sizes: for each set of lists that some id is in exactly, its bits ``held`` (in the order of ``lists``) and its ``n`` ids."""

    @arrow_udf("array<struct<held:bigint,n:bigint>>")
    def merged(ranges: pa.Array) -> pa.Array:
        out = []
        for ids_of in ranges:
            found = {x["list"]: x["ids"] for x in ids_of.as_py()}
            sizes = difference_sizes([found.get(name, []) for name in [*lists, EVERY]])
            out.append([{"held": held - (1 << len(lists)), "n": n} for held, n in sizes.items()])
        return pa.array(out, pa.list_(pa.struct({"held": pa.int64(), "n": pa.int64()})))

    ranges = postings.groupBy("part", "id_range").agg(F.collect_list(F.struct("list", "ids")).alias("ids_of"))
    sizes = ranges.select("part", F.explode(merged("ids_of")).alias("s")).groupBy("part", "s.held").agg(F.sum("s.n").alias("n"))
    return sizes.groupBy("part").agg(F.collect_list(F.struct("held", "n")).alias("sizes"))


def audit_orders(sizes: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step of it: part, filter_order, step and counts of documents.

    ``sizes`` is as ``overlap_sizes`` gives it for ``filters + marks``.  For the
    step's filter: kept, what is left after it; removed, what it removes here;
    redundant, what fails it but went before; unique_fails, what fails no other
    filter; ``<mark>_lost``, the marked documents removed here; shapley, what
    it removes summed over all orders.  The rows grow with the factorial of the
    number of filters.
    """
    bit = {name: 1 << i for i, name in enumerate([*filters, *marks])}
    every = sum(bit[f] for f in filters)
    steps = [
        {"filter_order": "".join(order), "step": k + 1, "own": bit[f], "earlier": sum(bit[x] for x in order[:k])}
        for order in permutations(filters)
        for k, f in enumerate(order)
    ]
    rows = sizes.select("part", "sizes", F.explode(constant_rows(steps, "filter_order string, step int, own long, earlier long")).alias("s"))
    rows = rows.select("part", "sizes", "s.*")
    own, earlier = F.col("own"), F.col("earlier")

    def total(counts: Callable[[Column], Column], weight: Callable[[Column], Column] = lambda held: F.lit(1)) -> Column:
        return F.aggregate("sizes", F.lit(0).cast("long"), lambda so_far, x: so_far + F.when(counts(x["held"]), x["n"] * weight(x["held"])).otherwise(0))

    def fails(held: Column) -> Column:
        return held.bitwiseAND(own) != 0

    def went_before(held: Column) -> Column:
        return held.bitwiseAND(earlier) != 0

    def removed(held: Column) -> Column:
        return fails(held) & ~went_before(held)

    def orders_led(held: Column) -> Column:
        """In how many orders the filter comes first of those that such a document fails: they share the orders equally."""
        return (F.lit(factorial(len(filters))) / F.bit_count(held.bitwiseAND(F.lit(every)))).cast("long")

    return rows.select(
        "part",
        "filter_order",
        "step",
        total(lambda held: ~fails(held) & ~went_before(held)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda held: fails(held) & went_before(held)).alias("redundant"),
        total(lambda held: held.bitwiseAND(F.lit(every)) == own).alias("unique_fails"),
        *[total(lambda held, m=m: removed(held) & (held.bitwiseAND(F.lit(bit[m])) != 0)).alias(f"{m}_lost") for m in marks],
        total(fails, orders_led).alias("shapley"),
    )
