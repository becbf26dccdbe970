"""The nearest known words of words that are not known, by edit distance.

Two words within k edits of each other have a string in common that is left of
each after deleting at most k of its characters.  So the words meet in a join
on these strings, and no word is compared with the whole list.  Words are first
looked up at one edit; only those without a find go on to two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved_table


def without_one(word: Column) -> Column:
    """All strings left of a word after deleting one character."""
    n = F.char_length(word)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.overlay(word, F.lit(""), i, F.lit(1)))).otherwise(F.array().cast("array<string>"))


def deletions(word: Column, most: int) -> Column:
    """Digests of the strings left of a word after deleting up to ``most`` characters, each once."""
    last = every = F.array(word)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        every = F.concat(every, last)
    return F.array_distinct(F.transform(every, lambda rest: F.xxhash64(rest)))


def nearest_words(words: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """word, distance and suggestions, for every word within ``max_edits`` edits of a known one.

    ``words`` and ``known`` have distinct words in their column ``word``, and no
    word is in both.  An edit inserts, deletes or replaces one character.
    ``suggestions`` holds all known words at the least distance, in byte order.
    The strings to meet on grow with the length of a word to the power of
    ``max_edits``; words too long to be near any known one make none.
    """
    longest = known.agg(F.max(F.char_length("word"))).first()[0] or 0
    left = words.select("word").where(F.char_length("word") <= longest + max_edits)
    found = []
    for edits in range(1, max_edits + 1):
        asked = left.select("word", F.explode(deletions(F.col("word"), edits)).alias("rest"))
        offered = known.select(F.col("word").alias("other"), F.explode(deletions(F.col("word"), edits)).alias("rest"))
        # Nearer known words were found before, so these are at exactly this distance.
        near = asked.join(offered, "rest").where(F.levenshtein("word", "other", edits) >= 0)
        near = near.groupBy("word").agg(F.lit(edits).cast("long").alias("distance"), F.array_sort(F.collect_set("other")).alias("suggestions"))
        found.append(saved_table(near, "nearest-words"))
        left = left.join(found[-1], "word", "left_anti")
    none = words.select("word", F.lit(0).cast("long").alias("distance"), F.array("word").alias("suggestions")).limit(0)
    return reduce(DataFrame.unionByName, found, none)
