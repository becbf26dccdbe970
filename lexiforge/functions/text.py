"""Character classes, regular expressions and column helpers for dictionary text.

Three notions of whitespace are in use, each fixed by the jobs' rules:

* token separators (prefix job, tokenizer): space, TAB, LF, CR, FF;
* heading whitespace (segmentation): those five plus vertical tab;
* keyword-file separators: Java's ``Character.isWhitespace`` set, i.e. Unicode
  space separators except the no-break spaces, plus TAB, LF, VT, FF, CR,
  U+001C to U+001F, U+2028 and U+2029.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the prefix job and tokenizer.
TOKEN_SEPARATORS = " \t\n\r\f"
# Whitespace around headings and around definitions.
HEADING_WHITESPACE = " \t\n\x0b\f\r"

TOKEN_PATTERN = r"[^ \t\n\r\f]+"
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
# A headword: 2 to 20 capitals A-Z bounded by heading whitespace or the text edge.
HEADWORD_PATTERN = r"(?<![^ \t\n\x0B\f\r])[A-Z]{2,20}(?![^ \t\n\x0B\f\r])"
# A whole token that is a headword.
HEADWORD_TOKEN_PATTERN = r"\A[A-Z]{2,20}\z"
# Keyword files split at Java whitespace.
KEYWORD_PATTERN = r"\P{javaWhitespace}+"

BOM = "\ufeff"
REPLACEMENT = "\ufffd"
NBSP = "\u00a0"


def normalize_line_ends(text: Column) -> Column:
    """CR LF becomes LF, then every remaining CR becomes LF."""
    return F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), "\r", "\n")


def strip_leading_bom(text: Column) -> Column:
    """Remove one U+FEFF at the very start of the text."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one character in the text."""
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))).cast("long")


def tokens(text: Column) -> Column:
    """Array of tokens: maximal runs of characters other than space, TAB, LF, CR and FF."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Array of words: maximal runs of characters other than heading whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def headwords(text: Column) -> Column:
    """Headwords of a text, in order."""
    return F.regexp_extract_all(text, F.lit(HEADWORD_PATTERN), 0)


def split_at_headwords(text: Column) -> Column:
    """The text between headwords: one more element than ``headwords``."""
    return F.split(text, HEADWORD_PATTERN, -1)


def trim_heading_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(HEADING_WHITESPACE))


def word_of(token: Column) -> Column:
    """The word in a token: from its first to its last ASCII letter, in ASCII capitals.

    Null where the token has no such letter, or a letter outside ASCII between them.
    """
    core = F.regexp_replace(token, r"\A[^A-Za-z]++|(?<=[A-Za-z])[^A-Za-z]++\z", "")
    word = F.translate(core, ascii_lowercase, ascii_uppercase)
    return F.when((core != "") & ~core.rlike(r"[\p{L}&&[^A-Za-z]]"), word)


def is_headword(text: Column) -> Column:
    return text.rlike(HEADWORD_TOKEN_PATTERN)


def stem_prefix(token: Column, stem: str) -> Column:
    """Text before the first occurrence of ``stem`` when it starts after the first character, else null.

    Matching is literal and case-sensitive; an empty stem never gives a prefix.
    """
    if stem == "":
        return F.lit(None).cast("string")
    return F.when(F.instr(token, stem) > 1, F.substring_index(token, stem, 1))


def cap_utf8_bytes(text: Column, max_bytes: int) -> Column:
    """First ``max_bytes`` UTF-8 bytes of the text; a split character becomes one U+FFFD."""
    return F.when(
        F.octet_length(text) > max_bytes,
        F.make_valid_utf8(F.substring(text.cast("binary"), 1, int(max_bytes)).cast("string")),
    ).otherwise(text)
