"""Whitespace stripping and Python-style title case as JVM expressions.

Spark's ``trim`` removes only the ASCII space and ``initcap`` starts a word
only after a space.  Calendar text needs the behaviour of Python's
``str.strip()`` and ``str.title()``: strip every Unicode white-space
character, and start a word after any character that is not cased, so that
"north-south" becomes "North-South" and "o'neil's" becomes "O'Neil'S".
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters stripped from both ends: those with the Unicode White_Space
# property plus the information separators U+001C to U+001F, which Python's
# str.strip() also removes.
WHITESPACE = "".join(
    chr(c)
    for c in (
        *range(0x0009, 0x000E),
        *range(0x001C, 0x0020),
        0x0020,
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# A character with the Unicode Cased property (lower, upper or title case,
# including Other_Lowercase such as the ordinal indicators).
CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
RUNS = f"{CASED}+|{UNCASED}+"

# Characters that casing rules look through when they ask whether a letter
# ends its word: marks, modifiers, apostrophes, full stops and colons.
_LOOKED_THROUGH = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\u00B7\u0387\u055F\u05F4\u2018\u2019\u2024\u2027\uFE13\uFE52\uFE55\uFF07\uFF0E\uFF1A]"
FINAL_SIGMA = rf"(?<={CASED}{_LOOKED_THROUGH}{{0,30}})\u03A3(?!{_LOOKED_THROUGH}*{CASED})"


@lru_cache(maxsize=1)
def _title_exceptions() -> dict[str, str]:
    """Characters whose full title-case mapping differs from their upper case.

    Derived by rule from the Unicode database rather than listed: for most
    characters title case equals upper case, but for instance 'ß' titles to
    'Ss' (upper 'SS') and the digraph 'ǆ' to 'ǅ' (upper 'Ǆ').
    """
    found = {}
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if 0xD800 <= code <= 0xDFFF:
            continue
        if ch.title() != ch.upper():
            found[ch] = ch.title()
    return found


def _title_first(ch: Column) -> Column:
    exceptions = _title_exceptions()
    keys = sorted(exceptions)
    mapping = F.create_map(*[F.lit(x) for k in keys for x in (k, exceptions[k])])
    # The set test is a hash lookup; the map is only searched for the rare hits.
    return F.when(ch.isin(*keys), F.try_element_at(mapping, ch)).otherwise(F.upper(ch))


def _title_run(run: Column) -> Column:
    first = F.substring(run, 1, 1)
    lowered = F.lower(run)
    rest = F.substring(lowered, F.length(F.lower(first)) + 1, F.lit(2**31 - 1))
    return F.when(run.rlike("^" + CASED), F.concat(_title_first(first), rest)).otherwise(run)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of every Unicode kind."""
    return F.btrim(c, F.lit(WHITESPACE))


# A private-use character; followed by a space it marks a word start for
# initcap, followed by U+0001 it stands for itself.
MARK = "\uE000"
ESCAPED_MARK = MARK + "\u0001"
# The position between an uncased character other than a space and a cased one.
WORD_START = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ])(?=" + CASED + ")"


def title_case_by_runs(c: Column) -> Column:
    """Title case computed run by run; exact, slower, kept as a cross-check.

    The text is split into alternating runs of cased and uncased characters;
    each cased run gets its first character in title case and the rest in
    lower case, which is exactly "upper after an uncased character, lower
    after a cased one".  Lower-casing the whole run keeps Greek final sigma
    correct.
    """
    runs = F.regexp_extract_all(c, F.lit(RUNS), 0)
    return F.array_join(F.transform(runs, _title_run), "")


ICU_CASE_MAPPINGS = "spark.sql.icu.caseMappings.enabled"


def _icu_case_mappings() -> bool:
    """Whether the current session uses ICU case mappings (Spark's default)."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return str(spark.conf.get(ICU_CASE_MAPPINGS, "true")).lower() != "false"


def title_case(c: Column) -> Column:
    """Title case as Python's str.title() gives it.

    With ICU case mappings (Spark's default), initcap lower-cases with full
    mappings and title-cases the first letter of each word (so 'ß' becomes
    'Ss'), but it starts words only after a space.  A marked space is
    inserted at every other word start, initcap runs, and the marks are
    removed.  Mark characters already in the text are escaped first and
    restored last.  Whether a capital sigma ends its word is settled before
    any mark can stand between it and the next letter.  A session that turns ICU
    case mappings off gets the run-by-run form, which does not depend on
    them.
    """
    if not _icu_case_mappings():
        return title_case_by_runs(c)
    small = F.replace(F.regexp_replace(c, FINAL_SIGMA, "\u03c2"), F.lit("\u03a3"), F.lit("\u03c3"))
    settled = F.when(F.contains(c, F.lit("\u03a3")), small).otherwise(c)
    escaped = F.replace(settled, F.lit(MARK), F.lit(ESCAPED_MARK))
    marked = F.regexp_replace(escaped, WORD_START, MARK + " ")
    titled = F.replace(F.initcap(marked), F.lit(MARK + " "), F.lit(""))
    return F.replace(titled, F.lit(ESCAPED_MARK), F.lit(MARK))


def standardise(c: Column) -> Column:
    """Strip outer white space, then title-case; null stays null."""
    return title_case(strip_space(c))


def is_blank(c: Column) -> Column:
    """True for non-empty text made only of strippable white space."""
    return (F.length(c) > 0) & (F.length(strip_space(c)) == 0)
