"""Column functions shared by the jobs and reports.

Every function here returns a Spark ``Column`` built from built-in SQL
expressions, so it runs inside whole-stage code generation and never
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as removed by a byte-wise strip: space, tab, line feed,
# carriage return, vertical tab and form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# Longest stored title and review text, in characters.
MAX_TITLE_CHARS = 255
MAX_TEXT_CHARS = 511

# Metric type names used by the two metric tables.
KEY_PHRASES = "key_phrases"
TOPIC_ANALYSIS = "topic_analysis"

PHRASES_SCHEMA = "struct<phrases: array<struct<phrase: string, score: double, sentence: string>>>"
# A JSON array of strings and nothing else, with possessive repeats.
STRING_ARRAY = r'^\s*\[\s*(?:"(?:[^"\\]|\\.)*+"\s*(?:,\s*"(?:[^"\\]|\\.)*+"\s*)*+)?\]\s*$'
TOPICS_SCHEMA = "array<string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (Spark's ``trim`` only drops spaces)."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def file_name_of(url: Column | str) -> Column:
    """File name of a download address: the text after the last '/', stripped."""
    return strip_ascii(F.substring_index(strip_ascii(url), "/", -1))


def category_of(file_name: Column | str) -> Column:
    """Product category of a dump file: its name up to the first dot, case kept."""
    return F.substring_index(_col(file_name), ".", 1)


def review_text(headline: Column | str, body: Column | str, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """Headline and body joined by one space, cut to ``max_chars`` characters.

    Null when either part is missing.
    """
    joined = F.concat(_col(headline), F.lit(" "), _col(body))
    return F.substring(joined, 1, max_chars)


def cut_title(title: Column | str, max_chars: int = MAX_TITLE_CHARS) -> Column:
    return F.substring(_col(title), 1, max_chars)


def helpfulness_ratio(votes: Column | str) -> Column:
    """``'a/b'`` votes to a / b; 0 when a or b is not an integer, b is 0 or the text is missing.

    Only the first two '/'-separated parts count, and nothing is clamped, so
    ``'5/4'`` gives 1.25 and ``'1/2/9'`` gives 0.5.
    """
    parts = F.split(_col(votes), "/")
    a = _int_text(F.try_element_at(parts, F.lit(1)))
    b = _int_text(F.try_element_at(parts, F.lit(2)))
    ratio = F.try_divide(a.cast("double"), b.cast("double"))
    return F.coalesce(F.when(b != 0, ratio), F.lit(0.0))


def _int_text(part: Column) -> Column:
    """An optionally signed run of ASCII digits, surrounding white space allowed, as a long."""
    txt = F.trim(part)
    return F.when(txt.rlike(r"^[+-]?[0-9]+$"), txt.try_cast("bigint"))


def rating_of(score: Column | str) -> Column:
    """Review score text read as a double; null when it is not a number."""
    txt = strip_ascii(score)
    return F.when(txt.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), txt.try_cast("double"))


def phrases_json(phrases: Column | str) -> Column:
    """Key-phrase payload: ``{"phrases": [{"phrase", "score", "sentence"}, ...]}``."""
    return F.to_json(F.struct(_col(phrases).alias("phrases")))


def topics_json(phrases: Column | str) -> Column:
    """Topic payload: a bare JSON array of phrase strings."""
    return F.to_json(_col(phrases))


def parse_topics(metric: Column | str) -> Column:
    """Decode a topic payload into ``array<string>``; null unless the whole text is one array of strings."""
    return F.when(_col(metric).rlike(STRING_ARRAY), F.from_json(_col(metric), TOPICS_SCHEMA))


def parse_phrases(metric: Column | str) -> Column:
    """Decode a key-phrase payload into its ``phrases`` array; null when unparseable."""
    return F.from_json(_col(metric), PHRASES_SCHEMA).getField("phrases")


def lower_category(category: Column | str) -> Column:
    """Categories compare without regard to case ('Books' equals 'books')."""
    return F.lower(_col(category))
