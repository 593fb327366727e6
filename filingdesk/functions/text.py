"""Text handling for index files, as native Spark column expressions.

Index files are plain text with pipe-separated fields and no quoting.  The loader's text rules
are those of Python's ``bytes.decode("utf-8", errors="ignore")``, ``str.splitlines()`` and
``str.strip()``; the patterns below reproduce them inside the JVM, so parsing stays in
whole-stage code generation and never crosses into Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true: tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  U+FEFF (byte-order mark) is not among them.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Line boundaries of str.splitlines(): CR LF, LF, CR, VT, FF, U+001C-U+001E, U+0085, U+2028, U+2029.
LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x85\x{2028}\x{2029}]"

# U+FFFD, the replacement character, and its UTF-8 bytes.
REPLACEMENT_CHAR = "\ufffd"
REPLACEMENT_CHAR_UTF8_HEX = "EFBFBD"

# Field separator of an index line.
PIPE = r"\|"

# Applied to bytes read as ISO-8859-1 (one char per byte): group 1 matches a well-formed UTF-8
# sequence, and the second branch matches any other high byte, which lenient decoding drops.
VALID_UTF8 = (
    r"([\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})"
    r"|[\x80-\xFF]"
)

# Header line of a daily index: its first two fields, after trimming and lower-casing.
HEADER_FIRST = "cik"
HEADER_SECOND = "company name"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(content: str | Column) -> Column:
    """True when the bytes are entirely well-formed UTF-8."""
    return F.is_valid_utf8(col_of(content).cast("string"))


def lenient_utf8(content: str | Column) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not part of a valid sequence.

    Valid input (the common case) is cast directly.  Invalid input without a genuine U+FFFD
    (bytes EF BF BD) is repaired by Spark's ``make_valid_utf8``, whose replacement characters are
    then removed.  Only input that also holds genuine U+FFFD characters, which that removal would
    lose, takes the slower pattern route: the bytes are read one char per byte, stray bytes are
    removed by pattern, and the rest is re-encoded and read as UTF-8.
    """
    raw = col_of(content)
    as_text = raw.cast("string")
    repaired = F.replace(F.make_valid_utf8(as_text), F.lit(REPLACEMENT_CHAR), F.lit(""))
    as_latin1 = F.decode(raw, "ISO-8859-1")
    by_pattern = F.encode(F.regexp_replace(as_latin1, VALID_UTF8, "$1"), "ISO-8859-1").cast("string")
    return (
        F.when(is_valid_utf8(raw), as_text)
        .when(~F.contains(raw, F.unhex(F.lit(REPLACEMENT_CHAR_UTF8_HEX))), repaired)
        .otherwise(by_pattern)
    )


def split_lines(text: str | Column) -> Column:
    """Split text into lines like ``str.splitlines()``: breaks removed, no extra line after a
    final break, and no line at all for empty text."""
    parts = F.split(col_of(text), LINE_BREAK, -1)
    n = F.size(parts)
    # Splitting leaves one trailing '' exactly when the text is empty or ends with a break.
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def pipe_parts(line: str | Column) -> Column:
    """Split a line on pipes, keeping at most the first five fields plus one remainder."""
    return F.split(col_of(line), PIPE, 6)


def is_record(parts: Column) -> Column:
    """A line can be a record when it splits into at least five fields (four or more pipes)."""
    return F.size(parts) >= 5


def field(parts: Column, i: int) -> Column:
    """The i-th field (from 0) of a split line, NULL when the line is shorter."""
    return F.get(parts, i)


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_header(parts: Column) -> Column:
    """A header line anywhere in a file: first two fields 'cik' and 'company name', ignoring
    case and surrounding white space.  A byte-order mark is not white space."""
    return (F.lower(unicode_trim(field(parts, 0))) == HEADER_FIRST) & (
        F.lower(unicode_trim(field(parts, 1))) == HEADER_SECOND
    )


def count_pipes(line: str | Column) -> Column:
    """Number of '|' characters in a line."""
    c = col_of(line)
    return F.length(c) - F.length(F.replace(c, F.lit("|"), F.lit("")))
