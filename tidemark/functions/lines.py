"""Column expressions for tagged, pipe-delimited log lines.

A line is ``table_name|f1|f2|...``.  Fields are URL-encoded UTF-8 with ``+``
for a space.  Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line rules.  strict: lower-case words joined by underscores, then a pipe.
# loose: any ASCII word characters, then a pipe.  Neither allows CR or LF.
# The strict rule has no repeated group: Java's matcher would recurse on a long tag.
STRICT_TAG = r"\A[a-z][a-z_]*[a-z]\|"
LOOSE_TAG = r"\A[A-Za-z0-9_]+\|"
LINE_BREAK = r"[\r\n]"
TRAILING_PIPES = r"\|+\z"

# One percent-escaped character of well-formed UTF-8 (RFC 3629), hex in any
# case.  A field decodes when nothing but these escapes carries a '%'.
UTF8_ESCAPED_CHAR = (
    r"(?i)%[0-7][0-9a-f]"
    r"|%(c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]"
    r"|%e0%[ab][0-9a-f]%[89ab][0-9a-f]"
    r"|%(e[1-9a-c]|e[ef])(%[89ab][0-9a-f]){2}"
    r"|%ed%[89][0-9a-f]%[89ab][0-9a-f]"
    r"|%f0%[9ab][0-9a-f](%[89ab][0-9a-f]){2}"
    r"|%f[1-3](%[89ab][0-9a-f]){3}"
    r"|%f4%8[0-9a-f](%[89ab][0-9a-f]){2}"
)


def strict_line(value: Column) -> Column:
    """True when the line has a strict tag; NULL lines are false."""
    tag = F.substring_index(value, "|", 1)
    joined = tag.contains("_") & ~tag.contains("__")
    return F.coalesce(~value.rlike(LINE_BREAK) & value.rlike(STRICT_TAG) & joined, F.lit(False))


def loose_line(value: Column) -> Column:
    return F.coalesce(~value.rlike(LINE_BREAK) & value.rlike(LOOSE_TAG), F.lit(False))


def has_pipe(value: Column) -> Column:
    return F.coalesce(value.contains("|"), F.lit(False))


def tag_of(value: Column) -> Column:
    """Text before the first pipe."""
    return F.substring_index(value, "|", 1)


def payload_of(value: Column) -> Column:
    """Text after the first pipe, unchanged."""
    return F.substr(value, F.instr(value, "|") + 1)


def payload_fields(value: Column) -> Column:
    """The fields after the tag once trailing pipes are removed; empty array if none."""
    parts = F.split(F.regexp_replace(value, TRAILING_PIPES, ""), r"\|", -1)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))


def decodable(field) -> Column:
    """A field URL-decodes as UTF-8 when every '%' starts a valid escaped character."""
    field = _col(field)
    return ~field.contains("%") | ~F.regexp_replace(field, UTF8_ESCAPED_CHAR, "").contains("%")


def url_decode(field) -> Column:
    """URL-decode (``+`` is a space); only call on fields that are decodable."""
    return F.try_url_decode(_col(field))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
