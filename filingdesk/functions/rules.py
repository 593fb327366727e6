"""Row-level data-quality rules of the filing tables.

Each rule is a predicate that is true when a row *fails*.  The pattern rules let NULL pass (a NULL
value is the not-null rule's business), and patterns are anchored with ``\\A`` and ``\\z`` because
Java's ``$`` also matches before a final newline.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.functions.clock import ntz
from filingdesk.schema import FILING_COLUMNS

# One or more ASCII digits, nothing else.
DIGITS = r"\A[0-9]+\z"
# Exactly eight ASCII digits (a yyyyMMdd date; the calendar is not checked).
EIGHT_DIGITS = r"\A[0-9]{8}\z"
# Every filing path in the archive starts with this, case-sensitively.
FILENAME_PREFIX = "edgar/data/"


def is_blank(c: Column) -> Column:
    """Empty after removing leading and trailing U+0020 spaces (Spark's trim); NULL passes."""
    return F.trim(c) == ""


def not_digits(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(DIGITS)


def not_eight_digits(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(EIGHT_DIGITS)


def lacks_prefix(c: Column) -> Column:
    return c.isNotNull() & ~c.startswith(FILENAME_PREFIX)


@dataclass(frozen=True)
class RowRule:
    """A named rule on one column: ``fails(now)`` is true for a failing row."""

    check: str
    column: str
    fails: Callable[[Column], Column]

    @property
    def label(self) -> str:
        return f"{self.check}:{self.column}" if self.check in ("not_null", "not_blank") else self.check


def _rule(check: str, column: str, test: Callable[[Column], Column]) -> RowRule:
    return RowRule(check, column, lambda now, c=column: test(F.col(c)))


NOT_NULL_RULES = [_rule("not_null", c, lambda x: x.isNull()) for c in FILING_COLUMNS]

# The row-level rules declared on staging, other than not-null, in reporting order.
FORMAT_RULES = [
    _rule("cik_digits", "cik", not_digits),
    _rule("date_filed_format", "date_filed", not_eight_digits),
    _rule("filename_prefix", "filename", lacks_prefix),
    _rule("index_date_format", "index_file_date", not_eight_digits),
]

BLANK_RULES = [_rule("not_blank", c, is_blank) for c in ("company_name", "form_type")]

NOT_FUTURE_RULE = RowRule("not_future", "loaded_at", lambda now: F.col("loaded_at") > now)


def staging_row_rules() -> list[RowRule]:
    """Rules checked on every staging row, in the order used to list a row's broken rules."""
    return [
        *NOT_NULL_RULES,
        *BLANK_RULES,
        FORMAT_RULES[0],
        FORMAT_RULES[1],
        FORMAT_RULES[2],
        NOT_FUTURE_RULE,
        FORMAT_RULES[3],
    ]


def clock(now: dt.datetime | str | Column) -> Column:
    return now if isinstance(now, Column) else ntz(now)
