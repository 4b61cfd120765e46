"""Typing money held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsehouse.functions.text import MISSING_MARKERS
from lapsehouse.schemas import MONEY

#: Classes of an income text.
VALID, MISSING, MALFORMED = "valid", "missing", "malformed"

#: An optional sign, digits, and optionally a point followed by digits.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
#: Largest number of integer digits (leading zeros aside) a money value may have.
MAX_INTEGER_DIGITS = 12


def money_outcome_and_value(text: Column) -> tuple[Column, Column]:
    """Classify money text as valid, missing or malformed and type it.

    Spaces around the text are ignored. Missing means NULL, empty or a
    missing-value marker. Valid means a plain decimal number with at most
    :data:`MAX_INTEGER_DIGITS` integer digits; its value is rounded half away
    from zero to cents. Everything else (thousands separators, currency
    signs, words, two points, too many digits) is malformed. The value is
    NULL unless the text is valid.
    """
    t = F.trim(text)
    integer_digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9]+)", 1), "^0+", "")
    looks_valid = t.rlike(_NUMBER) & (F.length(integer_digits) <= MAX_INTEGER_DIGITS)
    value = F.when(looks_valid, t.try_cast(MONEY))
    outcome = (
        F.when(text.isNull() | t.isin(*MISSING_MARKERS), F.lit(MISSING))
        .when(value.isNotNull(), F.lit(VALID))
        .otherwise(F.lit(MALFORMED))
    )
    return outcome, value


def parse_money(text: Column) -> Column:
    """The money value of ``text``, NULL unless it is valid."""
    return money_outcome_and_value(text)[1]
