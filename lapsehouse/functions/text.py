"""Text normalisation: trimming, product codes, missing-value markers, headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field texts that mean "no value": the empty string and the markers that
#: pandas' CSV reader treats as missing by default.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trimmed_or_null(col: Column) -> Column:
    """Trim leading and trailing spaces; an empty result becomes NULL."""
    t = F.trim(col)
    return F.when(t != F.lit(""), t)


def normalize_code(col: Column) -> Column:
    """Canonical product code: trimmed and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(col))


def nullify_markers(col: Column, markers=MISSING_MARKERS) -> Column:
    """NULL when the text is exactly one of ``markers``; otherwise unchanged."""
    return F.when(~col.isin(*markers), col)


def normalize_header(col: Column) -> Column:
    """Header name as a column name: trimmed, lower-cased, inner spaces to '_'."""
    return F.regexp_replace(F.lower(F.trim(col)), " ", "_")
