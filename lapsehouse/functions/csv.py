"""Splitting delimited text lines into fields inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comma and the field after it: enclosed in double quotes, or all up to the
#: next comma. Nothing is read twice, so very long lines take linear time.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Fields of a comma-separated line as an array of strings.

    A field enclosed in double quotes may hold commas and doubled quotes;
    its enclosing quotes are removed and each doubled quote becomes one.
    Other text is kept as it is, spaces and stray quotes included.
    """
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD)), _unquote)


def delimited_fields(line: Column, sep: str = "|") -> Column:
    """Fields of a line split on a single-character separator, without quoting."""
    return F.split(line, "\\" + sep if sep in r"|.^$*+?()[]{}\\" else sep, -1)
