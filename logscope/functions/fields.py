"""Splitting delimited text lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(separator: str) -> str:
    """Java regex matching ``separator`` literally."""
    if "\\E" in separator:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + separator + "\\E"


def split_fields(line: Column | str, separator: str) -> Column:
    """Split ``line`` on a literal separator, keeping empty fields.

    Trailing empty fields are kept too (``'a|b|'`` gives three fields), and
    quotes have no special meaning. A NULL line gives NULL.
    """
    return F.split(F.col(line) if isinstance(line, str) else line, _literal_pattern(separator), -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split array; NULL when there are fewer fields."""
    return F.get(parts, index)


def leading_field(line: Column, separator: str, index: int) -> Column:
    """Field 0 or 1 of a delimited line without splitting the whole line.

    Gives the same value as ``field(split_fields(line, separator), index)``
    (field 1 is NULL when the line has no separator) using byte searches
    only, which matters on the largest tables where only the first fields
    are read.
    """
    if index == 0:
        return F.substring_index(line, separator, 1)
    if index == 1:
        second = F.substring_index(F.substring_index(line, separator, 2), separator, -1)
        return F.when(line.contains(separator), second)
    raise ValueError("leading_field supports fields 0 and 1")
