"""Text functions with Java ``String`` semantics, as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: str | Column, delimiter: str) -> Column:
    """Split on every occurrence of a one-character ``delimiter`` the way Java's
    ``String.split`` does: trailing empty fields are dropped, leading and inner
    ones kept; an empty string gives one empty field and a string of only
    delimiters gives none.  No quoting and no trimming."""
    c = _col(c)
    esc = re.escape(delimiter)
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts: each
    character beyond U+FFFF counts twice."""
    c = _col(c)
    supplementary = F.length(F.regexp_replace(c, "[^\\x{10000}-\\x{10FFFF}]", ""))
    return (F.length(c) + supplementary).cast("int")


def java_trim(c: str | Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (Java ``trim``)."""
    return F.regexp_replace(_col(c), "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
