"""Labelled text lines: ``label> text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(text: Column, label: str = "data") -> Column:
    return F.concat(F.lit(f"{label}> "), text)


def write_lines(df: DataFrame, line: str, path: str) -> None:
    """Write one text line per row of column ``line``."""
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
