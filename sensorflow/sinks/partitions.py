"""Tables whose partitions are replaced one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_partitions(df: DataFrame, folder: str, by: str) -> None:
    """Write ``df`` to the table in ``folder``: each value of ``by`` that it holds replaces the
    stored rows with this value; all others stay as they are.

    Rows that are read from the same table have to be written elsewhere first (see
    :func:`sensorflow.session.cut_lineage`)."""
    even = df.hint("rebalance", by)  # few files for each value, and several for a large one
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder)
