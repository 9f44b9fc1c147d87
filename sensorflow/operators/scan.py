"""Order-dependent computations that stay parallel when one key is hot.

A running result per key (the previous value, a running count or sum) is
naturally a window function partitioned by the key, which puts every row of a
key on one task.  When one sensor or word holds a third of all rows, that task
holds a third of the data.

These helpers cut the order column into ranges of about a given number of rows,
however unevenly its values lie.  Each result is computed
locally per ``(key, range)`` with a window function, and the contribution of
earlier ranges of the same key is carried in from a summary table with one row
per ``(key, range)``.  A hot key is therefore spread over all ranges, and only the
small summary is scanned per key.  The plan is the same for every table size.

Global prefixes (no key, e.g. the watermark over all sensors) work the same way,
with one summary row per range.

Keys passed to these helpers must be non-null: rows with null keys are
filtered by every operator before it scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
CHUNK_ROWS_CONF = "sensorflow.scan.chunkRows"
DEFAULT_CHUNK_ROWS = 2_000_000


#: Shares of the rows at which ranges may be cut: even steps, and finer ones towards both
#: ends, so that a few far-off values share a range with few others.
_TAIL = [2.0 ** -k for k in range(7, 17)]
CUTS = sorted([*_TAIL, *[k / 64 for k in range(1, 64)], *[1 - share for share in _TAIL]])


@dataclass(frozen=True)
class Chunking:
    """Ranges of one order column.

    ``parts`` are stretches of the column: where each starts, the width of its ranges and the
    number of its first range.  The range is a non-decreasing function of the order value, so
    every row of an earlier range precedes every row of a later one.
    """

    order_col: str
    parts: tuple[tuple[float, float, int], ...] = ((0.0, 1.0, 0),)

    def part(self, keys: list[str]) -> list[str]:
        """Partition columns for per-key work: the keys and the range."""
        return [*keys, CHUNK]

    @staticmethod
    def plan(df: DataFrame, order_col: str, rows_per_chunk: int | None = None) -> "Chunking":
        """Choose the ranges in one pass over the order column (Parquet reads only that).

        The pass finds quantiles of the column.  A stretch between two of them holds at
        least the rows of one range, and is cut into ranges of one width if it holds more.
        """
        rows = max(rows_per_chunk or int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS))), 1)
        x = F.nanvl(F.col(order_col).cast("double"), F.lit(None).cast("double"))
        n, low, high, cuts = df.agg(F.count(x), F.min(x), F.max(x), F.percentile_approx(x, CUTS, 100_000)).first()
        if not n:
            return Chunking(order_col)
        parts, start, below, first = [], low, 0.0, 0
        for share, cut in [*zip(CUTS, cuts), (1.0, high)]:
            last = share == 1.0
            if not last and (cut <= start or (share - below) * n < rows or (1 - share) * n < rows):
                continue
            ranges = max(round((share - below) * n / rows), 1)
            parts.append((start, max((cut - start) / ranges, 1e-6) * (1 + 1e-9), first))
            start, below, first = cut, share, first + ranges
        return Chunking(order_col, tuple(parts))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the column ``_chunk``."""
        x = F.col(self.order_col).cast("double")

        def search(parts: tuple[tuple[float, float, int], ...]) -> Column:
            if len(parts) == 1:
                start, width, first = parts[0]
                return F.floor((x - start) / width) + first
            middle = len(parts) // 2
            return F.when(x < parts[middle][0], search(parts[:middle])).otherwise(search(parts[middle:]))

        return df.withColumn(CHUNK, search(self.parts))


def chunked(df: DataFrame, order_col: str, rows_per_chunk: int | None = None,
            plan_from: DataFrame | None = None) -> tuple[DataFrame, Chunking]:
    """Plan chunks on ``plan_from`` (default ``df``) and add ``_chunk`` to ``df``."""
    chunking = Chunking.plan(plan_from if plan_from is not None else df, order_col, rows_per_chunk)
    return chunking.apply(df), chunking


def cluster_distinct(df: DataFrame, keys: list[str], chunking: Chunking) -> DataFrame:
    """Hash-partition by the keys and chunk and drop repeated rows.

    Copies of a row share its key and chunk, so deduplicating inside that
    partitioning costs no second shuffle, and the windows that follow reuse it.
    Copies agree in every column, so rows are compared whole, without a sort.
    """
    return df.repartition(*chunking.part(keys)).distinct()


def keyed_running_sums(df: DataFrame, keys: list[str], order: list[str | Column],
                       sums: dict[str, Column], chunking: Chunking, before: str | None = None,
                       start: DataFrame | None = None) -> DataFrame:
    """Add one column per ``sums`` entry: the sum of the expression over the rows
    of the same key up to this row.  With ``before``, also add the sums over the
    earlier rows only, under names with this ending.

    An expression that is null on a row adds nothing; the result is 0 before any
    contribution.  ``order`` must make the order within a key total.  ``start`` may hold
    the sums of earlier data: the keys and one column per ``sums`` entry.
    """
    part = chunking.part(keys)
    frames = {"": Window.currentRow} | ({before: -1} if before else {})
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.select("*", *[F.coalesce(F.sum(e).over(w.rowsBetween(Window.unboundedPreceding, upper)), F.lit(0)).alias(n + end)
                             for end, upper in frames.items() for n, e in sums.items()])
    summary = df.groupBy(*part).agg(*[F.sum(e).alias(f"_tot_{n}") for n, e in sums.items()])
    if start is not None:
        summary = summary.unionByName(start.select(*keys, F.lit(-1).alias(CHUNK), *[F.col(n).alias(f"_tot_{n}") for n in sums]))
    wc = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    wc = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[F.coalesce(F.sum(f"_tot_{n}").over(wc), F.lit(0)).alias(f"_carry_{n}") for n in sums])
    joined = local.join(carry, part, "left")
    for end in frames:
        for n in sums:
            joined = joined.withColumn(n + end, F.col(n + end) + F.coalesce(F.col(f"_carry_{n}"), F.lit(0)))
    return joined.drop(*[f"_carry_{n}" for n in sums])


def keyed_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                   chunking: Chunking, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each column ``c``: its value on the previous row of
    the same key in ``order`` (null on the key's first row)."""
    part = chunking.part(keys)
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols],
                      (F.row_number().over(w) == 1).alias("_first"))
    summary = df.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.struct(*order)).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    carry = summary.select(*part, F.lag("_last").over(wc).alias("_carry"))
    joined = local.join(carry, part, "left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return joined.drop("_first", "_carry")


def global_running_max(df: DataFrame, order: list[str], value: Column, out: str,
                       chunking: Chunking, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows before this one in
    ``order`` (or up to it when ``inclusive``), over the whole table."""
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*chunking.part([])).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = df.withColumn(out, F.max(value).over(w))
    summary = df.groupBy(CHUNK).agg(F.max(value).alias("_m"))
    carry = summary.select(
        CHUNK, F.max("_m").over(Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    joined = local.join(carry, [CHUNK], "left")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")
