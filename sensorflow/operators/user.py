"""User-supplied functions: one-to-one maps and predicates, zero-to-many maps,
per-task set-up and tear-down, and mergeable aggregates.

Column expressions run inside the JVM and are always preferred.  A Python
function is applied through Arrow batches (``pandas_udf`` or ``mapInPandas``),
never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnFn = Callable[[Column], Column]


def _as_column(fn: Column | ColumnFn | Callable[[pd.Series], pd.Series], arg: Column,
               return_type: DataType | str | None) -> Column:
    if isinstance(fn, Column):
        return fn
    if return_type is None:
        return fn(arg)
    udf = F.pandas_udf(fn, return_type)
    return udf(arg)


def map_filter(df: DataFrame, source: str, predicate, fn, keep: list[str],
               predicate_is_pandas: bool = False, return_type: DataType | str | None = None,
               out: str = "result") -> DataFrame:
    """Keep rows for which ``predicate`` holds and map ``source`` through ``fn``.

    ``predicate`` and ``fn`` are either functions from a column to a column
    (JVM expressions) or, when ``predicate_is_pandas`` / ``return_type`` are
    given, vectorised functions over pandas Series."""
    arg = F.col(source)
    cond = _as_column(predicate, arg, "boolean" if predicate_is_pandas else None)
    mapped = _as_column(fn, arg, return_type)
    return df.where(cond).select(*keep, mapped.alias(out))


def flat_map(df: DataFrame, source: str, fn, keep: list[str],
             element_type: str | None = None, pos: str = "pos", out: str = "value") -> DataFrame:
    """Apply a zero-to-many function to ``source``: one row per output, numbered.

    ``fn`` returns an array column, or, with ``element_type``, is a vectorised
    function from a pandas Series to a Series of lists."""
    arg = F.col(source)
    arr = fn(arg) if element_type is None else F.pandas_udf(fn, f"array<{element_type}>")(arg)
    return df.select(*keep, F.posexplode(arr).alias(pos, out))


def rich_map(df: DataFrame, fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame], schema: str,
             open_fn: Callable[[int], Any] | None = None,
             close_fn: Callable[[Any, int], None] | None = None) -> DataFrame:
    """Map every partition with per-task set-up and tear-down.

    ``open_fn(task)`` runs once before the task's first batch and its result is
    handed to ``fn(batch, resource, task)``; ``close_fn(resource, task)`` runs
    once after the last batch, also when the task fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        resource = open_fn(task) if open_fn else None
        try:
            for batch in batches:
                yield fn(batch, resource, task)
        finally:
            if close_fn:
                close_fn(resource, task)

    return df.mapInPandas(run, schema)


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut Arrow batches of a partition sorted by ``keys`` so that no group
    is split: each yielded frame holds whole groups only.  Memory stays bounded
    by one batch plus one group."""
    carry: pd.DataFrame | None = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if not len(batch):
            continue
        last = batch[keys].iloc[-1]
        same = ((batch[keys] == last) | (batch[keys].isna() & last.isna())).all(axis=1).to_numpy()
        start = int(same.argmax())
        if start:
            yield batch.iloc[:start]
        carry = batch.iloc[start:].reset_index(drop=True)
    if carry is not None and len(carry):
        yield carry


def apply_windows(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Pass whole groups (windows) of ``keys`` to ``fn``.

    Rows are clustered by ``keys`` and sorted within each task; ``fn`` receives
    frames that contain one or more complete groups, never part of one, and
    returns result rows for them.  One Python call per batch, not per group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(batches, keys):
            out = fn(frame)
            if len(out):
                yield out

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


@dataclass(frozen=True)
class MergeableAggregate:
    """A user aggregate given by an empty accumulator, add, merge and result.

    Accumulators are rows of ``state_schema``.  ``add(rows, keys)`` folds a
    pandas frame of input rows into one accumulator row per key; ``merge(states,
    keys)`` combines accumulator rows per key in any order; ``result(states)``
    turns accumulator rows into output columns of ``result_schema`` (a double
    column that can be null uses object dtype: None for null).  All three
    work on whole frames, so the Python cost is per batch, not per group.
    """

    add: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    result: Callable[[pd.DataFrame], pd.DataFrame]
    state_schema: str
    result_schema: str


def _fields(ddl: str) -> list[tuple[str, str]]:
    return [(f.split()[0].strip("`"), f.split()[1].lower()) for f in (x.strip() for x in ddl.split(","))]


def aggregate_groups(df: DataFrame, keys: list[str], agg: MergeableAggregate) -> DataFrame:
    """Apply ``agg`` per group of ``keys`` in two phases.

    Phase one folds each batch of rows into one accumulator per group without a
    shuffle (``mapInPandas``); phase two shuffles only those accumulators,
    clusters and sorts them by key, and merges whole groups.  A hot group
    therefore sends at most one accumulator per batch across the network, and a
    task holds one batch at a time.  Null keys form groups too."""
    key_fields = [f for f in df.schema.fields if f.name in keys]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    state_names = [n for n, _ in _fields(agg.state_schema)]
    result_fields = _fields(agg.result_schema)
    doubles = [n for n, t in result_fields if t in ("double", "float")]
    # Arrow turns a pandas NaN into null, so each double result travels with a
    # NaN flag and NaN is restored on the JVM side.
    out_schema = ", ".join([key_ddl] + [f"`{n}` {t}" for n, t in result_fields]
                           + [f"`_nan_{n}` boolean" for n in doubles])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield agg.add(batch, keys)[[*keys, *state_names]]

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(batches, keys):
            states = agg.merge(frame, keys)
            res = agg.result(states)
            out = states[keys].reset_index(drop=True)
            for n, _ in result_fields:
                out[n] = res[n].to_numpy()
            for n in doubles:
                out[f"_nan_{n}"] = _nan_flags(res[n])
            yield out

    partials = df.mapInPandas(partial, f"{key_ddl}, {agg.state_schema}")
    merged = (partials.repartition(*keys).sortWithinPartitions(*keys)
              .mapInPandas(final, out_schema))
    restored = [F.when(F.col(f"_nan_{n}"), F.lit(float("nan"))).otherwise(F.col(n)).alias(n)
                if n in doubles else F.col(n) for n, _ in result_fields]
    return merged.select(*keys, *restored)


def _nan_flags(values: pd.Series) -> np.ndarray:
    """True where a result is NaN.  Results that may also be null use object
    dtype (None for null, float NaN for NaN), since float64 cannot tell them apart."""
    if values.dtype == object:
        return np.array([isinstance(v, float) and v != v for v in values], dtype=bool)
    return np.isnan(values.to_numpy(dtype="float64"))


def _count_mean_add(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    # pandas holds both null and NaN as NaN, so nulls arrive flagged separately.
    t = rows["temperature"].to_numpy(dtype="float64")
    present = ~rows["temperature_is_null"].to_numpy(dtype=bool)
    nan = present & np.isnan(t)
    work = rows[keys].assign(_n=present.astype("int64"), _v=np.where(present & ~nan, t, 0.0), _nan=nan)
    g = work.groupby(keys, sort=False, dropna=False)
    return g.agg(rows=("_n", "size"), n=("_n", "sum"), total=("_v", "sum"), has_nan=("_nan", "any")) \
        .reset_index()


def _count_mean_merge(states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    g = states.groupby(keys, sort=False, dropna=False)
    return g.agg(rows=("rows", "sum"), n=("n", "sum"), total=("total", "sum"),
                 has_nan=("has_nan", "any")).reset_index()


def _count_mean_result(states: pd.DataFrame) -> pd.DataFrame:
    n = states["n"].to_numpy(dtype="float64")
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(states["has_nan"].to_numpy(dtype=bool), np.nan, states["total"].to_numpy() / n)
    mean = pd.Series(mean, dtype=object)
    mean[n == 0] = None
    return pd.DataFrame({"cnt": states["rows"].to_numpy(dtype="int64"), "avg_temp": mean})


# Row count plus mean of the non-null temperatures (NaN once a NaN is seen).
# Rows need ``temperature`` and the boolean ``temperature_is_null``.
COUNT_AND_MEAN = MergeableAggregate(
    add=_count_mean_add,
    merge=_count_mean_merge,
    result=_count_mean_result,
    state_schema="rows bigint, n bigint, total double, has_nan boolean",
    result_schema="cnt bigint, avg_temp double",
)
