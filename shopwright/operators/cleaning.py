"""Row-level cleaning steps: projection to a target shape, null filters, defaults, dedupe."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to fit a target: ``[(name, spark_type), ...]``.

    Columns not listed are dropped; listed columns missing from ``df`` raise.
    """
    items = list(columns.items()) if isinstance(columns, Mapping) else list(columns)
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in items])


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    cond: Column | None = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or, for floating columns, NaN) in any column or any of ``subset``.

    Written as plain ``IS NOT NULL`` tests so the filter is pushed into the Parquet scan,
    where row groups without the needed values are skipped.
    """
    names = list(subset) if subset else df.columns
    types = dict(df.dtypes)
    cond: Column | None = None
    for c in names:
        term = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            term = term & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each named column by its constant."""
    out = df
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))
    return out


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (nulls equal nulls); differing rows under one id stay."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` (null counting as a value): the first by ``order_by``.

    Ordering is ascending with nulls last on every ``order_by`` column. Implemented as an
    aggregate (minimum of a struct that puts a null flag before each value) rather than a
    window, so duplicates are combined map-side before the shuffle and no group is ever
    sorted as a whole. Remaining columns ride along in the struct; rows that tie on every
    ordering column are identical in their output, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    parts: list[Column] = []
    for i, c in enumerate(order_by):
        parts.append(F.col(c).isNull().alias(f"__null{i}"))
        parts.append(F.col(c).alias(f"__v{i}"))
    for j, c in enumerate(rest):
        parts.append(F.col(c).alias(f"__r{j}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__best"))
    picked = {c: F.col(f"__best.__v{i}") for i, c in enumerate(order_by)}
    picked.update({c: F.col(f"__best.__r{j}") for j, c in enumerate(rest)})
    return best.select(*[F.col(c) if c in keys else picked[c].alias(c) for c in df.columns])
