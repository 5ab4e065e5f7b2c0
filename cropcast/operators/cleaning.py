"""Column-set and row-set cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.config import DOMAIN


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def conform(df: DataFrame, rename: Mapping[str, str] | None = None,
            keep: Iterable[str] | None = None, drop: Iterable[str] = (),
            required: Iterable[str] = ()) -> DataFrame:
    """Check required columns, rename, keep those listed that exist, drop others."""
    require_columns(df, required)
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    if keep is not None:
        df = df.select(*[c for c in keep if c in df.columns])
    drop = [c for c in drop if c in df.columns]
    return df.drop(*drop) if drop else df


def drop_empty_columns(df: DataFrame, nan_is_null: bool = True) -> DataFrame:
    """Remove columns that are null (or NaN, when nan_is_null) in every row.

    Each column is probed with a filtered LIMIT 1 job: a column with values
    stops at its first row group, and an all-null column is answered from
    Parquet row-group statistics (the IS NOT NULL filter is pushed down), so
    no job scans the table in full. The probes are independent and are
    submitted together, so the scheduler runs them side by side.
    """
    def has_value(f: T.StructField) -> bool:
        c = F.col(f.name)
        cond = c.isNotNull()
        if nan_is_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
        return bool(df.select(f.name).where(cond).limit(1).take(1))

    fields = df.schema.fields
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(fields)))) as pool:
        found = list(pool.map(has_value, fields))
    return df.select(*[f.name for f, ok in zip(fields, found) if ok])


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Every NaN in a double column becomes null."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles})


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any listed column."""
    return df.na.drop(subset=list(cols))


def filter_entities(df: DataFrame, sites: DataFrame | Iterable[str], col: str = "entity",
                    site_col: str = "entity") -> DataFrame:
    """Exact allow-list: case, accents and Unicode form count.

    A table of sites becomes a left-semi join (the planner broadcasts it
    when its measured size allows); a short list becomes an IN filter.
    """
    if isinstance(sites, DataFrame):
        allowed = sites.select(F.col(site_col).alias("_site")).where(F.col("_site").isNotNull())
        return df.join(allowed, df[col] == allowed["_site"], "left_semi")
    return df.where(F.col(col).isin(list(sites)))


def filter_season_months(df: DataFrame, date_col: str = "obs_date",
                         months: Iterable[int] = DOMAIN.season_months) -> DataFrame:
    return df.where(F.month(F.col(date_col)).isin(list(months)))


def filter_positive_area(df: DataFrame, col: str = "area_ha") -> DataFrame:
    return df.where(F.col(col) > 0)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in ex]
