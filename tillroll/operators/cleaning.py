"""Row- and header-level cleaning operators shared by the three sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.text import normalize_name


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in all (or the given) columns; NULL equals NULL."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows holding a NULL (or NaN) in any of the given columns."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim column names, turn spaces into underscores and lower-case them.

    Two names that collide after normalising are rejected rather than
    silently shadowing each other.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; absent ones are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df
