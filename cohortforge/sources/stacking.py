"""Stacking a named collection of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[object, DataFrame], key_names: str | Sequence[str] = "outer_index",
                 drop_keys: bool = False) -> DataFrame:
    """Stack tables by column name, each table's key becoming the leading column(s).

    A tuple key gives one column per part, named by ``key_names``. Columns are
    the union by name in first-seen order; a column a table lacks is NULL.
    Every row is kept, repeats included.
    """
    names = [key_names] if isinstance(key_names, str) else list(key_names)
    out = None
    for key, df in frames.items():
        parts = key if isinstance(key, tuple) else (key,)
        if not drop_keys and len(parts) != len(names):
            raise ValueError(f"key {key!r} has {len(parts)} parts but key_names has {len(names)}")
        tagged = df if drop_keys else df.select(*[F.lit(p).alias(n) for n, p in zip(names, parts)], *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to stack")
    return out
