"""First crossings of lab thresholds within cohort windows.

Each tier is judged on its own: a severe value is also moderate and mild. The
first crossing is the earliest in-window row that passes the tier's test; among
rows at that same time the most extreme value wins (largest for labs that rise,
smallest for labs that fall), then the lowest limit. This is computed as the
minimum of a struct ``(time, tie-break, ...)``, a plain aggregate that Spark
combines partially before its shuffle, so no window function has to hold a
whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.windows import DEFAULT_BUCKET_DAYS, WindowSpec, aggregate_windows

Predicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Tier:
    """A named test on a value ``v`` and, for relative tests, a baseline ``b``."""

    name: str
    test: Predicate


def above(threshold: float, inclusive: bool = False) -> Predicate:
    t = float(threshold)
    return (lambda v, b: v >= F.lit(t)) if inclusive else (lambda v, b: v > F.lit(t))


def below(threshold: float, inclusive: bool = False) -> Predicate:
    t = float(threshold)
    return (lambda v, b: v <= F.lit(t)) if inclusive else (lambda v, b: v < F.lit(t))


def _tiebreak(v: Column, direction: str) -> Column:
    return -v if direction == "max" else v


def first_crossing(test: Column, t: Column, v: Column, direction: str, limit: Column | None = None) -> Column:
    """Aggregate: the struct ``(t, tie, [limit], v)`` of the first row passing ``test``."""
    fields = [t.alias("t"), _tiebreak(v, direction).alias("tie")]
    if limit is not None:
        fields.append(limit.alias("limit"))
    fields.append(v.alias("v"))
    return F.min(F.when(test, F.struct(*fields)))


def crossing_columns(first: Column, prefix: str, with_limit: bool = False,
                     threshold_first: bool = False) -> list[Column]:
    """``<prefix>_measurement``, ``_measurement_datetime``, ``_label`` (and ``_threshold``)."""
    cols = [first["v"].alias(f"{prefix}_measurement"),
            first["t"].alias(f"{prefix}_measurement_datetime")]
    label = first.isNotNull().cast("long").alias(f"{prefix}_label")
    if with_limit:
        threshold = first["limit"].alias(f"{prefix}_threshold")
        cols += [threshold, label] if threshold_first else [label, threshold]
    else:
        cols.append(label)
    return cols


def threshold_onset(cohort: DataFrame, values: DataFrame, tiers: Sequence[Tier], direction: str,
                    spec: WindowSpec = WindowSpec(), time_col: str = "measurement_datetime",
                    value_col: str = "value", bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Per window and tier: value and time of the first crossing, and a 0/1 label."""
    t, v = F.col(time_col), F.col(value_col)
    aggs = [first_crossing(tier.test(v, F.lit(None).cast("double")), t, v, direction).alias(f"_{tier.name}")
            for tier in tiers]
    out = aggregate_windows(cohort, values.select(spec.person, time_col, value_col), time_col, aggs, spec,
                            bucket_days=bucket_days)
    cols = [c for tier in tiers for c in crossing_columns(F.col(f"_{tier.name}"), tier.name)]
    return out.select(*spec.key, *cols)


def abnormal_onset(cohort: DataFrame, values: DataFrame, side: str, spec: WindowSpec = WindowSpec(),
                   time_col: str = "measurement_datetime", value_col: str = "value",
                   bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Per window: the first value beyond its own row's limit, with that limit.

    ``side="high"`` compares with ``range_high``, ``"low"`` with ``range_low``.
    A NULL limit is never abnormal.
    """
    limit_col = "range_high" if side == "high" else "range_low"
    t, v, limit = F.col(time_col), F.col(value_col), F.col(limit_col)
    test = (v > limit) if side == "high" else (v < limit)
    direction = "max" if side == "high" else "min"
    agg = first_crossing(test, t, v, direction, limit).alias("_abnormal")
    out = aggregate_windows(cohort, values.select(spec.person, time_col, value_col, limit_col), time_col,
                            [agg], spec, bucket_days=bucket_days)
    return out.select(*spec.key, *crossing_columns(F.col("_abnormal"), "abnormal", with_limit=True))
