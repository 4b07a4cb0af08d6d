"""Lab unit rules: which units a lab accepts and how each converts.

A conversion is a list of arithmetic steps applied in order, so that floating
point results are exactly those of the written formula (``x * 0.001 /
0.0113122`` is not the same double as ``x / 11.3122``). The same steps convert
the value and both reference limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Conversion:
    """Units sharing one conversion: ``steps`` are ``("*", c)`` or ``("/", c)``."""

    unit_ids: tuple[int, ...]
    steps: tuple[tuple[str, float], ...] = ()

    def apply(self, x: Column) -> Column:
        for op, c in self.steps:
            x = x * F.lit(float(c)) if op == "*" else x / F.lit(float(c))
        return x


def convert(x: Column, unit: Column, conversions: Sequence[Conversion]) -> Column:
    """``x`` in the standard unit, or NULL when the unit is not listed."""
    out = None
    for conv in conversions:
        test = unit.isin(list(conv.unit_ids))
        out = F.when(test, conv.apply(x)) if out is None else out.when(test, conv.apply(x))
    return out


def accepted_units(conversions: Sequence[Conversion]) -> list[int]:
    return sorted({u for c in conversions for u in c.unit_ids})


def is_number(x: Column) -> Column:
    """Not NULL and not NaN."""
    return x.isNotNull() & ~F.isnan(x)


def normalize_units(measurements: DataFrame, conversions: Sequence[Conversion],
                    value_col: str = "value_as_number", unit_col: str = "unit_concept_id",
                    time_col: str = "measurement_datetime") -> DataFrame:
    """``person_id, measurement_datetime, value, range_low, range_high`` in the standard unit.

    Rows in an unlisted or NULL unit are dropped, as are NULL and NaN values.
    Repeated rows stay repeated.
    """
    unit = F.col(unit_col)
    kept = measurements.where(unit.isin(accepted_units(conversions)) & is_number(F.col(value_col)))
    return kept.select(
        "person_id",
        F.col(time_col).alias("measurement_datetime"),
        convert(F.col(value_col), unit, conversions).alias("value"),
        convert(F.col("range_low"), unit, conversions).alias("range_low"),
        convert(F.col("range_high"), unit, conversions).alias("range_high"),
    )
