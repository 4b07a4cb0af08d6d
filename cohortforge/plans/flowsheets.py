"""Flowsheet extract: JSON flowsheet observations and ordinary observations in one shape.

Flowsheet rows (``observation_concept_id`` 2000006253) hold a JSON document
``{"values": [{"source": ..., "value": ...}, ...]}`` in ``value_as_string`` and
another in ``observation_source_value``. A *key* is the ``value`` of an element
with that ``source``. Every observation yields at least one row: a missing key
or unparsable JSON gives NULL, and a key present n times multiplies the row.

Each JSON column is parsed once, per row, inside the scan stage; the only join
is to a lookup of concept names, built from the distinct concepts the table
uses and broadcast when it is proven small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.text import is_plain_decimal, plain_number_text
from cohortforge.operators.concepts import concept_name_lookup, small_lookup
from cohortforge.operators.units import Conversion

FLOWSHEET_CONCEPT_ID = 2000006253
# Keys of the flowsheet JSON documents.
MEAS_VALUE_KEY = "ip_flwsht_meas.meas_value"
DISPLAY_NAME_KEY = "ip_flo_gp_data.disp_name"
UNITS_KEY = "ip_flo_gp_data.units"
SOURCE_DISPLAY_NAME_KEY = "ip_flt_data.display_name"

VALUES_SCHEMA = "struct<values: array<struct<source: string, value: string>>>"
EXTRACT_COLUMNS = ("observation_id", "person_id", "observation_datetime", "source_display_name", "display_name",
                   "meas_value", "units")
# A name lookup too large to broadcast is joined in so many copies, as most unmapped rows share concept 0.
NAME_COPIES = 32
# Rows that need no concept name join on a spread of negative keys, which match
# no concept, instead of one NULL key that would land in a single partition.
_SPREAD = 4096


def key_values(parsed: Column, key: str) -> Column:
    """Array of the values of elements whose source is ``key``; NULL if unparsable."""
    return F.transform(F.filter(parsed["values"], lambda e: e["source"] == F.lit(key)), lambda e: e["value"])


def observation_names(observation: DataFrame, concept: DataFrame) -> DataFrame:
    """``(_name_key, concept_name)`` for the source concepts observations use, broadcast when small."""
    ids = observation.select(F.col("observation_source_concept_id").alias("concept_id"))
    return concept_name_lookup(concept, ids, "_name_key", NAME_COPIES)


def vocabulary_names(concept: DataFrame) -> DataFrame:
    """``(_name_key, concept_name)`` for the whole vocabulary, broadcast only when small.

    Used where the observations are not known in advance, as in a stream.
    """
    return small_lookup(concept.select(F.col("concept_id").alias("_name_key"), "concept_name"), NAME_COPIES)


def extract_flowsheets(observation: DataFrame, concept: DataFrame,
                       flowsheet_concept_id: int = FLOWSHEET_CONCEPT_ID,
                       names: DataFrame | None = None) -> DataFrame:
    """The seven-column extract of every observation row.

    Flowsheet rows take their four text columns from the JSON keys; other rows
    take ``source_display_name`` from ``observation_source_value``,
    ``display_name`` from the concept name of ``observation_source_concept_id``,
    ``meas_value`` from ``value_as_string`` or else ``value_as_number`` as plain
    text (NULL when the observation concept is NULL) and ``units`` from
    ``unit_source_value``. Text is kept exactly. ``names`` is a prepared
    name lookup (see :func:`vocabulary_names`); by default it is built from
    the vocabulary and the observations.

    Each JSON column is parsed once per row. Every row is first reduced to
    four small arrays, one per output column (a single element for ordinary
    rows), and only those narrow rows are unnested, one ``explode_outer`` per
    key, which also turns a missing key into NULL.
    """
    obs = observation.select("observation_id", "person_id", "observation_datetime", "observation_concept_id",
                             "observation_source_concept_id", "observation_source_value", "value_as_string",
                             "value_as_number", "unit_source_value")
    if names is None:
        names = observation_names(obs, concept)
    is_fs = F.coalesce(F.col("observation_concept_id") == F.lit(flowsheet_concept_id), F.lit(False))
    plain = F.when(F.col("observation_concept_id").isNull(), F.lit(None).cast("string")).when(
        F.col("value_as_string").isNotNull(), F.col("value_as_string")).otherwise(
        plain_number_text(F.col("value_as_number")))
    spread = -F.lit(1) - F.pmod(F.xxhash64("observation_id"), F.lit(_SPREAD))
    name_key = F.when(~is_fs & F.col("observation_source_concept_id").isNotNull(),
                      F.col("observation_source_concept_id")).otherwise(spread)
    parsed = obs.select(
        "observation_id", "person_id", "observation_datetime", is_fs.alias("_fs"), name_key.alias("_name_key"),
        F.pmod(F.xxhash64("observation_id"), F.lit(NAME_COPIES)).cast("int").alias("_copy"),
        F.when(is_fs, F.from_json(F.col("value_as_string"), VALUES_SCHEMA)["values"]).alias("_vs"),
        F.when(is_fs, F.from_json(F.col("observation_source_value"), VALUES_SCHEMA)["values"]).alias("_os"),
        F.when(~is_fs, F.col("observation_source_value")).alias("_plain_src"),
        F.when(~is_fs, plain).alias("_plain_meas"),
        F.when(~is_fs, F.col("unit_source_value")).alias("_plain_units"))

    def key_array(col: str, key: str, plain_col: str | None) -> Column:
        picked = F.transform(F.filter(F.col(col), lambda e: e["source"] == F.lit(key)), lambda e: e["value"])
        fallback = F.array(F.col(plain_col)) if plain_col else F.array(F.lit(None).cast("string"))
        return F.when(F.col("_fs"), picked).otherwise(fallback)

    on = [key for key in ("_name_key", "_copy") if key in names.columns]
    arrays = parsed.select(
        "observation_id", "person_id", "observation_datetime", "_fs", *on,
        key_array("_os", SOURCE_DISPLAY_NAME_KEY, "_plain_src").alias("_src"),
        key_array("_vs", DISPLAY_NAME_KEY, None).alias("_disp"),
        key_array("_vs", MEAS_VALUE_KEY, "_plain_meas").alias("_meas"),
        key_array("_vs", UNITS_KEY, "_plain_units").alias("_units"))
    rows = arrays.join(names, on, "left")
    for arr in ("_src", "_disp", "_meas", "_units"):
        rows = rows.select("*", F.explode_outer(arr).alias(arr + "_v")).drop(arr)
    return rows.select(
        "observation_id", "person_id", "observation_datetime",
        F.col("_src_v").alias("source_display_name"),
        F.when(F.col("_fs"), F.col("_disp_v")).otherwise(F.col("concept_name")).alias("display_name"),
        F.col("_meas_v").alias("meas_value"),
        F.col("_units_v").alias("units"),
    )


@dataclass(frozen=True)
class FlowsheetMatch:
    """How a lab is found in the extract: name fragments, exact unit and conversion."""

    names: tuple[str, ...]
    unit: str
    conversion: Conversion = Conversion(())

    def test(self) -> Column:
        name = F.lower(F.col("display_name"))
        named = None
        for n in self.names:
            hit = name.contains(n)
            named = hit if named is None else (named | hit)
        return (F.coalesce(F.lower(F.col("source_display_name")).contains("lab"), F.lit(False))
                & F.coalesce(named, F.lit(False))
                & F.coalesce(F.lower(F.col("units")) == F.lit(self.unit), F.lit(False))
                & is_plain_decimal(F.col("meas_value")))


def flowsheet_lab_values(flowsheets: DataFrame, match: FlowsheetMatch) -> DataFrame:
    """Lab results in the extract as ``person_id, measurement_datetime, value, range_low, range_high``.

    Rows need ``source_display_name`` containing "lab", a matching display
    name, the unit exactly (lower-cased, not trimmed) and a plain decimal value.
    Ranges are NULL, so these rows are never abnormal. Repeats are kept.
    """
    kept = flowsheets.where(match.test())
    x = F.col("meas_value").cast("double")
    return kept.select("person_id", F.col("observation_datetime").alias("measurement_datetime"),
                       match.conversion.apply(x).alias("value"),
                       F.lit(None).cast("double").alias("range_low"), F.lit(None).cast("double").alias("range_high"))


def tagged_flowsheet_values(flowsheets: DataFrame, matches: Sequence[tuple[str, FlowsheetMatch]]) -> DataFrame:
    """Flowsheet lab rows for several labs in one pass, with the lab's ``tag``."""
    tags = F.filter(F.array(*[F.when(m.test(), F.lit(tag)) for tag, m in matches]), lambda x: x.isNotNull())
    rows = flowsheets.select("person_id", "observation_datetime", "meas_value", F.explode(tags).alias("tag"))
    x = F.col("meas_value").cast("double")
    value = None
    for tag, m in matches:
        branch = m.conversion.apply(x)
        value = F.when(F.col("tag") == tag, branch) if value is None else value.when(F.col("tag") == tag, branch)
    return rows.select("person_id", F.col("observation_datetime").alias("measurement_datetime"), "tag",
                       value.alias("value"), F.lit(None).cast("double").alias("range_low"),
                       F.lit(None).cast("double").alias("range_high"))
