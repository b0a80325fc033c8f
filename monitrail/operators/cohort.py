"""Cohort selection: which patients a research extraction covers.

The cohort is every patient ever recorded in one of the listed wards who carries a lifetime
identifier and was not discharged as of a cut-off, collapsed to one identity row per patient.
All steps are set operations over the whole patient history (semi, anti and as-of joins, and
grouped aggregates), so one plan serves every patient at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monitrail.config import DEFAULT, Params
from monitrail.functions.text import fold, folded_literals, has_digit, in_folded, text_order_key
from monitrail.functions.timefn import months_before, ts_lit


def identifier_rows(attrs: DataFrame, attribute: str = DEFAULT.id_attribute) -> DataFrame:
    """Attribute rows of the lifetime identifier with a non-empty value.

    Any spelling of the attribute name that folds to ``attribute`` counts; NULL names and NULL or
    empty values drop; values are kept exactly as stored.
    """
    return attrs.where(
        (fold("name") == F.lit(attribute.rstrip(" ").lower())) & (fold("value") != F.lit(""))
    ).select("patient_id", "ts", "name", "value")


def denylisted_identifiers(ids: DataFrame, denylist: Iterable[str] = DEFAULT.denylist) -> DataFrame:
    """Identifier rows removed as test values, counted per patient and exact value."""
    return (
        ids.where(in_folded("value", denylist))
        .groupBy("patient_id", "value")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def drop_denylisted(ids: DataFrame, denylist: Iterable[str] = DEFAULT.denylist) -> DataFrame:
    """Identifier rows whose folded value is not a test value."""
    return ids.where(~fold("value").isin(folded_literals(denylist)))


def collapse_identity(ids: DataFrame) -> DataFrame:
    """One row per patient: earliest time, least name, greatest value, each taken on its own.

    Text is ordered by fold() and then by exact bytes. ``value_count`` counts distinct folded
    values, showing patients who were typed in under several identifiers.
    """
    return ids.groupBy("patient_id").agg(
        F.min("ts").alias("cohort_ts"),
        F.min(text_order_key("name")).getField("v").alias("name"),
        F.max(text_order_key("value")).getField("v").alias("value"),
        F.countDistinct(fold("value")).alias("value_count"),
    )


def ward_members(state: DataFrame, wards: Iterable[str] = DEFAULT.wards) -> DataFrame:
    """Patients ever recorded in one of the wards, with their first and last time there."""
    return (
        state.where(in_folded("clinical_unit", wards))
        .groupBy("patient_id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def state_as_of(state: DataFrame, cutoff: datetime) -> DataFrame:
    """Each patient's state rows at their latest time on or before ``cutoff``, ties kept.

    A patient's history is a few dozen rows, so the per-patient window is small.
    """
    latest = Window.partitionBy("patient_id")
    return (
        state.where(F.col("ts") <= ts_lit(cutoff))
        .withColumn("_latest", F.max("ts").over(latest))
        .where(F.col("ts") == F.col("_latest"))
        .select("patient_id", "ts", "admit_state", "clinical_unit", "bed_label")
    )


def discharge_cutoff(as_of: datetime, months: int = DEFAULT.discharge_months):
    """The discharge cut-off: ``months`` calendar months before ``as_of``."""
    return months_before(as_of, months)


def discharged_at_cutoff(
    state: DataFrame, as_of: datetime = DEFAULT.as_of, months: int = DEFAULT.discharge_months
) -> DataFrame:
    """Patients whose latest state rows at the cut-off include a discharge (state 2).

    The test looks only at the cut-off: a tied admitted row or a later readmission does not help.
    """
    latest = Window.partitionBy("patient_id")
    at_cutoff = (
        state.where(F.col("ts") <= discharge_cutoff(as_of, months))
        .withColumn("_latest", F.max("ts").over(latest))
        .where(F.col("ts") == F.col("_latest"))
    )
    return (
        at_cutoff.where(F.col("admit_state") == 2)
        .groupBy("patient_id")
        .agg(F.max("ts").alias("discharge_ts"))
    )


def first_seen(ids: DataFrame) -> DataFrame:
    """Earliest time each lifetime id (``id_key``) was recorded, over all patient ids."""
    return ids.groupBy(fold("value").alias("id_key")).agg(
        F.min("ts").alias("first_ts"), F.countDistinct("patient_id").alias("patients")
    )


def build_cohort(attrs: DataFrame, state: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The research cohort, one collapsed identity row per patient.

    Ward membership is a semi join and the discharge test an anti join on patient id, so both
    shuffle only the small patient tables.
    """
    ids = drop_denylisted(identifier_rows(attrs, p.id_attribute), p.denylist)
    members = ward_members(state, p.wards).select("patient_id")
    gone = discharged_at_cutoff(state, p.as_of, p.discharge_months).select("patient_id")
    kept = ids.join(members, "patient_id", "left_semi").join(gone, "patient_id", "left_anti")
    return collapse_identity(kept).select("patient_id", "cohort_ts", "name", "value")


def split_valid_ids(cohort: DataFrame, pattern: str = DEFAULT.id_pattern) -> DataFrame:
    """Mark cohort identifiers that can be extracted (by default: containing a digit).

    The test runs on the collapsed value, after grouping.
    """
    return cohort.withColumn("is_valid", F.coalesce(has_digit("value", pattern), F.lit(False)))


def folded_allowlist(allowlist: DataFrame) -> DataFrame:
    """Approved keys with the number of allowlist rows behind each; NULL rows match nothing."""
    return (
        allowlist.where(F.col("lifetime_id").isNotNull())
        .groupBy(fold("lifetime_id").alias("id_key"))
        .agg(F.count(F.lit(1)).alias("approved"))
    )


def consented_patients(attrs: DataFrame, samples: DataFrame, allowlist: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One internal patient id per approved lifetime id that has numeric data.

    The allowlist is only read. ``samples`` contributes its distinct patient ids through a semi
    join, so the sample table is scanned for one column and never shuffled whole.
    """
    ids = identifier_rows(attrs, p.id_attribute).select("patient_id", fold("value").alias("id_key"))
    approved = folded_allowlist(allowlist).select("id_key")
    with_data = samples.select("patient_id").distinct()
    return (
        ids.join(approved, "id_key", "left_semi")
        .join(with_data, "patient_id", "left_semi")
        .groupBy("id_key")
        .agg(F.min("patient_id").alias("patient_id"))
    )


def approved_cohort(cohort: DataFrame, samples: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Cohort rows with an approved identifier and numeric data; ``approved`` counts allowlist hits."""
    approved = folded_allowlist(allowlist)
    with_data = samples.select("patient_id").distinct()
    return (
        cohort.withColumn("id_key", fold("value"))
        .join(approved, "id_key", "inner")
        .join(with_data, "patient_id", "left_semi")
        .select("patient_id", "cohort_ts", "name", "value", "approved")
    )
