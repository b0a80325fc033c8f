"""Admissions: which patient id, bed and unit label a subject's exported rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monitrail.functions.text import fold


def admitted_rows(patient_list: DataFrame, state: DataFrame) -> DataFrame:
    """Each listed patient paired with its admitted (state 1) rows; repeats on either side repeat."""
    admitted = state.where(F.col("admit_state") == 1).select("patient_id", "ts", "bed_label", "clinical_unit")
    return patient_list.join(admitted, "patient_id", "inner").select(
        "patient_id",
        "lifetime_id",
        fold("lifetime_id").alias("id_key"),
        "ts",
        "bed_label",
        "clinical_unit",
    )


def admissions(admitted: DataFrame) -> DataFrame:
    """Earliest admitted time per patient, identifier, bed and unit (NULLs form their own group)."""
    return admitted.groupBy("patient_id", "id_key", "bed_label", "clinical_unit").agg(
        F.min("ts").alias("admit_ts")
    )


def pick_admission(adm: DataFrame) -> DataFrame:
    """One admission per identifier: the latest, ties by least patient id, bed and unit.

    An identifier has a handful of admissions, so the per-key window is small.
    """
    w = Window.partitionBy("id_key").orderBy(
        F.col("admit_ts").desc(),
        F.col("patient_id").asc_nulls_first(),
        F.col("bed_label").asc_nulls_first(),
        F.col("clinical_unit").asc_nulls_first(),
    )
    return (
        adm.where(F.col("id_key").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("id_key", "patient_id", "bed_label", "clinical_unit", "admit_ts")
    )


def admission_per_id(patient_list: DataFrame, state: DataFrame) -> DataFrame:
    """The chosen admission of every identifier in the patient list."""
    return pick_admission(admissions(admitted_rows(patient_list, state)))
