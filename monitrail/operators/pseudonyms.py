"""Pseudonyms: a stable subject number and a secret day offset per lifetime identifier.

The registry is append-only: a known identifier keeps its number and offset forever; unseen ones
are numbered after the registry's highest number and get an offset drawn from a keyed hash, so
reruns and repartitioning never change a pseudonym.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.config import DEFAULT, Params
from monitrail.functions.text import fold
from monitrail.functions.timefn import shift_days
from monitrail.operators.numbering import number_all
from monitrail.schemas import REGISTRY


def registry_candidates(valid_cohort: DataFrame) -> DataFrame:
    """Distinct folded identifiers of the extractable cohort rows.

    ``lifetime_id`` is the least spelling by exact bytes and ``latest_cohort_ts`` the newest
    cohort time among rows with that key.
    """
    return (
        valid_cohort.where(F.col("is_valid"))
        .groupBy(fold("value").alias("id_key"))
        .agg(
            F.min("value").alias("lifetime_id"),
            F.max("cohort_ts").alias("latest_cohort_ts"),
        )
    )


def lookup_pseudonyms(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Each candidate with its registered number and offset, or ``is_new`` when unregistered.

    Matching is whole-value equality on ``id_key``.
    """
    reg = registry.select("id_key", "subject_no", "day_offset")
    return candidates.join(reg, "id_key", "left").withColumn("is_new", F.col("subject_no").isNull())


def assign_subject_numbers(lookup: DataFrame, registry: DataFrame) -> DataFrame:
    """Number new identifiers after the registry's highest number, newest cohort time first.

    Ties go by ``id_key``. Numbering is distributed (see ``number_all``), also when all new identifiers are
    of one day; the highest number is a scalar subquery, so no driver round trip is needed.
    """
    top = registry.select(F.coalesce(F.max("subject_no"), F.lit(0)).cast("long")).scalar()
    new = lookup.where(F.col("is_new")).select("id_key", "lifetime_id", "latest_cohort_ts")
    numbered = number_all(new, [F.col("latest_cohort_ts").desc(), F.col("id_key").asc()])
    return numbered.withColumn("subject_no", top + F.col("position")).drop("position")


def day_offset(id_key: Column | str, secret: Column, lo: int = DEFAULT.offset_lo, hi: int = DEFAULT.offset_hi) -> Column:
    """Secret day offset in ``[lo, hi)`` from a keyed SHA-256 of the identifier.

    The same secret and key always give the same offset, on any partitioning; without the secret
    the offset cannot be derived from the identifier.
    """
    key = F.col(id_key) if isinstance(id_key, str) else id_key
    digest = F.sha2(F.concat(secret, F.unhex(F.lit("00")), F.encode(key, "UTF-8")), 256)
    draw = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return (F.lit(lo) + F.pmod(draw, F.lit(hi - lo))).cast("int")


def extend_registry(
    registry: DataFrame, candidates: DataFrame, secret: Column, p: Params = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Append unseen identifiers to the registry; returns ``(new_rows, whole_registry)``.

    Old rows pass through unchanged; only the new rows need writing to an append-only store.
    """
    lookup = lookup_pseudonyms(candidates, registry)
    numbered = assign_subject_numbers(lookup, registry)
    new_rows = numbered.select(
        "subject_no",
        "id_key",
        "lifetime_id",
        day_offset("id_key", secret, p.offset_lo, p.offset_hi).alias("day_offset"),
    )
    return new_rows, registry.select(*REGISTRY.fieldNames()).unionByName(new_rows)


def patient_subjects(patient_list: DataFrame, registry: DataFrame) -> DataFrame:
    """Each listed patient id with a registered identifier; the least subject number wins."""
    pairs = patient_list.where(F.col("lifetime_id").isNotNull()).select(
        "patient_id", fold("lifetime_id").alias("id_key")
    )
    reg = registry.select("id_key", "subject_no", "day_offset")
    return (
        pairs.join(reg, "id_key")
        .groupBy("patient_id")
        .agg(F.min(F.struct("subject_no", "day_offset")).alias("s"))
        .select("patient_id", "s.subject_no", "s.day_offset")
    )


def pseudonymize(samples: DataFrame, subjects: DataFrame, keep_offset: bool = False) -> DataFrame:
    """Replace ``patient_id`` by ``subject_no``; samples without a registered subject drop.

    ``subjects`` maps ``patient_id`` to ``subject_no`` and ``day_offset``; it is broadcast when
    small, so the sample table is never shuffled for this join.
    """
    joined = samples.join(subjects, "patient_id", "inner")
    cols = [c for c in samples.columns if c != "patient_id"]
    extra = ["day_offset"] if keep_offset else []
    return joined.select("subject_no", *cols, *extra)


def shift_dates(df: DataFrame, columns: list[str], offset_col: str = "day_offset") -> DataFrame:
    """Shift instants by the subject's day offset in whole 24-hour days; intervals are kept."""
    out = df
    for c in columns:
        out = out.withColumn(c, shift_days(c, offset_col))
    return out
