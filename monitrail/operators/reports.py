"""Data-quality and documentation reports over the warehouse views.

Each report is an aggregate over the whole tables. Where a report needs an as-of lookup (the
metadata version or ward in force at a sample's time) the small side is turned into validity
intervals and broadcast after a size check, so the sample table is scanned once and never
shuffled for the lookup. Consecutive-value reports split each signal's series by day and stitch
the day boundaries together, so no single signal's history has to sit in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.config import DEFAULT
from monitrail.functions.text import fold, squeeze_key
from monitrail.functions.timefn import MICROS_PER_DAY, minutes_between, ts_lit, utc_day
from monitrail.operators.signals import band_defs

FAR_FUTURE = datetime(9999, 1, 1)


# ----- snapshot ingest ------------------------------------------------------------------------

# Columns a view promises are always present; a row missing one goes to quarantine.
REQUIRED_COLUMNS = {
    "patient_state": ("patient_id", "ts"),
    "patient_attribute": ("patient_id", "ts"),
    "patient_list": ("patient_id",),
    "numeric_value": ("patient_id", "ts", "numeric_id", "sequence_number"),
    "numeric_def": ("id", "ts"),
    "wave_sample": ("patient_id", "ts", "wave_id", "sequence_number"),
    "wave_def": ("id", "ts"),
}
ADMIT_STATES = (0, 1, 2)


def failed_rule(table: str, df: DataFrame) -> Column:
    """Name of the first schema rule a row breaks, or NULL when it passes."""
    rule = None
    checks = [(F.col(c).isNull(), f"{c} is null") for c in REQUIRED_COLUMNS[table]]
    if table == "patient_state":
        checks.append((~F.col("admit_state").isin(*ADMIT_STATES) | F.col("admit_state").isNull(), "admit_state not in 0, 1, 2"))
    for cond, name in checks:
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return rule


def validate(table: str, df: DataFrame) -> DataFrame:
    """The table with a ``failed_rule`` column (NULL for accepted rows)."""
    return df.withColumn("failed_rule", failed_rule(table, df))


def ingest_counts(validated: dict[str, DataFrame]) -> DataFrame:
    """Per table: input, accepted and rejected row counts."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(F.col("failed_rule").isNull(), F.lit(1))).alias("accepted_rows"),
            F.count("failed_rule").alias("rejected_rows"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in validated.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_snapshot(table: str, validated: DataFrame, root: str) -> None:
    """Accepted rows partitioned by UTC day (range pruning on time); rejects to quarantine.

    Each snapshot has a folder of its own: a table that is there already is left alone and ends the run, so
    days that have left the source can't stay among newer ones.

    Rows are range-partitioned on (day, ts): a busy day is split over several tasks by time,
    while each task still holds a contiguous time range and so writes files for few days.
    """
    accepted = validated.where(F.col("failed_rule").isNull()).drop("failed_rule")
    writer_df = accepted
    if "ts" in accepted.columns:
        writer_df = accepted.withColumn("day", utc_day("ts")).repartitionByRange("day", "ts")
        writer_df.write.partitionBy("day").parquet(f"{root}/snapshot/{table}")
    else:
        accepted.write.parquet(f"{root}/snapshot/{table}")
    validated.where(F.col("failed_rule").isNotNull()).write.parquet(f"{root}/quarantine/{table}")


# ----- as-of lookups as validity intervals ---------------------------------------------------


def version_intervals(defs: DataFrame, value: Column, first_open: bool) -> DataFrame:
    """One interval per metadata version time: ``[valid_from, valid_to)`` with its ``value``.

    Versions stamped at the same instant collapse to the least value. With ``first_open`` the
    earliest version also covers every time before it (samples older than all metadata).
    """
    per_ts = defs.groupBy("id", "ts").agg(F.min(value).alias("v"))
    w = Window.partitionBy("id").orderBy("ts")
    nxt = F.lead("ts").over(w)
    first = F.row_number().over(w) == 1
    start = F.when(first, ts_lit(datetime(1, 1, 1))).otherwise(F.col("ts")) if first_open else F.col("ts")
    return per_ts.select(
        "id",
        start.alias("valid_from"),
        F.coalesce(nxt, ts_lit(FAR_FUTURE)).alias("valid_to"),
        "v",
    )


def as_of_label(samples: DataFrame, defs: DataFrame, signal_col: str, value: Column, first_open: bool) -> DataFrame:
    """Samples with ``v``: the value of the metadata version in force at the sample's time."""
    iv = version_intervals(defs, value, first_open)
    cond = (
        (samples[signal_col] == iv["id"])
        & (samples["ts"] >= iv["valid_from"])
        & (samples["ts"] < iv["valid_to"])
    )
    return samples.join(iv, cond, "left").drop("id", "valid_from", "valid_to")


def earliest_value(defs: DataFrame, value: Column) -> DataFrame:
    """Per signal id: the value of its earliest version (least value among tied versions)."""
    first = defs.groupBy("id").agg(F.min(F.struct(F.col("ts"), value.alias("v"))).alias("f"))
    return first.select("id", F.col("f.v").alias("v"))


# ----- reports --------------------------------------------------------------------------------


def signal_coverage(samples: DataFrame, defs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject and label: readings, non-null readings and their time range.

    ``subjects`` maps ``patient_id`` to ``subject_no``.
    """
    mine = samples.join(subjects.select("patient_id", "subject_no"), "patient_id")
    labelled = as_of_label(mine, defs, "numeric_id", F.col("label"), first_open=True)
    return labelled.groupBy("subject_no", F.col("v").alias("label")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("non_null"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sample_gaps(samples: DataFrame, signal_col: str, threshold_minutes: int = DEFAULT.gap_minutes) -> DataFrame:
    """Gaps longer than the threshold between consecutive distinct sample times of a signal.

    Times are split by UTC day: gaps inside a day come from a per-day window, gaps across days
    from a window over the per-day first and last times, which is a few rows per signal and day.
    """
    key = ["patient_id", signal_col]
    times = samples.select(*key, "ts").distinct().withColumn("_day", F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)))
    within = Window.partitionBy(*key, "_day").orderBy("ts")
    inner = times.select(*key, F.lag("ts").over(within).alias("gap_start"), F.col("ts").alias("gap_end"))
    days = times.groupBy(*key, "_day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    across = Window.partitionBy(*key).orderBy("_day")
    outer = days.select(*key, F.lag("last").over(across).alias("gap_start"), F.col("first").alias("gap_end"))
    gaps = inner.unionByName(outer).where(F.col("gap_start").isNotNull())
    minutes = minutes_between("gap_end", "gap_start")
    return gaps.select(*key, "gap_start", "gap_end", minutes.alias("minutes")).where(
        F.col("minutes") > F.lit(float(threshold_minutes))
    )


def duplicate_keys(samples: DataFrame, signal_col: str, payload: str, source: str) -> DataFrame:
    """Sample keys found in two or more rows, and whether those rows are identical.

    Binary payloads are compared by their SHA-256, so blocks of samples aren't shuffled.
    """
    if samples.schema[payload].dataType == T.BinaryType():
        samples = samples.withColumn(payload, F.unhex(F.sha2(payload, 256)))
    key = ["patient_id", signal_col, "ts", "sequence_number"]
    same_payload = F.when(
        F.count(payload) == 0, F.lit(True)
    ).otherwise(
        (F.count(payload) == F.count(F.lit(1))) & (F.min(payload) == F.max(payload))
    )
    return (
        samples.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), same_payload.alias("identical"))
        .where(F.col("copies") >= 2)
        .select(
            F.lit(source).alias("source"), "patient_id", F.col(signal_col).alias("signal_id"), "ts",
            "sequence_number", "copies", "identical",
        )
    )


def metadata_overlap(defs: DataFrame, start: datetime, end: datetime, slack_hours: int) -> DataFrame:
    """Signals with two or more metadata versions in one export band."""
    return (
        band_defs(defs, start, end, slack_hours)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("label").alias("labels"))
        .where(F.col("versions") >= 2)
    )


def limit_intervals(defs: DataFrame) -> DataFrame:
    """Alarm limits in force from each version time; tied versions that disagree give none."""
    per_ts = defs.groupBy("id", "ts").agg(
        F.size(F.collect_set(F.struct("lower_limit", "upper_limit"))).alias("_n"),
        F.first("lower_limit").alias("lower_limit"),
        F.first("upper_limit").alias("upper_limit"),
    )
    w = Window.partitionBy("id").orderBy("ts")
    return per_ts.select(
        "id",
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(w), ts_lit(FAR_FUTURE)).alias("valid_to"),
        (F.col("_n") == 1).alias("agreed"),
        "lower_limit",
        "upper_limit",
    )


def out_of_limit(samples: DataFrame, defs: DataFrame) -> DataFrame:
    """Per signal: readings matched to an agreed version in force, and those below or above."""
    iv = limit_intervals(defs)
    vals = samples.where(F.col("value").isNotNull())
    cond = (vals["numeric_id"] == iv["id"]) & (vals["ts"] >= iv["valid_from"]) & (vals["ts"] < iv["valid_to"])
    matched = vals.join(iv, cond, "inner").where(F.col("agreed"))
    return matched.groupBy("numeric_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count(F.when(F.col("value") < F.col("lower_limit"), F.lit(1))).alias("below"),
        F.count(F.when(F.col("value") > F.col("upper_limit"), F.lit(1))).alias("above"),
    )


def wave_block_profile(blocks: DataFrame, defs: DataFrame, cell_limit: int = DEFAULT.text_cell_limit) -> DataFrame:
    """Per label: blocks, NULL and empty blocks, blocks a text cell would have cut, largest size."""
    labels = earliest_value(defs, F.col("label"))
    joined = blocks.join(labels, blocks["wave_id"] == labels["id"], "left")
    n = F.length("wave_samples")
    max_bytes = (cell_limit - 2) // 2
    return joined.groupBy(F.col("v").alias("label")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("wave_samples").isNull(), F.lit(1))).alias("null_blocks"),
        F.count(F.when(n == 0, F.lit(1))).alias("empty_blocks"),
        F.count(F.when(n > max_bytes, F.lit(1))).alias("over_limit"),
        F.max(n).cast("int").alias("max_bytes"),
    )


def identifier_variants(ids: DataFrame, patient_list: DataFrame) -> DataFrame:
    """Lifetime ids typed in several spellings across attribute rows and the patient list."""
    spellings = ids.select(F.col("value").alias("s")).unionByName(
        patient_list.where(F.col("lifetime_id").isNotNull()).select(F.col("lifetime_id").alias("s"))
    )
    return (
        spellings.groupBy(squeeze_key("s").alias("key"))
        .agg(F.countDistinct("s").alias("spellings"), F.countDistinct(fold("s")).alias("fold_keys"))
        .where(F.col("spellings") >= 2)
    )


def state_periods(state: DataFrame) -> DataFrame:
    """Per patient and distinct state time: the time of the next state change (or NULL)."""
    times = state.select("patient_id", "ts").distinct()
    w = Window.partitionBy("patient_id").orderBy("ts")
    return times.withColumn("next_ts", F.lead("ts").over(w))


def ward_census(state: DataFrame, first_day: datetime, last_day: datetime) -> DataFrame:
    """Admitted patients per ward and UTC day, taking each patient's state as of the day's end.

    The state rows at a time stay in force until the patient's next state time, so each admitted
    row expands to the days whose end lies in that period: at most one row per patient and day.
    """
    periods = state_periods(state)
    rows = state.where((F.col("admit_state") == 1) & F.col("clinical_unit").isNotNull()).join(
        periods, ["patient_id", "ts"]
    )
    d0 = F.to_date(F.lit(first_day.strftime("%Y-%m-%d")))
    d1 = F.to_date(F.lit(last_day.strftime("%Y-%m-%d")))
    # Day D counts when ts <= end of D < next_ts, that is day(ts) <= D <= day(next_ts) - 1.
    first = F.greatest(utc_day("ts"), d0)
    until = F.when(F.col("next_ts").isNull(), d1).otherwise(F.date_sub(utc_day("next_ts"), 1))
    last = F.least(until, d1)
    days = rows.where(first <= last).select(
        "patient_id", fold("clinical_unit").alias("ward"), F.explode(F.sequence(first, last)).alias("day")
    )
    return days.groupBy("day", "ward").agg(F.countDistinct("patient_id").alias("patients"))


def ward_at_sample(samples: DataFrame, state: DataFrame) -> DataFrame:
    """Samples with the folded ward of their patient's latest state row at or before the sample."""
    per_ts = state.groupBy("patient_id", "ts").agg(F.min(fold("clinical_unit")).alias("ward"))
    w = Window.partitionBy("patient_id").orderBy("ts")
    iv = per_ts.select(
        F.col("patient_id").alias("_pid"),
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(w), ts_lit(FAR_FUTURE)).alias("valid_to"),
        "ward",
    )
    cond = (samples["patient_id"] == iv["_pid"]) & (samples["ts"] >= iv["valid_from"]) & (samples["ts"] < iv["valid_to"])
    return samples.join(iv, cond, "left").drop("_pid", "valid_from", "valid_to")


def distinct_patients_per_ward(samples: DataFrame, state: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients with readings per ward and UTC day (HyperLogLog++).

    Sketches are built map-side and merged after the shuffle, so a hot patient costs nothing.
    """
    with_ward = ward_at_sample(samples.select("patient_id", "ts"), state)
    return with_ward.groupBy(utc_day("ts").alias("day"), "ward").agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients")
    )


def value_quantiles(samples: DataFrame, defs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of readings per label of the earliest version."""
    labels = earliest_value(defs, F.col("label"))
    vals = samples.where(F.col("value").isNotNull())
    joined = vals.join(labels, vals["numeric_id"] == labels["id"], "inner")
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return joined.groupBy(F.col("v").alias("label")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "label", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")
    )

