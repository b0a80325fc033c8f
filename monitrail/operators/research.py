"""Tables that describe a cohort and its recordings: hospital stays, hourly vital signs, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monitrail.functions.text import fold
from monitrail.functions.timefn import grid_index, grid_start, hours_between, shift_days
from monitrail.operators.reports import as_of_label, limit_intervals
from monitrail.session import dealt

ADMITTED, DISCHARGED = 1, 2
# Hours of one signal that are looked at together for limit episodes.
STRETCH_HOURS = 7 * 24


def patient_stays(state: DataFrame) -> DataFrame:
    """Hospital stays from the state log, numbered per patient.

    A stay starts at an admission that is the patient's first or follows a discharge, and ends at the
    next discharge; a stay without one is open. At an instant with both states the discharge counts.
    """
    known = state.where(F.col("ts").isNotNull() & F.col("admit_state").isin(ADMITTED, DISCHARGED))
    instants = known.groupBy("patient_id", "ts").agg(
        F.max("admit_state").alias("_state"),
        F.collect_set(F.when(F.col("admit_state") == ADMITTED, fold("clinical_unit"))).alias("_wards"),
    )
    log = Window.partitionBy("patient_id").orderBy("ts")
    starts = (F.col("_state") == ADMITTED) & (F.coalesce(F.lag("_state").over(log), F.lit(DISCHARGED)) == DISCHARGED)
    numbered = instants.withColumn("_start", starts.cast("int")).withColumn("stay_no", F.sum("_start").over(log).cast("int"))
    stay = Window.partitionBy("patient_id", "stay_no").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.max("_state").over(stay), F.lit(ADMITTED)) == DISCHARGED
    inside = numbered.where("stay_no > 0").withColumn("_ended", ended).where("NOT _ended")
    return (
        inside.select("patient_id", "stay_no", "ts", "_state", F.explode_outer("_wards").alias("_ward"))
        .groupBy("patient_id", "stay_no")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max(F.when(F.col("_state") == DISCHARGED, F.col("ts"))).alias("end_ts"),
            F.countDistinct("_ward").alias("wards"),
        )
        .select("patient_id", "stay_no", "start_ts", "end_ts", hours_between("end_ts", "start_ts").alias("hours"), "wards")
    )


def approved_subjects(subjects: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The subjects whose lifetime id is on the approval list."""
    return subjects.join(allowlist.select(fold("lifetime_id").alias("id_key")), "id_key", "left_semi")


def hourly_vitals(samples: DataFrame, defs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Mean, least and greatest reading per subject, hour and label, with shifted times.

    Exact repeats count once; readings that are null or not finite are left out. ``subjects`` has
    ``patient_id``, ``subject_no`` and ``day_offset``.
    """
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    mine = samples.where(finite).join(subjects.select("patient_id", "subject_no", "day_offset"), "patient_id")
    labelled = as_of_label(mine.distinct(), defs, "numeric_id", F.col("label"), first_open=True)
    hour = shift_days(grid_start("ts", 1), "day_offset")
    return labelled.groupBy("subject_no", hour.alias("hour"), fold("v").alias("label")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def wave_coverage(blocks: DataFrame, defs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject and waveform label: blocks, whole 16-bit samples and their time range."""
    mine = blocks.select("patient_id", "wave_id", "ts", F.octet_length("wave_samples").alias("_bytes"))
    mine = mine.join(subjects.select("patient_id", "subject_no"), "patient_id")
    labelled = as_of_label(mine, defs, "wave_id", F.col("label"), first_open=True)
    return labelled.groupBy("subject_no", F.col("v").alias("label")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.floor(F.coalesce("_bytes", F.lit(0)) / 2)).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def cursor_lag(registry: DataFrame, subjects: DataFrame, cursors: DataFrame, samples: dict[str, DataFrame]) -> DataFrame:
    """Per registry subject and extract: how many hours the saved cursor is behind the newest sample.

    ``samples`` maps each extract to its sample table. Only one time per patient leaves the scan.
    """
    newest = None
    for extract, table in samples.items():
        latest = table.groupBy("patient_id").agg(F.max("ts").alias("newest_ts")).withColumn("extract", F.lit(extract))
        newest = latest if newest is None else newest.unionByName(latest)
    wanted = registry.select("subject_no").distinct().withColumn("extract", F.explode(F.array(*map(F.lit, samples))))
    saved = cursors.groupBy("subject_no", "extract").agg(F.max("ts").alias("cursor_ts"))
    patients = subjects.select("subject_no", "patient_id").dropDuplicates(["subject_no"])
    joined = wanted.join(saved, ["subject_no", "extract"], "left").join(patients, "subject_no", "left")
    lag = hours_between("newest_ts", "cursor_ts")
    return joined.join(newest, ["patient_id", "extract"], "left").select(
        "subject_no", "extract", "cursor_ts", "newest_ts", F.when(lag < 0, F.lit(0.0)).otherwise(lag).alias("lag_hours")
    )


def registry_faults(registry: DataFrame) -> DataFrame:
    """Registry rows with a key that isn't their folded lifetime id, or that share one with others."""
    same_key = Window.partitionBy("expected_key")
    checked = registry.select("subject_no", "id_key", "lifetime_id", fold("lifetime_id").alias("expected_key"))
    return (
        checked.withColumn("wrong_key", ~F.col("id_key").eqNullSafe(F.col("expected_key")))
        .withColumn("key_rows", F.count(F.lit(1)).over(same_key))
        .where(F.col("wrong_key") | (F.col("key_rows") > 1))
    )


def open_pages(routed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per subject: extracted pages, and those that the destination lacks or holds in another version."""
    subject = F.regexp_extract("rel_path", "^subj([0-9]+)/", 1)
    pages = routed.where(F.col("is_data") & (subject != "")).select(
        subject.cast("long").alias("subject_no"), "rel_path", "length", F.sha2("content", 256).alias("sha256")
    )
    held = manifest.groupBy("rel_path").agg(F.min("sha256").alias("_low"), F.max("sha256").alias("_high"))
    missing = F.col("_low").isNull()
    outdated = ~missing & ((F.col("_low") != F.col("sha256")) | (F.col("_high") != F.col("sha256")))
    return pages.join(held, "rel_path", "left").groupBy("subject_no").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(missing).alias("missing"),
        F.count_if(outdated).alias("outdated"),
        F.sum(F.when(missing | outdated, F.col("length")).otherwise(0)).alias("open_bytes"),
    )


def limit_episodes(samples: DataFrame, defs: DataFrame, subjects: DataFrame, max_gap_hours: int = 4) -> DataFrame:
    """Stretches of time in which a subject's signal stayed below or above its alarm limits.

    An episode is a longest run of instants that are all ``low`` (or all ``high``), none more than
    ``max_gap_hours`` after the one before. Columns: ``subject_no, numeric_id, kind, start_ts, end_ts`` (shifted),
    ``instants`` and ``extreme``, the farthest reading. Readings without limits in force are left out, a null
    or NaN limit is never passed, and repeated readings change nothing. ``subjects`` is as in ``hourly_vitals``.
    """
    limits = limit_intervals(defs).where("agreed")
    mine = samples.where("value IS NOT NULL AND NOT isnan(value)").join(subjects.select("patient_id", "subject_no", "day_offset"), "patient_id")
    in_force = (mine["numeric_id"] == limits["id"]) & (mine["ts"] >= limits["valid_from"]) & (mine["ts"] < limits["valid_to"])
    passed = {
        "low": (F.col("value") < F.col("lower_limit")) & ~F.isnan("lower_limit"),
        "high": (F.col("value") > F.col("upper_limit")) & ~F.isnan("upper_limit"),
    }
    signal = ["subject_no", "numeric_id"]
    # A signal is cut into stretches of time, so that no task sorts or groups more than a bounded number of readings.
    # A stretch is at least as long as a gap may be, so an episode goes on in the next stretch or not at all.
    stretch = [*signal, "stretch"]
    matched = mine.join(limits, in_force).withColumn("stretch", grid_index("ts", max(STRETCH_HOURS, max_gap_hours)))
    instants = dealt(matched, samples.count(), *stretch).groupBy(*stretch, "day_offset", "ts").agg(
        *[F.max(F.coalesce(out, F.lit(False))).alias(kind) for kind, out in passed.items()], F.min("value").alias("low_value"), F.max("value").alias("high_value")
    )
    in_time = Window.partitionBy(*stretch).orderBy("ts")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    near = F.coalesce(hours_between("ts", F.lag("ts").over(in_time)) <= max_gap_hours, F.lit(False))
    instants = instants.withColumn("is_first", F.lag("ts").over(in_time).isNull()).withColumn("is_last", F.lead("ts").over(in_time).isNull())
    for kind in passed:
        goes_on = near & F.coalesce(F.lag(kind).over(in_time), F.lit(False))
        instants = instants.withColumn(f"_{kind}_starts", (F.col(kind) & ~goes_on).cast("int"))
    for kind in passed:
        instants = instants.withColumn(f"_{kind}_run", F.sum(f"_{kind}_starts").over(so_far))
    both = [F.struct(F.lit(k).alias("kind"), F.col(k).alias("out"), F.col(f"_{k}_run").alias("run"), F.col(f"{k}_value").alias("value")) for k in passed]
    out = instants.select(*stretch, "day_offset", "ts", "is_first", "is_last", F.explode(F.array(*both)).alias("e")).where("e.out")
    runs = out.select(*stretch, "day_offset", "ts", "is_first", "is_last", "e.*").groupBy(*stretch, "kind", "run").agg(
        F.first("day_offset").alias("day_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("instants"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.max("is_first").alias("opens"),
        F.max("is_last").alias("closes"),
    )
    # Only runs at the edge of a stretch can go on in another; all others are put together with those of their own stretch.
    episode = [*signal, "kind", "alone"]
    runs = runs.withColumn("alone", F.when(~F.col("opens") & ~F.col("closes"), F.col("stretch")))
    in_order = Window.partitionBy(*episode).orderBy("first_ts")
    goes_on = F.col("opens") & F.lag("closes").over(in_order) & (hours_between("first_ts", F.lag("last_ts").over(in_order)) <= max_gap_hours)
    runs = runs.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = runs.withColumn("episode", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*episode, "episode").agg(
        shift_days(F.min("first_ts"), F.first("day_offset")).alias("start_ts"),
        shift_days(F.max("last_ts"), F.first("day_offset")).alias("end_ts"),
        F.sum("instants").alias("instants"),
        F.when(F.col("kind") == "low", F.min("least")).otherwise(F.max("greatest")).alias("extreme"),
    ).drop("alone", "episode")


def holdings_without_approval(registry: DataFrame, allowlist: DataFrame, cursors: DataFrame, routed: DataFrame, manifest: DataFrame) -> DataFrame:
    """What is still held about registered subjects who are not on the approval list: ``subject_no, kind, item, bytes``.

    A ``registry`` row and ``cursor`` rows, and the files of the subject's folder at the ``source`` and as
    ``delivered``. It is a list to erase by; nothing is erased here.
    """
    approved = allowlist.where("lifetime_id IS NOT NULL").select(fold("lifetime_id").alias("id_key"))
    gone = registry.join(approved, "id_key", "left_anti").select("subject_no")
    subject = F.regexp_extract("rel_path", "^subj(0|[1-9][0-9]*)/", 1).try_cast("long")
    none = F.lit(None).cast("long")
    held = (
        gone.select("subject_no", F.lit("registry").alias("kind"), F.col("subject_no").cast("string").alias("item"), none.alias("bytes"))
        .unionByName(cursors.select("subject_no", F.lit("cursor").alias("kind"), F.col("extract").alias("item"), none.alias("bytes")).distinct())
        .unionByName(routed.select(subject.alias("subject_no"), F.lit("source").alias("kind"), F.col("rel_path").alias("item"), F.col("length").alias("bytes")))
        .unionByName(manifest.select(subject.alias("subject_no"), F.lit("delivered").alias("kind"), F.col("rel_path").alias("item"), F.col("size").alias("bytes")))
    )
    return held.join(gone, "subject_no", "left_semi")
