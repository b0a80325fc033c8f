"""Runnable jobs: each takes a Spark session and a snapshot folder and returns a DataFrame.

A snapshot folder holds one Parquet file per warehouse view and state table
(``{root}/{table}.parquet``). Every job reads the whole tables it needs and runs with the
default site parameters (``monitrail.config.DEFAULT``); secrets and keys are drawn once per
Spark application unless a caller builds the operators with its own.

Jobs that write take the folder ``out``, where a later call goes on from the state that an earlier one left.
Without it they write into a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monitrail.config import DEFAULT, utc
from monitrail.functions.render import hex_payload, quote_field
from monitrail.functions.text import fold, squeeze_key
from monitrail.functions.timefn import grid_index, grid_start, hours_between, local_window_end
from monitrail.operators import cohort as coh
from monitrail.operators import pseudonyms as ps
from monitrail.operators import admissions as adm
from monitrail.operators import research
from monitrail.operators.numbering import number_rows
from monitrail.operators.signals import APERIODIC, NUMERIC, SLOW_WAVE, WAVE, label_window, time_slice, unmatched_samples
from monitrail.plans.extraction import (
    NUMERIC_EXPORT,
    Extraction,
    page_names,
    page_stats,
    registered_only,
    render_numeric_lines,
)
from monitrail.plans.increment import AUDIT, IncrementRun
from monitrail.schemas import CURSORS, MANIFEST
from monitrail.secrets import session_secret
from monitrail.session import materialize, scratch_dir
from monitrail.sources.files import write_line_pages
from monitrail.sources.splits import even_splits
from monitrail.sources.state import StateStore
from monitrail.sources.tables import Tables, load_tables
from monitrail.sources.textfiles import id_list_lines, write_id_list


def _run(spark: SparkSession, root: str) -> Extraction:
    return Extraction(load_tables(spark, root), session_secret(spark, "pseudonyms"), DEFAULT)


def _writing(spark: SparkSession, root: str, out: str | None) -> IncrementRun:
    return IncrementRun(_run(spark, root), out or scratch_dir(spark, "job"))


# ----- cohort ---------------------------------------------------------------------------------


def identifier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-identifier attribute rows with a non-empty value."""
    return coh.identifier_rows(load_tables(spark, root).patient_attribute)


def denylisted_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Identifier rows removed as test values, per patient and exact value."""
    ids = coh.identifier_rows(load_tables(spark, root).patient_attribute)
    return coh.denylisted_identifiers(ids, DEFAULT.denylist)


def identity_collapse(spark: SparkSession, root: str) -> DataFrame:
    """One identity row per patient: earliest time, least name, greatest value."""
    ids = coh.identifier_rows(load_tables(spark, root).patient_attribute)
    return coh.collapse_identity(coh.drop_denylisted(ids, DEFAULT.denylist))


def valid_identifier_split(spark: SparkSession, root: str) -> DataFrame:
    """Cohort identifiers marked extractable when they contain a digit."""
    return _run(spark, root).valid_cohort().select("patient_id", "value", "is_valid")


def ward_members(spark: SparkSession, root: str) -> DataFrame:
    """Patients ever recorded in a listed ward."""
    return coh.ward_members(load_tables(spark, root).patient_state, DEFAULT.wards)


def state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's state rows at their latest time on or before the cut-off."""
    return coh.state_as_of(load_tables(spark, root).patient_state, DEFAULT.state_cutoff)


def discharged_at_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Patients excluded because they were discharged as of the cut-off."""
    return coh.discharged_at_cutoff(load_tables(spark, root).patient_state, DEFAULT.as_of)


def lifetime_id_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Earliest time each lifetime id was recorded, over all patient ids."""
    return _run(spark, root).first_seen()


def cohort_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The research cohort, one collapsed identity row per selected patient; writes the id list that lists it."""
    cohort = _run(spark, root).cohort()
    write_id_list(id_list_lines(cohort), f"{out or scratch_dir(spark, 'job')}/id_list")
    return cohort


def cohort_id_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cohort as numbered id-list lines, newest first, which replace the id list file."""
    lines = materialize(id_list_lines(_run(spark, root).cohort()), "id-list")
    write_id_list(lines, f"{out or scratch_dir(spark, 'job')}/id_list")
    return lines


def consented_patients(spark: SparkSession, root: str) -> DataFrame:
    """One internal patient id per approved lifetime id with numeric data."""
    t = load_tables(spark, root)
    return coh.consented_patients(t.patient_attribute, t.numeric_value, t.allowlist)


def approved_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows with an approved lifetime id and numeric data."""
    run = _run(spark, root)
    t = run.tables
    return coh.approved_cohort(run.cohort(), t.numeric_value, t.allowlist)


# ----- pseudonyms -----------------------------------------------------------------------------


def pseudonym_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each valid cohort identifier with its registered pseudonym, or marked new."""
    return _run(spark, root).lookup().select("id_key", "subject_no", "day_offset", "is_new")


def subject_number_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Subject numbers for new identifiers, after the registry's highest."""
    run = _run(spark, root)
    return ps.assign_subject_numbers(run.lookup(), run.old_registry()).select(
        "id_key", "subject_no", "latest_cohort_ts"
    )


def day_offset_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Secret day offsets of the new identifiers."""
    new_rows, _ = _run(spark, root).registry_update()
    return new_rows.select("id_key", "day_offset")


def pseudonym_registry_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The registry after this run's new identifiers were written as a new version."""
    return _writing(spark, root, out).commit_registry()


def _registered_samples(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    subjects = ps.patient_subjects(t.patient_list, t.registry)
    return ps.pseudonymize(t.numeric_value, subjects, keep_offset=True)


def date_shift(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples of registered subjects with times shifted by the subject's offset."""
    rows = ps.shift_dates(_registered_samples(spark, root), ["ts"])
    return rows.select(
        "subject_no", F.col("ts").alias("shifted_ts"), "sequence_number", "numeric_id", "value"
    )


def pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples of registered subjects under subject numbers, no identity columns."""
    return _registered_samples(spark, root).select("subject_no", "ts", "sequence_number", "numeric_id", "value")


# ----- admissions and one-window exports ------------------------------------------------------


def admitted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listed patients paired with their admitted state rows."""
    t = load_tables(spark, root)
    return adm.admitted_rows(t.patient_list, t.patient_state)


def admissions(spark: SparkSession, root: str) -> DataFrame:
    """Earliest admitted time per patient, identifier, bed and unit."""
    t = load_tables(spark, root)
    return adm.admissions(adm.admitted_rows(t.patient_list, t.patient_state))


def admission_pick(spark: SparkSession, root: str) -> DataFrame:
    """The one admission per lifetime id that labels a subject's rows."""
    return _run(spark, root).admission_per_id()


def numeric_time_slice(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples inside the export window."""
    return time_slice(load_tables(spark, root).numeric_value, DEFAULT.start, DEFAULT.end)


def numeric_def_band_join(spark: SparkSession, root: str) -> DataFrame:
    """Window samples labelled with every metadata version in the window's band."""
    t = load_tables(spark, root)
    rows = label_window(
        t.numeric_value, t.numeric_def, NUMERIC, DEFAULT.start, DEFAULT.end, DEFAULT.slack_hours
    )
    return rows.select(
        "patient_id", "ts", "sequence_number", "value", "id", "def_ts", "label", "sub_label", "unit_label"
    )


def wave_def_band_join(spark: SparkSession, root: str) -> DataFrame:
    """Window blocks labelled with every waveform metadata version in the window's band."""
    t = load_tables(spark, root)
    rows = label_window(t.wave_sample, t.wave_def, WAVE, DEFAULT.start, DEFAULT.end, DEFAULT.slack_hours)
    return rows.select(
        "patient_id", "ts", "sequence_number", "wave_samples", "wave_id", "def_ts", "label", "sample_period"
    )


def numeric_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One window of labelled numeric readings for every cohort subject, pseudonymised and written by subject."""
    return _writing(spark, root, out).export_window(NUMERIC)


def numeric_extract_extended(spark: SparkSession, root: str) -> DataFrame:
    """The numeric export with the seven optional metadata columns."""
    rows = _run(spark, root).export(NUMERIC, extended=True)
    return rows.select(
        "subject_no", "ts", "sequence_number", "value", "id", "label", "unit_label", "bed_label",
        "clinical_unit", "is_aperiodic", "validity", "lower_limit", "upper_limit", "is_manual",
        "max_values", "scale",
    )


def wave_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One window of labelled waveform blocks for every cohort subject, pseudonymised and written by subject."""
    return _writing(spark, root, out).export_window(WAVE)


def numeric_first_page(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's first numeric page: its earliest 50,000 labelled rows from the start."""
    rows = _run(spark, root).first_page(NUMERIC)
    return rows.select(
        "subject_no", F.col("position").cast("int").alias("position"), "ts", "sequence_number", "value",
        "id", "label", "bed_label", "clinical_unit",
    )


def wave_first_page(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's first waveform page: its earliest 5,000 labelled blocks from the start."""
    rows = _run(spark, root).first_page(WAVE)
    return rows.select(
        "subject_no", F.col("position").cast("int").alias("position"), "ts", "sequence_number",
        "wave_samples", "wave_id", "label", "bed_label", "clinical_unit",
    )


def unmatched_numeric_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, window samples dropped for lack of metadata in the band."""
    t = load_tables(spark, root)
    return unmatched_samples(t.numeric_value, t.numeric_def, NUMERIC, DEFAULT.start, DEFAULT.end, DEFAULT.slack_hours)


def extract_csv_render(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Numeric export rows of registered subjects as delivered text lines, written in pages with a header."""
    run = _run(spark, root)
    rows = materialize(render_numeric_lines(registered_only(run.export(NUMERIC), run.old_registry())), "lines")
    order = [F.col(c) for c in ("ts", "sequence_number", "id", "line")]
    numbered = number_rows(rows, ["subject_no"], order, grid_index("ts", DEFAULT.window_hours))
    page = F.floor((F.col("position") - 1) / DEFAULT.numeric_page_size)
    lines = numbered.select(F.concat(F.lit("subj"), "subject_no").alias("subject"), page.alias("page"), "position", F.col("line").alias("value"))
    header = F.concat_ws(";", *[quote_field(F.lit("timestamp" if c == "ts" else c)) for c in NUMERIC_EXPORT])
    write_line_pages(lines, header, f"{out or scratch_dir(spark, 'job')}/pages")
    return rows.select("subject_no", "sequence_number", "line")


def wave_hex_render(spark: SparkSession, root: str) -> DataFrame:
    """Waveform blocks rendered as 0x-prefixed upper-case hex."""
    hexed = hex_payload("wave_samples")
    return load_tables(spark, root).wave_sample.select(
        "wave_id", "sequence_number", hexed.alias("hex"), F.length(hexed).alias("length")
    )


# ----- incremental passes ---------------------------------------------------------------------


def cursor_window_end(spark: SparkSession, root: str) -> DataFrame:
    """Next query window end of each saved cursor: four wall-clock hours later in site time."""
    cursors = load_tables(spark, root).cursors.where(F.col("ts").isNotNull())
    end = local_window_end("ts", DEFAULT.window_hours, DEFAULT.tz)
    return cursors.select(
        "subject_no", "extract", "ts", end.alias("window_end"), hours_between(end, "ts").alias("elapsed_hours")
    )


def cursor_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Resume point of every registry subject and extract."""
    run = _run(spark, root)
    subjects = run.old_registry().select("subject_no", "id_key")
    return run.resolve_cursors(subjects).drop("id_key")


def rows_after_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples each registered subject has not extracted yet, up to as_of."""
    run = _run(spark, root)
    return run.pending(NUMERIC, run.registered_subjects()).select(
        "subject_no", "ts", "sequence_number", "numeric_id", "value"
    )


def stored_rows_after_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The same rows, read from a store of samples that is laid out by patient and time."""
    from monitrail.schemas import NUMERIC_VALUE
    from monitrail.sources.sample_store import add_samples, stored_samples

    run = _run(spark, root)
    store = scratch_dir(spark, "sample-store")
    add_samples(run.tables.numeric_value, store)
    run.tables = run.tables.with_(numeric_value=stored_samples(spark, store, NUMERIC_VALUE))
    return run.pending(NUMERIC, run.registered_subjects()).select("subject_no", "ts", "sequence_number", "numeric_id", "value")


def window_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Pending samples placed on the fixed 4-hour grid with their metadata band."""
    run = _run(spark, root)
    h, s = DEFAULT.window_hours, DEFAULT.slack_hours
    w = grid_start("ts", h)
    from monitrail.functions.timefn import add_hours

    return run.pending(NUMERIC, run.registered_subjects()).select(
        "subject_no",
        "ts",
        "sequence_number",
        "numeric_id",
        w.alias("window_start"),
        add_hours(w, h).alias("window_end"),
        add_hours(w, -s).alias("band_start"),
        add_hours(w, h + s).alias("band_end"),
    )


def _numeric_pass(spark: SparkSession, root: str) -> tuple[Extraction, DataFrame]:
    run = _run(spark, root)
    return run, run.increment_rows(NUMERIC)


def numeric_increment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One numeric extraction pass with its writes: rows after each subject's cursor, labelled and paged."""
    rows = _writing(spark, root, out).extract((NUMERIC,))["numeric"].rows
    return rows.select(
        "subject_no", "page_no", "ts", "sequence_number", "value", "id", "base_physio_id", "physio_id",
        "sub_physio_id", "label", "sub_label", "unit_label", "bed_label", "clinical_unit",
    )


def wave_increment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One waveform extraction pass with its writes: blocks after each subject's cursor, labelled and paged."""
    rows = _writing(spark, root, out).extract((WAVE,))["wave"].rows
    return rows.select(
        "subject_no", "page_no", "ts", "sequence_number", "wave_samples", "wave_id", "label", "unit_label",
        "sample_period", "bed_label", "clinical_unit",
    )


def page_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Positions and page numbers of the numeric pass rows, per subject."""
    _, rows = _numeric_pass(spark, root)
    return rows.select(
        "subject_no", "page_no", "position", F.col("real_ts").alias("ts"), "sequence_number", "id"
    )


def page_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, time range and last sample key of each numeric page."""
    _, rows = _numeric_pass(spark, root)
    return page_stats(rows)


def page_naming(spark: SparkSession, root: str) -> DataFrame:
    """Unique file names of the numeric pages of registered subjects."""
    run, rows = _numeric_pass(spark, root)
    return page_names(registered_only(rows, run.old_registry()), NUMERIC, DEFAULT.numeric_page_size)


def cursor_advance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cursor version that a pass over readings and waveforms saves after its pages."""
    done = _writing(spark, root, out)
    done.extract()
    return done.state.snapshot("cursors", CURSORS)


def completion_status(spark: SparkSession, root: str) -> DataFrame:
    """Per registry subject and extract: rows read in this pass and why the pass stopped."""
    run = _run(spark, root)
    resolved = run.resolve_cursors(run.old_registry().select("subject_no", "id_key"))
    read = [run.count_pending(kind).withColumn("extract", F.lit(kind.extract)) for kind in (NUMERIC, WAVE)]
    counts = read[0].unionByName(read[1])
    joined = resolved.join(counts, ["subject_no", "extract"], "left")
    rows_read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("long")
    reason = (
        F.when(F.col("start_ts").isNull(), F.lit("no_start"))
        .when(rows_read == 0, F.lit("empty"))
        .otherwise(F.lit("caught_up"))
    )
    return joined.select(
        "subject_no", "extract", rows_read.alias("rows_read"), reason.alias("stop_reason"), (rows_read == 0).alias("done")
    )


def run_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What one numeric pass did per subject, with measured throughput."""
    inc = _writing(spark, root, out)
    inc.numeric_pages()
    return inc.state.appended("audit", AUDIT).drop("run_id")


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Samples behind a subject's saved cursor that will never be extracted."""
    run = _run(spark, root)
    behind = run.behind_cursor(NUMERIC, run.registered_subjects())
    return behind.groupBy("subject_no").agg(
        F.count(F.lit(1)).alias("behind"), F.min("ts").alias("oldest_ts")
    )


def pointer_file_parse(spark: SparkSession, root: str) -> DataFrame:
    """Cursor rows imported from legacy pointer files in the extraction tree."""
    from monitrail.sources.files import with_rel_path
    from monitrail.sources.textfiles import parse_pointer_files

    return parse_pointer_files(with_rel_path(load_tables(spark, root).source_files))


# ----- delivery -------------------------------------------------------------------------------


def _routed(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    from monitrail.operators.delivery import route_files

    t = load_tables(spark, root)
    return t, route_files(t.source_files)


def file_routing(spark: SparkSession, root: str) -> DataFrame:
    """Per extracted file: encrypted (data) or clear route and destination path."""
    _, routed = _routed(spark, root)
    return routed.select("rel_path", "is_data", "route", "dest_path")


def file_hash_diff(spark: SparkSession, root: str) -> DataFrame:
    """Clear files to copy (missing or changed at the destination) or skip."""
    from monitrail.operators.delivery import hash_diff

    t, routed = _routed(spark, root)
    return hash_diff(routed, t.manifest)


def data_file_growth_diff(spark: SparkSession, root: str) -> DataFrame:
    """Data files to send, skip, or flag as changed but not grown enough."""
    from monitrail.operators.delivery import growth_diff

    t, routed = _routed(spark, root)
    return growth_diff(routed, t.manifest).select("rel_path", "growth", "action")


def removable_sources(spark: SparkSession, root: str) -> DataFrame:
    """Data files whose exact content the destination already holds."""
    from monitrail.operators.delivery import removable_sources as removable

    t, routed = _routed(spark, root)
    return removable(routed, t.manifest)


def payload_encryption(spark: SparkSession, root: str) -> DataFrame:
    """Encrypted payloads of the data files to send, each verified by decryption."""
    from monitrail.operators.delivery import encrypt_payloads, growth_diff
    from monitrail.secrets import session_secret as key_for

    t, routed = _routed(spark, root)
    chosen = growth_diff(routed, t.manifest).where(F.col("action") == "send")
    enc = encrypt_payloads(chosen, key_for(spark, "delivery-key").column())
    return enc.select("rel_path", "plain_sha256", "round_trip")


def manifest_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The manifest version that a delivery pass saves once its files are in place."""
    dest = out or scratch_dir(spark, "delivery")
    encrypted_sync(spark, root, dest)
    return StateStore(spark, dest).snapshot("manifest", MANIFEST)


def encrypted_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One delivery pass: decisions per file, encrypted payloads and manifest written."""
    from monitrail.plans.delivery import sync_encrypted
    from monitrail.secrets import session_secret as key_for

    t, _ = _routed(spark, root)
    dest = out or scratch_dir(spark, "delivery")
    plan = sync_encrypted(t.source_files, t.manifest, t.registry, dest, key_for(spark, "delivery-key"), "run-next")
    return plan


def registry_encrypted_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deliver the registry as encrypted UTF-8 text: row count and hash of the text that the written copy decrypts to."""
    from monitrail.operators.delivery import registry_digest
    from monitrail.plans.delivery import export_registry
    from monitrail.secrets import session_secret as key_for

    dest = out or scratch_dir(spark, "delivery")
    return registry_digest(export_registry(load_tables(spark, root).registry, dest, key_for(spark, "delivery-key")))


def identifier_leak_scan(spark: SparkSession, root: str) -> DataFrame:
    """Extracted files whose path or content holds a real identifier."""
    from monitrail.operators.delivery import leak_scan, leak_terms

    t, routed = _routed(spark, root)
    return leak_scan(routed, leak_terms(t.registry, t.patient_list))


# ----- identity and data-quality reports ------------------------------------------------------


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids linked through shared lifetime ids, as connected components."""
    from monitrail.operators.identity import connected_patients, identity_edges

    t = load_tables(spark, root)
    ids = coh.identifier_rows(t.patient_attribute)
    edges = identity_edges(ids, t.patient_list, DEFAULT.denylist)
    nodes = ids.select("patient_id").unionByName(t.patient_list.select("patient_id"))
    return connected_patients(nodes.where(F.col("patient_id").isNotNull()), edges)


def identifier_value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime ids typed in several spellings."""
    from monitrail.operators.reports import identifier_variants

    t = load_tables(spark, root)
    return identifier_variants(coh.identifier_rows(t.patient_attribute), t.patient_list)


def source_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validated snapshot copies of the views with row counts per table."""
    from monitrail.plans.snapshot import ingest_snapshots

    return ingest_snapshots(load_tables(spark, root), scratch_dir(spark, "snapshot"))


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per registered subject and label: readings and their time range."""
    from monitrail.operators.reports import signal_coverage as coverage

    run = _run(spark, root)
    return coverage(run.tables.numeric_value, run.tables.numeric_def, run.registered_subjects())


def sample_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Recording gaps longer than 30 minutes per patient and signal."""
    from monitrail.operators.reports import sample_gaps

    return sample_gaps(load_tables(spark, root).numeric_value, "numeric_id", DEFAULT.gap_minutes)


def duplicate_sample_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys found more than once in the numeric or waveform table."""
    from monitrail.operators.reports import duplicate_keys

    t = load_tables(spark, root)
    return duplicate_keys(t.numeric_value, "numeric_id", "value", "numeric").unionByName(
        duplicate_keys(t.wave_sample, "wave_id", "wave_samples", "wave")
    )


def metadata_version_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Signals with several metadata versions in the export band."""
    from monitrail.operators.reports import metadata_overlap

    return metadata_overlap(load_tables(spark, root).numeric_def, DEFAULT.start, DEFAULT.end, DEFAULT.slack_hours)


def out_of_limit_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per signal: readings outside the alarm limits of the version in force."""
    from monitrail.operators.reports import out_of_limit

    t = load_tables(spark, root)
    return out_of_limit(t.numeric_value, t.numeric_def)


def wave_block_profile(spark: SparkSession, root: str) -> DataFrame:
    """Waveform block sizes per label, with blocks a text cell limit would have cut."""
    from monitrail.operators.reports import wave_block_profile as profile

    t = load_tables(spark, root)
    return profile(t.wave_sample, t.wave_def, DEFAULT.text_cell_limit)


def ward_census_daily(spark: SparkSession, root: str) -> DataFrame:
    """Admitted patients per ward and day, from the state history."""
    from monitrail.operators.reports import ward_census

    return ward_census(load_tables(spark, root).patient_state, DEFAULT.census_first_day, DEFAULT.census_last_day)


def distinct_patients_per_ward_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients with readings per ward and day."""
    from monitrail.operators.reports import distinct_patients_per_ward

    t = load_tables(spark, root)
    return distinct_patients_per_ward(t.numeric_value, t.patient_state)


def numeric_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of readings per label."""
    from monitrail.operators.reports import value_quantiles

    t = load_tables(spark, root)
    return value_quantiles(t.numeric_value, t.numeric_def)


def patient_stays(spark: SparkSession, root: str) -> DataFrame:
    """Hospital stays per patient with their length and wards."""
    return research.patient_stays(load_tables(spark, root).patient_state)


def approved_hourly_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly vital signs of all approved subjects, under pseudonyms and shifted dates."""
    run = _run(spark, root)
    subjects = research.approved_subjects(run.registered_subjects(), run.tables.allowlist)
    return research.hourly_vitals(run.tables.numeric_value, run.tables.numeric_def, subjects)


def limit_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in which a registered subject's vital sign stayed outside its alarm limits."""
    run = _run(spark, root)
    return research.limit_episodes(run.tables.numeric_value, run.tables.numeric_def, run.registered_subjects())


def withdrawn_approval_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Everything still held about registered subjects without ethical approval."""
    t, routed = _routed(spark, root)
    return research.holdings_without_approval(t.registry, t.allowlist, t.cursors, routed, t.manifest)


def wave_signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per registered subject and waveform label: blocks, samples and their time range."""
    run = _run(spark, root)
    return research.wave_coverage(run.tables.wave_sample, run.tables.wave_def, run.registered_subjects())


def cursor_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each subject's saved cursors are behind its newest samples."""
    run = _run(spark, root)
    t = run.tables
    return research.cursor_lag(t.registry, run.registered_subjects(), t.cursors, {"numeric": t.numeric_value, "wave": t.wave_sample})


def registry_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a restored registry with a wrong key or a lifetime id registered twice."""
    return research.registry_faults(load_tables(spark, root).registry_restored)


def delivery_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, the extracted pages that the destination does not hold yet."""
    t, routed = _routed(spark, root)
    return research.open_pages(routed, t.manifest)


def resumed_passes(spark: SparkSession, root: str) -> DataFrame:
    """Three extraction passes in a row, each going on from the state that the one before saved."""
    from monitrail.plans.increment import passes_in_a_row

    days = [utc(2026, 3, 1), utc(2026, 3, 15), utc(2026, 4, 1)]
    return passes_in_a_row(_run(spark, root), days, scratch_dir(spark, "resumed-passes"))


def listed_extracts(spark: SparkSession, root: str, extracts=(NUMERIC, WAVE, APERIODIC, SLOW_WAVE)) -> DataFrame:
    """One extraction pass over a site's own list of extracts, each with its cursors and page size."""
    from monitrail.plans.increment import listed_extracts as listed

    return listed(_run(spark, root), extracts, scratch_dir(spark, "listed-extracts"))


def even_source_splits(spark: SparkSession, root: str, reads: int = 16) -> DataFrame:
    """Time ranges that split the numeric samples evenly over parallel reads of a live warehouse."""
    return even_splits(load_tables(spark, root).numeric_value, reads)


def query_text_extracts(spark: SparkSession, root: str, extracts=None) -> DataFrame:
    """One extraction pass over extracts that a site wrote as query text; unusable texts are refused."""
    from monitrail.plans.query_extracts import BED_LOG, MISSPELT, RAW_NUMERIC, UNORDERED, run_query_extracts

    listed = extracts or (RAW_NUMERIC, BED_LOG, UNORDERED, MISSPELT)
    return run_query_extracts(_run(spark, root), listed, scratch_dir(spark, "query-extracts")).drop("reason")


def delivered_pages_import(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all extracted data pages, typed, without those that overlapping pages repeat."""
    from monitrail.sources.pages import import_pages

    return import_pages(_routed(spark, root)[1], scratch_dir(spark, "page-import"))


# ----- streaming ------------------------------------------------------------------------------


def _stream(spark: SparkSession, root: str, kind) -> DataFrame:
    from monitrail.streaming.extract_stream import StreamExtraction, run_until_caught_up

    ext = StreamExtraction(load_tables(spark, root), kind, scratch_dir(spark, f"{kind.extract}-stream"),
                           session_secret(spark, "pseudonyms"), DEFAULT)
    # As a pattern, the path may name one file or a folder of files.
    out = run_until_caught_up(ext, f"{root}/{kind.samples}.parque[t]")
    return out


def numeric_extract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Numeric readings extracted by a stream over the sample table, read to the end."""
    rows = _stream(spark, root, NUMERIC)
    return rows.select(
        "subject_no", "ts", "sequence_number", "value", "id", "label", "sub_label", "unit_label",
        "bed_label", "clinical_unit",
    )


def wave_extract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Waveform blocks extracted by a stream over the block table, read to the end."""
    rows = _stream(spark, root, WAVE)
    return rows.select(
        "subject_no", "ts", "sequence_number", "wave_samples", "wave_id", "label", "sample_period",
        "bed_label", "clinical_unit",
    )


def enrolment_backfill_stream(spark: SparkSession, root: str) -> DataFrame:
    """Readings extracted while patients and metadata still arrive, read to the end."""
    from monitrail.streaming.backfill_stream import backfill

    sources = {name: f"{root}/{name}.parque[t]" for name in ("numeric_value", "numeric_def", "registry")}
    return backfill(_run(spark, root), sources, scratch_dir(spark, "backfill-stream"))


def late_metadata_stream(spark: SparkSession, root: str) -> DataFrame:
    """Readings extracted by a stream that waits for late metadata in state that expires, read to the end."""
    from monitrail.streaming.late_labels import late_labels

    sources = {name: f"{root}/{name}.parque[t]" for name in ("numeric_value", "numeric_def")}
    rows = late_labels(_run(spark, root), NUMERIC, sources, scratch_dir(spark, "late-metadata-stream"))
    return rows.select(
        "subject_no", "ts", "sequence_number", "value", "id", "label", "sub_label", "unit_label", "bed_label", "clinical_unit"
    )
