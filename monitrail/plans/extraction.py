"""Extraction plans: cohort to pseudonymised, labelled, paged sample rows.

``Extraction`` holds the inputs of one run (tables, site parameters, the pseudonym secret) and
builds each stage lazily as a DataFrame. Every stage works on all subjects at once; the sample
tables are only filtered, joined to broadcast dimension tables (subjects, cursors, metadata
bands, each behind a size check) and, for paging, shuffled by ``(subject, time window)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monitrail.config import DEFAULT, Params
from monitrail.functions.keys import key_greater, key_not_greater
from monitrail.functions.render import delimited_line, page_stamp
from monitrail.functions.timefn import MICROS_PER_HOUR, grid_index, shift_days, ts_lit
from monitrail.operators import admissions as adm
from monitrail.operators import cohort as coh
from monitrail.operators import pseudonyms as ps
from monitrail.operators.numbering import number_rows
from monitrail.operators.signals import (
    NUMERIC,
    NUMERIC_EXTENDED_FIELDS,
    WAVE,
    SignalKind,
    band_defs,
    label_grid,
    label_window,
    page_order,
    time_slice,
)
from monitrail.schemas import NUMERIC_VALUE, REGISTRY, WAVE_SAMPLE
from monitrail.secrets import Secret
from monitrail.session import materialize
from monitrail.sources.sample_store import since
from monitrail.sources.tables import Tables

EXTRACTS = ("numeric", "wave")
# Marks an argument that falls back to the run's parameters (None is a meaningful value there).
USE_PARAMS = object()
KINDS = {"numeric": NUMERIC, "wave": WAVE}

# Columns of one labelled numeric export row, in file order.
NUMERIC_EXPORT = (
    "ts", "sequence_number", "value", "id", "base_physio_id", "physio_id", "sub_physio_id",
    "label", "sub_label", "unit_label", "bed_label", "clinical_unit",
)


def export_columns(kind: SignalKind, extended: bool = False) -> list[str]:
    """Output columns of an export after ``subject_no``."""
    if kind.is_numeric:
        cols = list(NUMERIC_EXPORT)
        if extended:
            cols += [c for c in NUMERIC_EXTENDED_FIELDS if c not in cols]
        return cols
    return ["ts", "sequence_number", "wave_samples", "wave_id", *kind.def_fields, "bed_label", "clinical_unit"]


@dataclass
class Extraction:
    """Inputs of one extraction run."""

    tables: Tables
    secret: Secret
    params: Params = DEFAULT
    registry: DataFrame | None = None  # registry before the run; defaults to the tables'
    _memo: dict = field(default_factory=dict, repr=False, compare=False)

    def _small(self, name: str, build) -> DataFrame:
        """Build a small dimension table once per run and checkpoint it to the shared folder.

        The cohort, registry, admissions and subject tables are read by several later steps
        (size checks, literal bounds, joins); a checkpoint computes them once and cuts lineage.
        """
        if name not in self._memo:
            self._memo[name] = materialize(build(), name)
        return self._memo[name]

    # ----- cohort and pseudonyms -------------------------------------------------------------

    def old_registry(self) -> DataFrame:
        return self.registry if self.registry is not None else self.tables.registry

    def identifier_rows(self) -> DataFrame:
        return coh.identifier_rows(self.tables.patient_attribute, self.params.id_attribute)

    def cohort(self) -> DataFrame:
        return self._small(
            "cohort", lambda: coh.build_cohort(self.tables.patient_attribute, self.tables.patient_state, self.params)
        )

    def valid_cohort(self) -> DataFrame:
        return coh.split_valid_ids(self.cohort(), self.params.id_pattern)

    def candidates(self) -> DataFrame:
        return ps.registry_candidates(self.valid_cohort())

    def lookup(self) -> DataFrame:
        return ps.lookup_pseudonyms(self.candidates(), self.old_registry())

    def registry_update(self) -> tuple[DataFrame, DataFrame]:
        """``(new_rows, whole_registry)`` after adding this run's unseen identifiers."""
        new_rows = self._small(
            "new_registry_rows",
            lambda: ps.extend_registry(self.old_registry(), self.candidates(), self.secret.column(), self.params)[0],
        )
        return new_rows, self.old_registry().select(*REGISTRY.fieldNames()).unionByName(new_rows)

    def first_seen(self) -> DataFrame:
        return self._small("first_seen", lambda: coh.first_seen(self.identifier_rows()))

    def admission_per_id(self) -> DataFrame:
        return self._small(
            "admission_per_id", lambda: adm.admission_per_id(self.tables.patient_list, self.tables.patient_state)
        )

    def subjects(self, registry: DataFrame | None = None) -> DataFrame:
        """Subjects of this run: valid cohort keys with number, offset, admission and status.

        Columns: ``id_key, subject_no, day_offset, is_new, patient_id, bed_label, clinical_unit``.
        A key without an admitted patient-list row has no subject row.
        """
        if registry is None and "subjects" in self._memo:
            return self._memo["subjects"]
        reg = registry if registry is not None else self.registry_update()[1]
        old_keys = self.old_registry().select("id_key").withColumn("_known", F.lit(True))
        keyed = (
            self.candidates()
            .select("id_key")
            .join(reg.select("id_key", "subject_no", "day_offset"), "id_key", "inner")
            .join(old_keys, "id_key", "left")
            .withColumn("is_new", F.col("_known").isNull())
            .drop("_known")
        )
        chosen = self.admission_per_id().select("id_key", "patient_id", "bed_label", "clinical_unit")
        out = materialize(keyed.join(chosen, "id_key", "inner"), "subjects")
        if registry is None:
            self._memo["subjects"] = out
        return out

    def registered_subjects(self) -> DataFrame:
        """Every subject of the registry (before the run) with its chosen admission."""
        chosen = self.admission_per_id().select("id_key", "patient_id", "bed_label", "clinical_unit")
        return self._small(
            "registered_subjects",
            lambda: self.old_registry().select("id_key", "subject_no", "day_offset").join(chosen, "id_key", "inner"),
        )

    # ----- one-window exports -----------------------------------------------------------------

    def _subject_samples(self, kind: SignalKind, subjects: DataFrame) -> DataFrame:
        """Samples with their subject; ``subjects`` may name the ``last_window`` that is wanted of each."""
        samples = getattr(self.tables, kind.samples)
        subj = subjects.select("patient_id", "subject_no", "day_offset", "bed_label", "clinical_unit", *[c for c in subjects.columns if c == "last_window"])
        joined = samples.join(subj, "patient_id", "inner")
        if "last_window" in subj.columns:
            joined = joined.where(grid_index("ts", self.params.window_hours) <= F.col("last_window")).drop("last_window")
        return joined

    def window_rows(
        self,
        kind: SignalKind,
        start: datetime | None = None,
        end: datetime | None | object = USE_PARAMS,
        subjects: DataFrame | None = None,
        extended: bool = False,
    ) -> DataFrame:
        """Labelled rows of one window for every subject, with real and shifted time.

        Columns: ``subject_no, real_ts, ts`` (shifted), the sample and metadata fields, ``def_ts``,
        ``bed_label, clinical_unit``.
        """
        p = self.params
        start = p.start if start is None else start
        end = p.end if end is USE_PARAMS else end
        subjects = self.subjects() if subjects is None else subjects
        fields = NUMERIC_EXTENDED_FIELDS if (extended and kind.is_numeric) else kind.def_fields
        samples = self._subject_samples(kind, subjects)
        labelled = label_window(samples, kind.definitions(self.tables), kind, start, end, p.slack_hours, fields)
        return labelled.withColumn("real_ts", F.col("ts")).withColumn("ts", shift_days("ts", "day_offset"))

    def export(self, kind: SignalKind, extended: bool = False, **kw) -> DataFrame:
        rows = self.window_rows(kind, extended=extended, **kw)
        return rows.select("subject_no", *export_columns(kind, extended))

    def first_page(self, kind: SignalKind) -> DataFrame:
        """Each subject's earliest ``page_size`` labelled rows from ``start`` (no upper bound).

        Only samples up to the window in which a subject's page fills are read with their payload and labelled.
        """
        p = self.params
        filled = materialize(self._windows_of_first_page(kind), "first-page-windows")
        end = filled.agg(F.max("last_window")).first()[0]
        if end is not None:
            upper = F.timestamp_micros(F.lit((end + 1) * p.window_hours * MICROS_PER_HOUR))
            near = getattr(self.tables, kind.samples).where(F.col("ts") < upper)
            rows = self._with_samples(kind, near).window_rows(kind, end=None, subjects=self.subjects().join(filled, "subject_no"))
        else:
            rows = self.window_rows(kind, end=None)
        return number_rows(
            rows,
            by=["subject_no"],
            order=_order_on_real(kind),
            bucket=grid_index("real_ts", p.window_hours),
            limit=kind.page_size(p),
        )

    def _windows_of_first_page(self, kind: SignalKind) -> DataFrame:
        """Per subject the grid window in which its first page is full, or its last one: ``subject_no, last_window``.

        A window's labelled rows are counted without the join that makes them: the samples of each
        signal times the metadata versions in the band.
        """
        p = self.params
        defs = band_defs(kind.definitions(self.tables), p.start, None, p.slack_hours)
        versions = defs.groupBy(F.col("id").alias(kind.signal_col)).agg(F.count(F.lit(1)).alias("_versions"))
        samples = time_slice(getattr(self.tables, kind.samples), p.start, None).join(self.subjects().select("patient_id", "subject_no"), "patient_id")
        counted = samples.groupBy("subject_no", kind.signal_col, grid_index("ts", p.window_hours).alias("last_window")).agg(F.count(F.lit(1)).alias("_samples"))
        rows = counted.join(versions, kind.signal_col).groupBy("subject_no", "last_window").agg(F.sum(F.col("_samples") * F.col("_versions")).alias("_rows"))
        earlier = Window.partitionBy("subject_no").orderBy("last_window").rowsBetween(Window.unboundedPreceding, -1)
        reached = rows.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).where(F.col("_before") < kind.page_size(p))
        return reached.groupBy("subject_no").agg(F.max("last_window").alias("last_window"))

    # ----- incremental passes -----------------------------------------------------------------

    def resolve_cursors(self, subjects: DataFrame, extracts=EXTRACTS) -> DataFrame:
        """Resume point per subject and extract: its saved cursor, else first-seen time.

        ``subjects`` has ``subject_no`` and ``id_key``. Repeated cursor copies collapse to one.
        """
        cursors = self.tables.cursors.dropDuplicates(["subject_no", "extract"]).select(
            "subject_no",
            "extract",
            F.col("ts").alias("c_ts"),
            F.col("sequence_number").alias("c_seq"),
            F.col("signal_id").alias("c_sig"),
        )
        per_extract = subjects.select(
            "subject_no", "id_key", F.explode(F.array(*[F.lit(e) for e in extracts])).alias("extract")
        )
        seen = self.first_seen().select("id_key", "first_ts")
        joined = per_extract.join(cursors, ["subject_no", "extract"], "left").join(seen, "id_key", "left")
        from_cursor = F.col("c_ts").isNotNull()
        return joined.select(
            "subject_no",
            "extract",
            "id_key",
            F.when(from_cursor, F.col("c_ts")).otherwise(F.col("first_ts")).alias("start_ts"),
            F.when(from_cursor, F.col("c_seq")).alias("start_seq"),
            F.when(from_cursor, F.col("c_sig")).alias("start_signal"),
            from_cursor.alias("from_cursor"),
        )

    def pending(self, kind: SignalKind, subjects: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Samples each subject has not extracted yet, up to ``as_of`` (exclusive).

        After a cursor: sample key ``(ts, sequence_number, signal)`` strictly greater. Without
        one: ``ts >= first_seen``. A late row older than the cursor is never read. The least start
        time is also applied as a literal bound so that the scan skips older row groups.
        """
        return self.after_cursor(getattr(self.tables, kind.samples), kind.signal_col, kind.extract, subjects, as_of)

    def after_cursor(self, samples: DataFrame, signal_col: str, extract: str, subjects: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Rows of ``samples`` that each subject has not had in ``extract`` yet (see ``pending``).

        From a sample store, only the part that can hold such rows is read (``sources.sample_store``).
        """
        as_of = self.params.as_of if as_of is None else as_of
        starts = self.resolve_cursors(subjects, [extract]).join(
            subjects.select("subject_no", "id_key", "patient_id", "day_offset", "bed_label", "clinical_unit"),
            ["subject_no", "id_key"],
        )
        starts = materialize(starts.where(F.col("start_ts").isNotNull()), "starts")
        joined = since(samples.where(F.col("ts") < ts_lit(as_of)), starts).join(starts.drop("extract", "id_key"), "patient_id", "inner")
        key = [F.col("ts"), F.col("sequence_number"), F.col(signal_col)]
        after = key_greater(key, [F.col("start_ts"), F.col("start_seq"), F.col("start_signal")])
        cond = F.when(F.col("from_cursor"), after).otherwise(F.col("ts") >= F.col("start_ts"))
        return joined.where(cond).drop("start_ts", "start_seq", "start_signal", "from_cursor")

    def behind_cursor(self, kind: SignalKind, subjects: DataFrame) -> DataFrame:
        """Samples at or before a subject's saved cursor but after its first-seen time."""
        starts = (
            self.resolve_cursors(subjects, [kind.extract])
            .where(F.col("from_cursor"))
            .join(self.first_seen().select("id_key", "first_ts"), "id_key", "left")
            .join(subjects.select("subject_no", "id_key", "patient_id"), ["subject_no", "id_key"])
        )
        samples = getattr(self.tables, kind.samples)
        joined = samples.join(starts.drop("extract", "id_key"), "patient_id", "inner")
        key = [F.col("ts"), F.col("sequence_number"), F.col(kind.signal_col)]
        not_after = key_not_greater(key, [F.col("start_ts"), F.col("start_seq"), F.col("start_signal")])
        return joined.where(not_after & (F.col("ts") >= F.col("first_ts")))

    def increment_rows(
        self,
        kind: SignalKind,
        subjects: DataFrame | None = None,
        as_of: datetime | None = None,
        samples: DataFrame | None = None,
    ) -> DataFrame:
        """One pass: pending samples labelled on the fixed window grid and cut into pages.

        Columns: ``subject_no, page_no, position, real_ts, ts`` (shifted), sample and metadata
        fields, ``def_ts, window_idx, bed_label, clinical_unit``.
        """
        p = self.params
        subjects = self.subjects() if subjects is None else subjects
        ext = self if samples is None else self._with_samples(kind, samples)
        pend = ext.pending(kind, subjects, as_of)
        # Staged once: numbering reads the rows twice (bucket counts, then positions), and the
        # sample scan and band join should run only once per pass.
        staged = materialize(
            label_grid(pend, kind.definitions(self.tables), kind, p.window_hours, p.slack_hours, how="left"),
            f"{kind.extract}-labelled",
        )
        self._memo[f"unmatched-{kind.extract}"] = staged.where("id IS NULL").groupBy("subject_no").agg(F.count(F.lit(1)).alias("unmatched"))
        labelled = staged.where("id IS NOT NULL")
        size = kind.page_size(p)
        paged = number_rows(labelled, by=["subject_no"], order=page_order(kind), bucket=F.col("window_idx"))
        return (
            paged.withColumn("page_no", F.floor((F.col("position") - 1) / F.lit(size)).cast("int"))
            .withColumn("real_ts", F.col("ts"))
            .withColumn("ts", shift_days("ts", "day_offset"))
        )

    def count_pending(self, kind: SignalKind) -> DataFrame:
        """Rows that a pass would read, per subject: ``subject_no, rows_read``. Neither payload nor labels are touched."""
        p = self.params
        labelled = label_grid(self.pending(kind, self.subjects()), kind.definitions(self.tables), kind, p.window_hours, p.slack_hours)
        return labelled.groupBy("subject_no").agg(F.count(F.lit(1)).alias("rows_read"))

    def _with_samples(self, kind: SignalKind, samples: DataFrame) -> "Extraction":
        other = Extraction(self.tables.with_(**{kind.samples: samples}), self.secret, self.params, self.registry)
        other._memo.update(self._memo)
        return other

    def unmatched(self, kind: SignalKind) -> DataFrame:
        """Per subject: samples of the pass just computed with no metadata version in their grid window's band."""
        return self._memo[f"unmatched-{kind.extract}"]


def _order_on_real(kind: SignalKind) -> list[Column]:
    return [
        F.col("real_ts").asc(),
        F.col("sequence_number").asc(),
        F.col("id").asc(),
        F.col("def_ts").asc(),
        *[F.col(c).asc_nulls_first() for c in kind.order_labels],
    ]


# ----- page summaries and cursor state ----------------------------------------------------------


def page_stats(rows: DataFrame) -> DataFrame:
    """Per page: rows, timed rows, first time and last sample key, on real time."""
    last = F.max(F.struct(F.col("real_ts").alias("ts"), "sequence_number", "id"))
    return rows.groupBy("subject_no", "page_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("real_ts").alias("timed"),
        F.min("real_ts").alias("first_ts"),
        last.alias("_last"),
    ).select(
        "subject_no",
        "page_no",
        "rows",
        "timed",
        "first_ts",
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.sequence_number").alias("last_seq"),
        F.col("_last.id").alias("last_id"),
        (F.col("rows") == F.col("timed")).alias("consistent"),
    )


def page_names(rows: DataFrame, kind: SignalKind, page_size: int) -> DataFrame:
    """Unique file name per page from subject, extract, shifted start time, first key and size.

    The first row's sequence number and signal id follow the time, so two pages that start at
    the same instant still get different names. No real date or identity is part of a name.
    """
    first = F.min(F.struct("position", "ts", "sequence_number", "id")).alias("_first")
    subj = F.concat(F.lit("subj"), F.col("subject_no").cast("string"))
    name = F.concat(
        subj,
        F.lit("/"),
        subj,
        F.lit(f"_export_{kind.tag}_start_"),
        page_stamp(F.col("_first.ts")),
        F.lit("_"),
        F.col("_first.sequence_number").cast("string"),
        F.lit("_"),
        F.col("_first.id").cast("string"),
        F.lit(f"_next_{page_size}.csv"),
    )
    return rows.groupBy("subject_no", "page_no").agg(first).select("subject_no", "page_no", name.alias("file_name"))


def _cursor_key(ts: Column, seq: Column, sig: Column) -> Column:
    return F.struct(ts.alias("ts"), seq.alias("sequence_number"), sig.alias("signal_id"))


def advance_cursors(old: DataFrame, reads: dict[str, DataFrame]) -> DataFrame:
    """Next cursor table: the greatest sample key per subject and extract, old cursors kept.

    ``reads`` maps an extract name to its pass rows (``subject_no, real_ts, sequence_number,
    id``). Old cursors with a NULL time are replaced when rows were read and kept otherwise.
    """
    base = old.dropDuplicates(["subject_no", "extract"]).select(
        "subject_no",
        "extract",
        _cursor_key(F.col("ts"), F.col("sequence_number"), F.col("signal_id")).alias("k"),
        F.lit(False).alias("fresh"),
    )
    parts = [base]
    for extract, rows in reads.items():
        parts.append(
            rows.groupBy("subject_no")
            .agg(F.max(_cursor_key(F.col("real_ts"), F.col("sequence_number"), F.col("id"))).alias("k"))
            .select("subject_no", F.lit(extract).alias("extract"), "k", F.lit(True).alias("fresh"))
        )
    u = parts[0]
    for part in parts[1:]:
        u = u.unionByName(part)
    agg = u.groupBy("subject_no", "extract").agg(
        F.max(F.when(F.col("k.ts").isNotNull(), F.col("k"))).alias("best"),
        F.max(F.when(~F.col("fresh"), F.col("k"))).alias("old_k"),
    )
    k = F.coalesce(F.col("best"), F.col("old_k"))
    return agg.select(
        "subject_no",
        "extract",
        k.getField("ts").alias("ts"),
        k.getField("sequence_number").alias("sequence_number"),
        k.getField("signal_id").alias("signal_id"),
    )


def render_numeric_lines(rows: DataFrame) -> DataFrame:
    """The delimited line of each numeric export row (shifted time, UTC text)."""
    fields = [(c, rows.schema[c].dataType) for c in NUMERIC_EXPORT]
    return rows.withColumn("line", delimited_line(fields))


def render_lines(rows: DataFrame, kind: SignalKind) -> DataFrame:
    cols = export_columns(kind)
    fields = [(c, rows.schema[c].dataType) for c in cols]
    return rows.withColumn("line", delimited_line(fields))


def registered_only(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of subjects that were in the registry before the run."""
    return rows.join(registry.select("subject_no").distinct(), "subject_no", "left_semi")


def sample_schema(kind: SignalKind):
    return NUMERIC_VALUE if kind.is_numeric else WAVE_SAMPLE


__all__ = [
    "Extraction",
    "EXTRACTS",
    "KINDS",
    "NUMERIC",
    "WAVE",
    "advance_cursors",
    "export_columns",
    "page_names",
    "page_stats",
    "render_lines",
    "render_numeric_lines",
    "registered_only",
]
