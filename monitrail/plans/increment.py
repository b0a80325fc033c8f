"""One incremental extraction pass with its writes, in crash-safe order.

Order of commits: the run record (with ``as_of``), the registry's new rows, the pass rows (a
staging table outside the delivered tree), the delivered pages, the cursors, the audit. A crash
at any point leaves cursors at their old version, so the rerun reads the same rows, keeps the
same pseudonyms and rewrites the same pages (the folder of the pass is replaced).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.functions.render import field_text, kb_per_sec
from monitrail.functions.timefn import ts_lit, utc_day
from monitrail.operators.signals import NUMERIC, WAVE, SignalKind
from monitrail.plans.extraction import (
    Extraction,
    advance_cursors,
    export_columns,
    page_names,
    page_stats,
    render_lines,
)
from monitrail.schemas import CURSORS, REGISTRY
from monitrail.session import materialize
from monitrail.sources.files import write_extract_pages
from monitrail.sources.state import StateStore

RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("started", T.TimestampType()),
    ]
)
AUDIT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("subject_no", T.LongType()),
        T.StructField("extract", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("pages", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unmatched", T.LongType()),
        T.StructField("kb_per_s", T.DoubleType()),
    ]
)


@dataclass
class PassResult:
    """What a pass read and wrote for one extract."""

    kind: SignalKind
    rows: DataFrame  # staged pass rows, read back from storage
    stats: DataFrame  # page_stats of the rows
    subjects: DataFrame
    seconds: float = 0.0


@dataclass
class IncrementRun:
    """A pass writing under ``root``: ``root/state`` (job state) and ``root/delivery`` (files).

    A pass goes on from the registry and cursors that earlier passes saved under ``root``. The
    tables of ``run`` only seed them, in the first pass.
    """

    run: Extraction
    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    _registry: DataFrame | None = None
    _subjects: DataFrame | None = None
    _pass_no: int | None = None

    def __post_init__(self) -> None:
        tables = self.run.tables
        registry = self.run.old_registry().select(*REGISTRY.fieldNames())
        if self.state.latest_version("registry", REGISTRY) is not None:
            saved = self.state.appended("registry", REGISTRY).where(F.col("subject_no").isNotNull())
            registry = materialize(registry.unionByName(saved).dropDuplicates(["subject_no"]), "saved-registry")
        if self.state.latest_version("cursors", CURSORS) is not None:
            tables = tables.with_(cursors=self.state.snapshot("cursors", CURSORS))
        self.run = Extraction(tables, self.run.secret, self.run.params, registry)

    @property
    def spark(self):
        return self.run.tables.spark

    @property
    def state(self) -> StateStore:
        return StateStore(self.spark, f"{self.root.rstrip('/')}/state")

    @property
    def delivery(self) -> str:
        return f"{self.root.rstrip('/')}/delivery"

    def record_run(self) -> None:
        """Record the run and its ``as_of`` first, so that a replay reads the same rows."""
        row = [(self.run_id, self.run.params.as_of, None)]
        df = self.spark.createDataFrame(row, RUNS).withColumn("started", F.current_timestamp())
        self.state.write_version("runs", df, self.state.next_version("runs", RUNS))

    def commit_registry(self) -> DataFrame:
        """Write this run's new registry rows as a version and return the whole registry."""
        if self._registry is None:
            new_rows, _ = self.run.registry_update()
            v = self.state.next_version("registry", REGISTRY)
            self.state.write_version("registry", new_rows, v)
            written = self.state.appended("registry", REGISTRY, upto=v).where(F.col("subject_no").isNotNull())
            old = self.run.old_registry().select(*REGISTRY.fieldNames())
            self._registry = old.unionByName(written).dropDuplicates(["subject_no"])
        return self._registry

    def subjects(self) -> DataFrame:
        if self._subjects is None:
            self._subjects = self.run.subjects(self.commit_registry())
        return self._subjects

    def export_window(self, kind: SignalKind) -> DataFrame:
        """Write the rows of the site's export window by subject, after the registry, and read them back."""
        rows = self.run.export(kind, subjects=self.subjects())
        path = f"{self.delivery}/window/run_id={self.run_id}/extract={kind.extract}"
        # Dealt by day too, so that a subject with a large share of the rows is written by several tasks.
        rows.repartition("subject_no", utc_day("ts")).write.partitionBy("subject_no").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def stage_rows(self, kind: SignalKind) -> DataFrame:
        """Compute the pass rows once and keep them as a table; later steps read that table."""
        rows = self.run.increment_rows(kind, self.subjects())
        path = f"{self.state.path('pass_rows')}/run_id={self.run_id}/extract={kind.extract}"
        rows.drop("window_idx").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @property
    def pass_no(self) -> int:
        """Number of the pass: the version under which it will save its cursors.

        A pass that breaks off saves none, so the next one has the same number and rewrites the same pages.
        """
        if self._pass_no is None:
            self._pass_no = self.state.next_version("cursors", CURSORS)
        return self._pass_no

    def write_pages(self, kind: SignalKind, rows: DataFrame) -> None:
        """Delivered CSV pages, one folder per subject and page, header first in each file.

        Readers that use ``finished_pages`` see them once the pass has saved its cursors.
        """
        size = kind.page_size(self.run.params)
        names = page_names(rows, kind, size)
        cols = export_columns(kind)
        header = ["timestamp" if c == "ts" else c for c in cols]
        rendered = rows.join(names, ["subject_no", "page_no"]).select(
            F.concat(F.lit("subj"), F.col("subject_no").cast("string")).alias("subject"),
            F.regexp_replace(F.element_at(F.split("file_name", "/"), -1), r"\.csv$", "").alias("page"),
            "position",
            *[field_text(c, rows.schema[c].dataType).alias(h) for c, h in zip(cols, header)],
        )
        write_extract_pages(rendered, f"{self.delivery}/{kind.tag}/pass_no={self.pass_no}", header, order_by=("position",))

    def write_cursors(self, reads: dict[str, DataFrame]) -> None:
        old = self.run.tables.cursors
        new = advance_cursors(old, reads)
        self.state.write_version("cursors", new, self.pass_no)

    def extract(self, kinds=(NUMERIC, WAVE)) -> dict[str, PassResult]:
        """Run the pass for the given extracts; returns what each read and wrote.

        Each extract has cursors and pages of its own, so names and tags must differ.
        """
        for field_name in ("extract", "tag"):
            if len({getattr(k, field_name) for k in kinds}) < len(kinds):
                raise ValueError(f"two extracts have the same {field_name}")
        self.record_run()
        results: dict[str, PassResult] = {}
        for kind in kinds:
            started = time.monotonic()
            rows = self.stage_rows(kind)
            self.write_pages(kind, rows)
            results[kind.extract] = PassResult(kind, rows, page_stats(rows), self.subjects(), time.monotonic() - started)
        self.write_cursors({k: r.rows for k, r in results.items()})
        for res in results.values():
            audit = audit_rows(self.run, res, res.kind, res.seconds).withColumn("run_id", F.lit(self.run_id))
            self.state.write_version("audit", audit.select(*AUDIT.fieldNames()), self.state.next_version("audit", AUDIT))
        return results

    def numeric_pages(self) -> PassResult:
        return self.extract((NUMERIC,))["numeric"]


def finished_pages(spark: SparkSession, root: str, kind: SignalKind) -> DataFrame | None:
    """The delivered rows of an extract as text, with ``pass_no, subject, page``; None if there are none.

    Pages of a pass that is still running or broke off are left out, so a reader sees all pages of a pass or none.
    """
    last = StateStore(spark, f"{root.rstrip('/')}/state").latest_version("cursors", CURSORS)
    if last is None:
        return None
    try:
        pages = spark.read.option("header", True).option("sep", ";").option("escape", '"').csv(f"{root.rstrip('/')}/delivery/{kind.tag}")
    except AnalysisException:
        return None
    return pages.where(F.col("pass_no") <= last)


def rows_read(results: dict[str, PassResult]) -> DataFrame:
    """Per subject and extract that read rows in a pass: how many, and their first and last real time."""
    read = [
        result.rows.groupBy("subject_no")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("real_ts").alias("first_ts"), F.max("real_ts").alias("last_ts"))
        .select("subject_no", F.lit(extract).alias("extract"), "rows", "first_ts", "last_ts")
        for extract, result in results.items()
    ]
    return reduce(DataFrame.unionByName, read)


def listed_extracts(run: Extraction, kinds: tuple[SignalKind, ...], root: str) -> DataFrame:
    """One pass over a list of extracts: what each read per subject, and on how many pages."""
    size = F.create_map(*[F.lit(v) for k in kinds for v in (k.extract, k.page_size(run.params))])
    pages = F.ceil(F.col("rows") / size[F.col("extract")])
    read = rows_read(IncrementRun(run, root).extract(kinds))
    return read.select("subject_no", "extract", "rows", pages.alias("pages"), "first_ts", "last_ts")


def passes_in_a_row(run: Extraction, days: list[datetime], root: str) -> DataFrame:
    """One pass up to each of ``days``, all under ``root``: what each read per subject and extract.

    A pass sees the patient history as it was on its day and resumes from the registry and cursors
    that the pass before it saved.
    """
    read = []
    for number, day in enumerate(days, 1):
        history = {name: getattr(run.tables, name).where(F.col("ts") < ts_lit(day)) for name in ("patient_attribute", "patient_state")}
        known = Extraction(run.tables.with_(**history), run.secret, run.params.with_(as_of=day), run.registry)
        rows = rows_read(IncrementRun(known, root).extract())
        read.append(rows.select(F.lit(number).alias("pass_no"), *rows.columns))
    return reduce(DataFrame.unionByName, read)


def audit_rows(run: Extraction, result: PassResult, kind: SignalKind, elapsed: float) -> DataFrame:
    """Per subject of the pass: Known or New, pages, rows, rendered bytes, unmatched, KiB/s."""
    lines = render_lines(result.rows, kind)
    per_subject = (
        lines.groupBy("subject_no")
        .agg(
            F.countDistinct("page_no").alias("pages"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.octet_length("line")).alias("bytes"),
        )
    )
    unmatched = run.unmatched(kind)
    subjects = result.subjects.select("subject_no", "is_new").dropDuplicates(["subject_no"])
    joined = subjects.join(per_subject, "subject_no", "left").join(unmatched, "subject_no", "left")
    zero = F.lit(0).cast("long")
    nbytes = F.coalesce(F.col("bytes"), zero)
    return joined.select(
        "subject_no",
        F.lit(kind.extract).alias("extract"),
        F.when(F.col("is_new"), F.lit("New")).otherwise(F.lit("Known")).alias("status"),
        F.coalesce(F.col("pages"), zero).alias("pages"),
        F.coalesce(F.col("rows"), zero).alias("rows"),
        nbytes.alias("bytes"),
        F.coalesce(F.col("unmatched"), zero).alias("unmatched"),
        kb_per_sec(nbytes, F.lit(float(elapsed))).alias("kb_per_s"),
    )
