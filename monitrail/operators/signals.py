"""Sample extraction: time slices and metadata band joins for numeric and waveform signals.

A sample is labelled with every metadata version of its signal stamped within ``slack`` hours of
the query window, not of the sample itself: two versions in the band repeat a sample, none drops
it. Two plans implement that rule:

* a fixed window (one-shot exports): the metadata side is filtered by a literal band, pushed to
  the Parquet scan, and joined on the signal id;
* a fixed grid of windows (incremental passes): each metadata version can only fall in the band of
  two grid windows, so it is copied to those two and joined on ``(signal id, window)``. The range
  join becomes an equi-join whose keys are fine-grained enough that no hot signal overloads a task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.functions.timefn import MICROS_PER_HOUR, grid_index, ts_lit
from monitrail.schemas import NUMERIC_DEF_FIELDS, NUMERIC_DEF_EXTENDED_FIELDS, WAVE_DEF_FIELDS


@dataclass(frozen=True)
class SignalKind:
    """What one extract reads and how it is paged.

    ``NUMERIC`` and ``WAVE`` are built in. A site defines more by changing a copy of one, e.g.
    ``replace(NUMERIC, extract="aperiodic", tag="LF_aperiodic", only="is_aperiodic", rows_per_page=1000)``.
    """

    extract: str  # name of the extract, under which its cursors are saved
    tag: str  # file-name tag of the extract: LF or HF for the built-in ones
    samples: str  # sample table
    defs: str  # metadata table
    signal_col: str  # sample column holding the signal id
    payload: tuple[str, ...]  # sample columns copied to the output
    def_fields: tuple[str, ...]  # metadata columns after ts, in export order
    order_labels: tuple[str, ...]  # metadata text columns that break ties in page order
    only: str | None = None  # SQL condition that metadata rows must meet
    rows_per_page: int | None = None  # instead of the site's page size

    @property
    def is_numeric(self) -> bool:
        return self.samples == "numeric_value"

    def page_size(self, p) -> int:
        return self.rows_per_page or (p.numeric_page_size if self.is_numeric else p.wave_page_size)

    def definitions(self, tables) -> DataFrame:
        """The metadata rows that label this extract."""
        defs = getattr(tables, self.defs)
        return defs.where(self.only) if self.only else defs


NUMERIC = SignalKind(
    extract="numeric",
    tag="LF",
    samples="numeric_value",
    defs="numeric_def",
    signal_col="numeric_id",
    payload=("value",),
    def_fields=NUMERIC_DEF_FIELDS,
    order_labels=("label", "sub_label", "unit_label"),
)
WAVE = SignalKind(
    extract="wave",
    tag="HF",
    samples="wave_sample",
    defs="wave_def",
    signal_col="wave_id",
    payload=("wave_samples",),
    def_fields=WAVE_DEF_FIELDS,
    order_labels=("label", "unit_label"),
)
# Two extracts that a site added to the built-in ones.
APERIODIC = replace(NUMERIC, extract="aperiodic", tag="LF_aperiodic", only="is_aperiodic", rows_per_page=1000)
SLOW_WAVE = replace(WAVE, extract="slow_wave", tag="HF_slow_wave", only="is_slow_wave", rows_per_page=500)
NUMERIC_EXTENDED_FIELDS = NUMERIC_DEF_FIELDS + NUMERIC_DEF_EXTENDED_FIELDS


def time_slice(samples: DataFrame, start: datetime, end: datetime | None) -> DataFrame:
    """Samples with ``start <= ts < end``, or ``ts >= start`` when ``end`` is None.

    Literal bounds reach the Parquet scan as pushed filters.
    """
    cond = F.col("ts") >= ts_lit(start)
    if end is not None:
        cond = cond & (F.col("ts") < ts_lit(end))
    return samples.where(cond)


def band_defs(defs: DataFrame, start: datetime, end: datetime | None, slack_hours: int) -> DataFrame:
    """Metadata versions stamped in ``[start - slack, end + slack)`` (no upper bound without end)."""
    lo = start - timedelta(hours=slack_hours)
    cond = F.col("ts") >= ts_lit(lo)
    if end is not None:
        cond = cond & (F.col("ts") < ts_lit(end + timedelta(hours=slack_hours)))
    return defs.where(cond)


def label_window(
    samples: DataFrame,
    defs: DataFrame,
    kind: SignalKind,
    start: datetime,
    end: datetime | None,
    slack_hours: int,
    def_fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Samples of one window paired with every metadata version in the window's band.

    Output: the sample columns, ``id``, ``def_ts`` and the metadata fields.
    """
    fields = def_fields or kind.def_fields
    band = band_defs(defs, start, end, slack_hours).select(
        F.col("id"), F.col("ts").alias("def_ts"), *fields
    )
    sliced = time_slice(samples, start, end)
    return sliced.join(band, sliced[kind.signal_col] == band["id"], "inner")


def unmatched_samples(
    samples: DataFrame, defs: DataFrame, kind: SignalKind, start: datetime, end: datetime, slack_hours: int
) -> DataFrame:
    """Per patient: window samples with no metadata version in the band, and all window samples."""
    ids = band_defs(defs, start, end, slack_hours).select(F.col("id").alias(kind.signal_col)).distinct()
    sliced = time_slice(samples, start, end)
    flagged = sliced.join(
        ids.withColumn("_has_def", F.lit(True)), kind.signal_col, "left"
    )
    return (
        flagged.groupBy("patient_id")
        .agg(
            F.count(F.when(F.col("_has_def").isNull(), F.lit(1))).alias("dropped"),
            F.count(F.lit(1)).alias("sliced"),
        )
        .where(F.col("dropped") > 0)
    )


def grid_band_defs(defs: DataFrame, window_hours: int, slack_hours: int, def_fields: tuple[str, ...]) -> DataFrame:
    """Each metadata version copied to every grid window whose band contains it.

    A window ``[w, w + H)`` has the band ``[w - S, w + H + S)``. A version stamped at ``d`` is in
    the band of the windows with ``d - H - S < w <= d + S``; with ``S <= H`` there are at most
    ``ceil((H + 2S) / H)`` of them.
    """
    width = window_hours * MICROS_PER_HOUR
    slack = slack_hours * MICROS_PER_HOUR
    d = F.unix_micros("ts")
    last = F.floor((d + F.lit(slack)) / F.lit(width)).cast("long")  # largest w index with w <= d + S
    span = -(-(window_hours + 2 * slack_hours) // window_hours)  # windows a band can touch
    candidates = F.sequence(last - F.lit(span), last)
    exploded = defs.select(
        F.col("id"), F.col("ts").alias("def_ts"), *def_fields, F.explode(candidates).alias("window_idx")
    )
    w = F.col("window_idx") * F.lit(width)
    keep = (F.unix_micros("def_ts") >= w - F.lit(slack)) & (
        F.unix_micros("def_ts") < w + F.lit(width + slack)
    )
    return exploded.where(keep)


def label_grid(
    samples: DataFrame,
    defs: DataFrame,
    kind: SignalKind,
    window_hours: int,
    slack_hours: int,
    def_fields: tuple[str, ...] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Samples paired with every metadata version in the band of the sample's own grid window.

    With ``how="left"`` a sample without any is kept once, with a null ``id``.
    """
    fields = def_fields or kind.def_fields
    gdefs = grid_band_defs(defs, window_hours, slack_hours, fields)
    with_idx = samples.withColumn("window_idx", grid_index("ts", window_hours))
    joined = with_idx.join(
        gdefs,
        (with_idx[kind.signal_col] == gdefs["id"]) & (with_idx["window_idx"] == gdefs["window_idx"]),
        how,
    )
    return joined.drop(gdefs["window_idx"])


def page_order(kind: SignalKind) -> list[Column]:
    """Row order of a subject's extract: real time, sequence, signal, metadata time, labels."""
    return [
        F.col("ts").asc(),
        F.col("sequence_number").asc(),
        F.col("id").asc(),
        F.col("def_ts").asc(),
        *[F.col(c).asc_nulls_first() for c in kind.order_labels],
    ]
