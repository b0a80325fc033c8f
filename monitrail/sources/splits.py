"""Even splits of a live sample table for parallel reads over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.functions.timefn import format_ts


def even_splits(samples: DataFrame, reads: int = 16) -> DataFrame:
    """At most ``reads`` ranges of ``ts`` with nearly equal numbers of rows: ``split_no, from_ts, to_ts, rows``.

    A range holds ``from_ts <= ts < to_ts``; the first has no lower and the last no upper bound, so rows that
    arrive later fall into one as well. The bounds come from a quantile sketch, which is exact to a
    hundredth of a range. No range is empty, and a time that many rows share is never cut.
    """
    micros = F.unix_micros("ts")
    shares = F.array(*[F.lit(i / reads) for i in range(1, reads)]) if reads > 1 else F.array(F.lit(0.0))
    least, cuts = samples.agg(F.min(micros), F.percentile_approx(micros, shares, F.lit(max(10_000, 200 * reads)))).first()
    bounds = F.array(*map(F.lit, sorted({c for c in cuts or [] if c > least}))).cast("array<bigint>")
    number = F.size(F.filter(bounds, lambda b: b <= micros)) + 1
    counted = samples.groupBy(number.alias("split_no")).agg(F.count(F.lit(1)).alias("rows"))
    bound = lambda at: F.timestamp_micros(F.get(bounds, at))
    return counted.select("split_no", bound(F.col("split_no") - 2).alias("from_ts"), bound(F.col("split_no") - 1).alias("to_ts"), "rows")


def split_predicates(splits: DataFrame) -> list[str]:
    """One SQL condition per range, for ``predicates`` of ``spark.read.jdbc``; there are as many as parallel reads."""
    rows = splits.select(format_ts("from_ts").alias("a"), format_ts("to_ts").alias("b")).orderBy("split_no").collect()
    return [" AND ".join([f"ts >= '{r['a']}'"] * (r["a"] is not None) + [f"ts < '{r['b']}'"] * (r["b"] is not None)) or "1 = 1" for r in rows]
