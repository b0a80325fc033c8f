"""Extracts that a site writes as query text.

A text is a ``SELECT`` over the tables, which it names in braces, such as ``{numeric_value}``. Paging and
resuming need four columns in its result: ``patient_id``, ``ts``, ``sequence_number`` and ``id``. Every text
is checked before anything is written, and one that can't be used is refused with a reason.

All pages of a pass appear together. They are written into a folder of their own, which readers skip
until the pass has saved its cursors. That one write both shows the pages and moves the cursors, so a pass
that breaks off leaves nothing behind that counts, and the next one reads the same rows again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import Formatter

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from monitrail.functions.timefn import grid_index, shift_days
from monitrail.operators.numbering import number_rows
from monitrail.plans.extraction import Extraction, advance_cursors, page_names
from monitrail.plans.increment import IncrementRun
from monitrail.schemas import CURSORS, SCHEMAS
from monitrail.sources.files import write_line_pages
from monitrail.sources.state import StateStore
from monitrail.sources.tables import Tables

# Result columns that identify a person; they are never written.
IDENTIFYING = ("patient_id", "lifetime_id", "id_key")
PAGE_LINES = "value string, run_id string, extract string, subject string, page string"


@dataclass(frozen=True)
class QueryExtract:
    """A query text with the name under which its cursors and pages are kept, and its page size."""

    extract: str
    text: str
    rows_per_page: int = 1000

    @property
    def tag(self) -> str:
        return self.extract


RAW_NUMERIC = QueryExtract("raw_numeric", "SELECT *, numeric_id AS id FROM {numeric_value}")
BED_LOG = QueryExtract(
    "bed_log", "SELECT patient_id, ts, 0 AS sequence_number, admit_state AS id, clinical_unit, bed_label FROM {patient_state} WHERE bed_label IS NOT NULL", 10
)
# Two texts that can't be used: one lacks a column, one names a table that isn't there.
UNORDERED = QueryExtract("unordered", "SELECT patient_id, ts, numeric_id AS id, value FROM {numeric_value}")
MISSPELT = QueryExtract("misspelt", "SELECT *, numeric_id AS id FROM {numeric_values}")


def checked(extract: QueryExtract, tables: Tables) -> tuple[DataFrame | None, str | None]:
    """The result of a query text, or the reason why it is refused.

    The text is only analysed. It is read as a subquery, so a statement that would change something is refused.
    """
    try:
        named = {name for _, name, _, _ in Formatter().parse(extract.text) if name is not None}
        unknown = sorted(named - set(SCHEMAS))
        if unknown:
            return None, f"there is no table {unknown[0]!r}"
        found = tables.spark.sql(f"SELECT * FROM (\n{extract.text}\n)", **{name: getattr(tables, name) for name in named})
    except ValueError as error:
        return None, f"braces that name no table: {error}"
    except PySparkException as error:
        return None, str(error).split("\n")[0]
    types = {f.name.lower(): f.dataType for f in found.schema.fields}
    if len(types) < len(found.columns):
        return None, "two columns have the same name"
    for name, wanted in (("patient_id", T.StringType), ("ts", T.TimestampType), ("sequence_number", T.IntegralType), ("id", T.IntegralType)):
        if name not in types:
            return None, f"column {name} is missing"
        if not isinstance(types[name], wanted):
            return None, f"column {name} has type {types[name].simpleString()}"
    return found, None


def shifted(value: Column, dtype: T.DataType, days: Column) -> Column:
    """A value with its date, if it has one, moved by a number of days."""
    if isinstance(dtype, T.TimestampType):
        return shift_days(value, days)
    if isinstance(dtype, T.TimestampNTZType):
        return value + F.make_dt_interval(days)
    return F.date_add(value, days) if isinstance(dtype, T.DateType) else value


def pass_rows(run: Extraction, extract: QueryExtract, found: DataFrame, subjects: DataFrame) -> DataFrame:
    """The result rows that each subject has not had yet, with all columns of the result in ``row``."""
    packed = found.select(
        "patient_id", "ts", F.col("sequence_number").cast("long"), F.col("id").cast("long"),
        F.struct(*[F.col(f"`{c}`") for c in found.columns if c.lower() not in IDENTIFYING]).alias("row"),
    )
    return run.after_cursor(packed, "id", extract.extract, subjects).select("subject_no", "day_offset", "ts", "sequence_number", "id", "row")


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all pages under ``root`` whose pass was finished: ``extract, subject, page, value``."""
    saved = StateStore(spark, f"{root}/state").appended("cursors", T.StructType([*CURSORS.fields, T.StructField("run_id", T.StringType())]))
    try:
        lines = spark.read.schema(PAGE_LINES).option("lineSep", "\r\n").text(f"{root}/pages")
    except AnalysisException:
        lines = spark.createDataFrame([], PAGE_LINES)
    return lines.join(saved.select("run_id").distinct(), "run_id", "left_semi").select("extract", "subject", "page", "value")
