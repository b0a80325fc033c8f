"""Reading extracted data pages back into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.functions.text import utf8_text
from monitrail.functions.timefn import parse_ts

# subjN/<name>.csv, where the name tells the extract: LF is numeric, HF is waveforms.
PAGE_PATTERN = r"^subj([0-9]+)/.*_export_(LF|HF)_.*\.csv$"
# Column of the table, header name in the page, and type.
FIELDS = (
    ("ts", "Timestamp", "timestamp"),
    ("sequence_number", "SequenceNumber", "bigint"),
    ("value", "Value", "double"),
    ("id", "Id", "bigint"),
    ("label", "Label", "string"),
    ("bed_label", "BedLabel", "string"),
    ("clinical_unit", "ClinicalUnit", "string"),
)


def page_lines(files: DataFrame) -> DataFrame:
    """One row per data line of the pages among ``files`` (``rel_path``, ``content``).

    Columns: ``rel_path, subject_no, extract, line``, the typed fields, and ``is_good``: whether
    the line has as many fields as its page's header and every time and number could be read.
    Empty fields and those that the header doesn't name are null.
    """
    pages = files.where(F.col("rel_path").rlike(PAGE_PATTERN)).select(
        "rel_path",
        F.regexp_extract("rel_path", PAGE_PATTERN, 1).cast("long").alias("subject_no"),
        F.when(F.regexp_extract("rel_path", PAGE_PATTERN, 2) == "LF", "numeric").otherwise("wave").alias("extract"),
        F.split(utf8_text("content"), "\r\n").alias("lines"),
    )
    lines = pages.select(
        "rel_path", "subject_no", "extract", F.get("lines", F.lit(0)).alias("header"), F.posexplode("lines").alias("at", "line")
    ).where("at > 0 AND line <> ''")

    def fields(line: str):
        return F.split(F.regexp_replace(line, '^"|"$', ""), '";"')

    cut = lines.withColumn("names", fields("header")).withColumn("texts", fields("line"))
    texts = {
        name: F.nullif(F.get("texts", F.array_position("names", F.lit(header)).cast("int") - 1), F.lit("")) for name, header, _ in FIELDS
    }
    typed = {
        name: parse_ts(texts[name]) if kind == "timestamp" else texts[name] if kind == "string" else texts[name].try_cast(kind)
        for name, _, kind in FIELDS
    }
    is_good = F.size("names") == F.size("texts")
    for name in texts:
        is_good = is_good & (texts[name].isNull() | typed[name].isNotNull())
    return cut.select("rel_path", "subject_no", "extract", "line", *[typed[n].alias(n) for n in typed], is_good.alias("is_good"))


def import_pages(files: DataFrame, root: str) -> DataFrame:
    """All good lines of the pages, each different row once.

    The other lines are written to ``root/quarantine`` with the file they are from.
    """
    lines = page_lines(files)
    lines.where("NOT is_good").select("rel_path", "line").write.parquet(f"{root}/quarantine")
    return lines.where("is_good").drop("rel_path", "line", "is_good").distinct()
