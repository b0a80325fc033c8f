"""Text formats shared with older extraction sites: id lists, registry files and pointer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monitrail.functions.text import fold, unwrap_id, utf8_text, wrap_id
from monitrail.functions.timefn import parse_ts
from monitrail.schemas import REGISTRY


def id_list_lines(cohort: DataFrame, value_col: str = "value") -> DataFrame:
    """Id-list lines of a cohort: one ``('value')`` line per row, newest ``cohort_ts`` first.

    ``position`` numbers the lines from 1 and fixes their order in the written file.
    """
    from monitrail.operators.numbering import number_rows
    from monitrail.functions.timefn import MICROS_PER_DAY

    day_desc = -F.floor(F.unix_micros("cohort_ts") / F.lit(MICROS_PER_DAY))
    numbered = number_rows(
        cohort, by=[], order=[F.col("cohort_ts").desc(), F.col("patient_id").asc()], bucket=day_desc
    )
    return numbered.select(
        F.col("position").cast("int").alias("position"), wrap_id(value_col).alias("line")
    )


def write_id_list(lines: DataFrame, path: str) -> None:
    """Replace the id list at ``path`` with the lines, in ``position`` order."""
    lines.repartitionByRange("position").sortWithinPartitions("position").select("line").write.mode(
        "overwrite"
    ).text(path)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Identifiers of an id-list file: comment lines (starting with ``#``) skipped, ids unwrapped."""
    lines = spark.read.text(path)
    return lines.where(~F.col("value").startswith("#")).select(unwrap_id("value").alias("lifetime_id"))


def read_registry_text(spark: SparkSession, path: str, encoding: str = "UTF-16LE") -> DataFrame:
    """Import a legacy registry text into the registry table.

    ``path`` is one file or a folder of files that each begin with the header line; every file is read by
    a task of its own. Legacy files are little-endian UTF-16 (a leading byte-order mark only renames the first
    header column, which is read by position). The file is ``;``-delimited with a header line and ``number;id;offset;hash;`` rows, so each
    data line ends with an empty extra field. The hash and that field are dropped and ``id_key``
    is recomputed from the identifier.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    cols = raw.columns
    number, ident, offset = cols[0], cols[1], cols[2]
    out = raw.select(
        F.col(number).cast("long").alias("subject_no"),
        fold(F.col(ident)).alias("id_key"),
        F.col(ident).alias("lifetime_id"),
        F.col(offset).cast("int").alias("day_offset"),
    )
    return out.select(*REGISTRY.fieldNames())


# Pointer files of older extraction runs: subjN/ptr_export_LF.txt (numeric) and ..._HF.txt (wave).
POINTER_PATTERN = r"^subj([0-9]+)/ptr_export_(LF|HF)\.txt$"


def parse_pointer_files(files: DataFrame) -> DataFrame:
    """Cursor rows from pointer files ``counter;sequence;timestamp``; bad fields become NULL.

    ``files`` has ``rel_path`` and ``content``.
    """
    hits = files.where(F.col("rel_path").rlike(POINTER_PATTERN))
    text = utf8_text("content")
    parts = F.split(F.regexp_replace(text, r"[\r\n]+$", ""), ";")
    return hits.select(
        F.regexp_extract("rel_path", POINTER_PATTERN, 1).cast("long").alias("subject_no"),
        F.when(F.regexp_extract("rel_path", POINTER_PATTERN, 2) == "LF", F.lit("numeric"))
        .otherwise(F.lit("wave"))
        .alias("extract"),
        F.trim(F.get(parts, 0)).try_cast("long").alias("counter"),
        F.trim(F.get(parts, 1)).try_cast("long").alias("sequence_number"),
        parse_ts(F.get(parts, 2)).alias("ts"),
    )
