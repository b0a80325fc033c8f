"""File listings of the extraction output tree and the extract file sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker that separates a listed path from the extraction root.
DEFAULT_ROOT_MARKER = "/srv/extract/"


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with path, modification time, length and content.

    Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``, so
    status lives in tables rather than in marker files.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
    )
    return df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def with_rel_path(files: DataFrame, marker: str = DEFAULT_ROOT_MARKER) -> DataFrame:
    """Add ``rel_path``: the path after the first occurrence of ``marker``."""
    pos = F.instr(F.col("path"), marker)
    rel = F.when(pos > 0, F.col("path").substr(pos + F.lit(len(marker)), F.lit(1 << 30)))
    return files.withColumn("rel_path", F.coalesce(rel, F.col("path")))


def write_extract_pages(
    rendered: DataFrame,
    path: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = ("subject", "page"),
    order_by: Sequence[str] = (),
) -> None:
    """Write rendered extract rows as ``;``-separated, fully quoted CSV with a header per file.

    ``rendered`` holds text columns (see ``monitrail.functions.render``) plus the partition
    columns and the ``order_by`` columns. Each page is one task's one file, with its rows in
    ``order_by`` order. ``path`` belongs to this write alone: what an earlier try left there is replaced.

    Tasks move their own pages into place, as one process would take long over many thousands. So
    pages appear before all are written, and readers must wait until the write is known to be done.
    """
    spark = rendered.sparkSession
    # With a fixed number of tasks, as many small pages would otherwise be left to a few: making files takes the time, not their bytes.
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        rendered.repartition(tasks, *partition_by)
        .sortWithinPartitions(*partition_by, *order_by)
        .select(*partition_by, *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .option("header", True)
        .option("sep", ";")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\r\n")
        .partitionBy(*partition_by)
        .csv(path)
    )


def write_line_pages(lines: DataFrame, header: Column, path: str) -> None:
    """Write text lines as one file per subject and page, ``header`` first.

    ``lines`` has ``subject, page, position`` (from 1) and ``value``.
    """
    heads = lines.select("subject", "page").distinct().select("subject", "page", F.lit(0).cast("long").alias("position"), header.alias("value"))
    whole = lines.select("subject", "page", F.col("position").cast("long"), "value").unionByName(heads)
    whole = whole.repartition("subject", "page").sortWithinPartitions("subject", "page", "position").select("subject", "page", "value")
    whole.write.mode("overwrite").partitionBy("subject", "page").option("lineSep", "\r\n").text(path)
