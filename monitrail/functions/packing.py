"""Compression of binary columns, for which Spark has no function of its own."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _zipped(content: pd.Series) -> pd.Series:
    return content.map(zlib.compress, na_action="ignore")


def _unzipped(content: pd.Series) -> pd.Series:
    return content.map(zlib.decompress, na_action="ignore")


def packed(content: str | Column) -> Column:
    """Binary content compressed with zlib; NULL stays NULL."""
    return F.pandas_udf(_zipped, "binary")(content)


def unpacked(content: str | Column) -> Column:
    """The inverse of ``packed``; fails on anything else."""
    return F.pandas_udf(_unzipped, "binary")(content)
