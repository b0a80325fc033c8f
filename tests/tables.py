"""Hand-built tables for edge-case tests. All identifiers and values are made up for the tests."""

from __future__ import annotations

from monitrail.schemas import SCHEMAS
from monitrail.sources.tables import Tables


def make_tables(spark, **rows) -> Tables:
    """Tables holding exactly the given rows (tuples in schema order); other tables are empty."""
    overrides = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return Tables(spark, None, overrides)
