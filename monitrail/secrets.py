"""Secrets and keys as scalar subqueries, so their values never appear in a query plan.

A Python literal passed to ``F.lit`` is printed by ``explain()`` and written to event logs. A
one-row DataFrame read through ``DataFrame.scalar()`` is evaluated once at run time and shows
in the plan only as ``scalar-subquery#N``.
"""

from __future__ import annotations

import os
import secrets as _secrets
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession


@dataclass(frozen=True)
class Secret:
    """A caller-supplied secret (pseudonym offsets) or AES key, bound to one Spark session."""

    spark: SparkSession
    value: bytes

    def column(self) -> Column:
        """The secret as a binary column (a scalar subquery)."""
        df = self.spark.createDataFrame([(bytearray(self.value),)], "v binary")
        return df.select("v").scalar()

    def text_column(self) -> Column:
        """The secret as hexadecimal text (a scalar subquery)."""
        df = self.spark.createDataFrame([(self.value.hex(),)], "v string")
        return df.select("v").scalar()

    def __repr__(self) -> str:
        return "Secret(<hidden>)"


def new_key(spark: SparkSession, nbytes: int = 32) -> Secret:
    """A fresh random AES key (256 bits by default) for one delivery run."""
    return Secret(spark, os.urandom(nbytes))


_SESSION_SECRETS: dict[tuple[str, str], Secret] = {}


def session_secret(spark: SparkSession, purpose: str) -> Secret:
    """A random secret that stays the same for the life of a Spark application.

    Used when a job runs without a caller-supplied secret; a production run passes its own.
    """
    app = spark.sparkContext.applicationId
    key = (app, purpose)
    if key not in _SESSION_SECRETS:
        _SESSION_SECRETS[key] = Secret(spark, _secrets.token_bytes(32))
    return _SESSION_SECRETS[key]
