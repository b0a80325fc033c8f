"""Delivery passes over a folder whose files keep growing.

Extraction appends to its files, so most of what changed since the last pass is new text at the end
of files that the destination already holds. A pass

* looks at the listing alone (path, length, time) and reads only files that are new or changed;
* sends only the part of a file after the content that the destination holds, or the whole file
  if it doesn't begin with that content;
* compresses and then encrypts the parts of data files;
* puts the files back together from their parts, checks them by hash, and only then saves the manifest.

Under the destination folder, ``parts/pass_no=.../`` holds what each pass sent, ``manifest/`` what the
destination holds after each pass and ``seen/`` the state of the source files. A pass that breaks off saves
no manifest; the next one has the same number and replaces its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.functions.packing import packed, unpacked
from monitrail.operators.delivery import growth_action, route_files, sha256_hex
from monitrail.schemas import MANIFEST
from monitrail.secrets import Secret
from monitrail.session import materialize
from monitrail.sources.files import DEFAULT_ROOT_MARKER
from monitrail.sources.state import StateStore

# The manifest, and the pass that last sent the file as a whole.
HELD = T.StructType([*MANIFEST.fields, T.StructField("whole_in", T.LongType())])
SEEN = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("sha256", T.StringType()),
    ]
)
PARTS = "rel_path string, whole_in long, from_byte long, encrypted boolean, payload binary, pass_no long"


def _action() -> Column:
    """What to do with a file, given its hash and length and what the destination holds (``m_`` columns)."""
    same = F.coalesce(F.col("m_sha256") == F.col("sha256"), F.lit(False))
    return F.when(F.col("is_data"), growth_action()).when(same, F.lit("skip")).otherwise(F.lit("copy"))


def files_to_read(listing: DataFrame, seen: DataFrame, held: DataFrame) -> DataFrame:
    """``listing`` with the last known hash of each file and ``read``: whether its content is needed.

    It is if the file is new, has another length or time than before, or has yet to be sent.
    """
    before = seen.select("rel_path", F.col("length").alias("_length"), F.col("modification_time").alias("_time"), "sha256")
    known = listing.join(before, "rel_path", "left").join(held, "rel_path", "left")
    same = F.coalesce((F.col("length") == F.col("_length")) & (F.col("modification_time") == F.col("_time")), F.lit(False))
    return known.withColumn("read", ~same | _action().isin("send", "copy")).drop("_length", "_time")


def deliver_growth(files: DataFrame, dest: str, key: Secret, source_root: str = DEFAULT_ROOT_MARKER) -> DataFrame:
    """One pass from ``files`` (path, modification time, length, content) to the folder ``dest``.

    Returns one row per source file: ``pass_no, rel_path, action`` (as in ``operators.delivery.sync_plan``),
    ``sent_bytes`` before compression and encryption, and ``held_sha256``, the hash of what the destination
    holds afterwards. Files that left the source stay at the destination. Raises ``ValueError`` if a file
    can't be put together again; the manifest then stays as it was.
    """
    spark = files.sparkSession
    store = StateStore(spark, dest)
    pass_no = store.next_version("manifest", HELD) + 1
    manifest = store.snapshot("manifest", HELD)
    held = manifest.select("rel_path", F.col("size").alias("m_size"), F.col("sha256").alias("m_sha256"), F.col("whole_in").alias("m_whole_in"))
    listing = route_files(files, source_root)
    looked = materialize(
        files_to_read(listing.select("rel_path", "is_data", "length", "modification_time"), store.snapshot("seen", SEEN), held), "delivery-listing"
    )

    # The file source skips the content of files older than a bound on their time.
    oldest = looked.where("read").agg(F.min(F.unix_micros("modification_time"))).first()[0]
    recent = listing.where(F.col("modification_time") >= F.timestamp_micros(F.lit(oldest or 0)))
    begins = F.coalesce(sha256_hex(F.substring("content", F.lit(1), F.col("m_size").cast("int"))) == F.col("m_sha256"), F.lit(False))
    hashed = (
        looked.where("read").drop("read", "sha256").join(recent.select("rel_path", "content"), "rel_path")
        .select(*[c for c in looked.columns if c not in ("read", "sha256")], sha256_hex("content").alias("sha256"), begins.alias("_begins"))
    )
    unread = looked.where("NOT read").drop("read").withColumn("_begins", F.lit(False)).select(*hashed.columns)
    moved = F.col("action").isin("send", "copy")
    tail = moved & F.col("_begins")
    plan = materialize(
        hashed.unionByName(unread).withColumn("action", _action())
        .withColumn("from_byte", F.when(tail, F.col("m_size")).otherwise(F.lit(0)).cast("long"))
        .withColumn("whole_in", F.when(tail | ~moved, F.col("m_whole_in")).otherwise(F.lit(pass_no)).cast("long")),
        "delivery-plan",
    )

    secret = key.column()
    sent = plan.where(moved).select("rel_path", "whole_in", "from_byte", F.col("is_data").alias("encrypted")).join(recent.select("rel_path", "content"), "rel_path")
    part = F.expr("substring(content, cast(from_byte as int) + 1)")
    parts = sent.select("rel_path", "whole_in", "from_byte", "encrypted", part.alias("part"))
    data = parts.where("encrypted").withColumn("payload", F.aes_encrypt(packed("part"), secret, F.lit("GCM")))
    clear = parts.where("NOT encrypted").withColumn("payload", F.col("part"))
    data.unionByName(clear).drop("part").withColumn("pass_no", F.lit(pass_no)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("pass_no").parquet(f"{dest}/parts")

    sent_now = plan.where(moved).select("rel_path", "whole_in", F.col("length").alias("size"), "sha256")
    restored = _restored(spark, dest, sent_now, secret, pass_no).select("rel_path", sha256_hex("content").alias("_restored"))
    wrong = sent_now.join(restored, "rel_path", "left").where(~F.col("sha256").eqNullSafe(F.col("_restored"))).count()
    if wrong:
        raise ValueError(f"{wrong} delivered files can't be put together again")

    store.write_version("seen", plan.select(*SEEN.fieldNames()), pass_no - 1)
    run_id = F.lit(f"pass-{pass_no}")
    now = plan.where(moved).select("rel_path", F.col("length").alias("size"), "sha256", F.col("is_data").alias("encrypted"), run_id.alias("run_id"), "whole_in")
    kept = manifest.join(now.select("rel_path"), "rel_path", "left_anti")
    store.write_version("manifest", kept.unionByName(now), pass_no - 1)
    return plan.select(
        F.lit(pass_no).cast("int").alias("pass_no"), "rel_path", "action",
        F.when(moved, F.col("length") - F.col("from_byte")).otherwise(F.lit(0)).cast("long").alias("sent_bytes"),
        F.when(moved, F.col("sha256")).otherwise(F.col("m_sha256")).alias("held_sha256"),
    )


def _restored(spark: SparkSession, dest: str, wanted: DataFrame, secret: Column, last_pass: int) -> DataFrame:
    """The content of the ``wanted`` files (``rel_path, whole_in``) from the parts of passes up to ``last_pass``."""
    parts = spark.read.schema(PARTS).parquet(f"{dest}/parts").where(F.col("pass_no") <= last_pass)
    mine = parts.join(wanted.select("rel_path", "whole_in"), ["rel_path", "whole_in"], "left_semi")
    data = mine.where("encrypted").withColumn("plain", F.aes_decrypt("payload", secret, F.lit("GCM"))).withColumn("plain", unpacked("plain"))
    plain = data.unionByName(mine.where("NOT encrypted").withColumn("plain", F.col("payload")))
    return plain.groupBy("rel_path").agg(F.expr("listagg(plain) WITHIN GROUP (ORDER BY from_byte, pass_no)").alias("content"))


def restored_files(spark: SparkSession, dest: str, key: Secret) -> DataFrame:
    """Every file that the destination holds, put together from its parts: ``rel_path, content``."""
    store = StateStore(spark, dest)
    return _restored(spark, dest, store.snapshot("manifest", HELD), key.column(), store.next_version("manifest", HELD))
