"""Change-aware, encrypted delivery of the extraction tree to a second site.

A file listing (path, length, content) is compared with the destination manifest (what was last
delivered: relative path, size and SHA-256 of the plain content). Data files (``.csv`` pages)
travel AES-GCM encrypted and are replaced only when missing or grown by more than a tolerance;
other files travel in clear and are copied when missing or changed. Nothing at the destination is
ever deleted. All decisions are joins on ``rel_path``; contents are hashed and encrypted by
built-in Spark functions, one file per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.config import DEFAULT
from monitrail.functions.text import utf8_text
from monitrail.sources.files import DEFAULT_ROOT_MARKER, with_rel_path

DATA_MARK = ".csv"
ENCRYPTED_SUFFIX = ".gpg"


def sha256_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of binary content."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c, 256)


def route_files(files: DataFrame, marker: str = DEFAULT_ROOT_MARKER) -> DataFrame:
    """Per file: ``rel_path``, whether it is a data file, its route and destination path."""
    rel = with_rel_path(files, marker)
    is_data = F.col("rel_path").contains(DATA_MARK)
    return rel.withColumn("is_data", is_data).withColumn(
        "route", F.when(is_data, F.lit("encrypt")).otherwise(F.lit("copy"))
    ).withColumn(
        "dest_path",
        F.when(is_data, F.concat(F.col("rel_path"), F.lit(ENCRYPTED_SUFFIX))).otherwise(F.col("rel_path")),
    )


def _with_manifest(routed: DataFrame, manifest: DataFrame) -> DataFrame:
    m = manifest.select(
        "rel_path",
        F.col("size").alias("m_size"),
        F.col("sha256").alias("m_sha256"),
        F.col("encrypted").alias("m_encrypted"),
        F.col("run_id").alias("m_run_id"),
    )
    return routed.withColumn("sha256", sha256_hex("content")).join(m, "rel_path", "left")


def hash_diff(routed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Clear files: ``copy`` when missing at the destination or changed, else ``skip``."""
    clear = _with_manifest(routed.where(F.col("route") == "copy"), manifest)
    same = F.col("m_sha256").isNotNull() & (F.col("m_sha256") == F.col("sha256"))
    return clear.select(
        "rel_path", "sha256", F.when(same, F.lit("skip")).otherwise(F.lit("copy")).alias("action")
    )


def growth_action(tolerance: int = DEFAULT.growth_tolerance) -> Column:
    """Decision for a data file joined to its manifest row, first matching rule wins."""
    return (
        F.when(F.col("m_size").isNull(), F.lit("send"))
        .when(F.col("length") > F.col("m_size") + F.lit(tolerance), F.lit("send"))
        .when(F.col("sha256") == F.col("m_sha256"), F.lit("skip"))
        .otherwise(F.lit("conflict"))
    )


def growth_diff(routed: DataFrame, manifest: DataFrame, tolerance: int = DEFAULT.growth_tolerance) -> DataFrame:
    """Data files: ``send`` if missing or grown by more than ``tolerance`` bytes; ``skip`` if
    unchanged; ``conflict`` if changed but not grown enough to be replaced."""
    data = _with_manifest(routed.where(F.col("route") == "encrypt"), manifest)
    return data.select(
        "rel_path",
        (F.col("length") - F.col("m_size")).alias("growth"),
        growth_action(tolerance).alias("action"),
        "length",
        "content",
        "sha256",
    )


def removable_sources(routed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data files whose exact content (by hash) is already at the destination.

    Only a list; deleting the sources is a separate, opt-in step.
    """
    data = routed.where(F.col("route") == "encrypt").withColumn("sha256", sha256_hex("content"))
    held = manifest.select("rel_path", F.col("sha256"))
    return data.join(held, ["rel_path", "sha256"], "left_semi").select("rel_path", "length")


def sync_plan(routed: DataFrame, manifest: DataFrame, tolerance: int = DEFAULT.growth_tolerance) -> DataFrame:
    """Decision for every source file and every destination-only path.

    Data files: ``send``, ``skip`` or ``conflict`` (see ``growth_diff``); clear files ``copy``
    or ``skip``; paths only at the destination are ``untouched``.
    """
    joined = _with_manifest(routed, manifest)
    clear_action = F.when(
        F.col("m_sha256").isNotNull() & (F.col("m_sha256") == F.col("sha256")), F.lit("skip")
    ).otherwise(F.lit("copy"))
    src = joined.select(
        "rel_path",
        F.when(F.col("is_data"), growth_action(tolerance)).otherwise(clear_action).alias("action"),
        F.col("is_data").alias("encrypted"),
        F.col("length").alias("size"),
        "dest_path",
        "content",
        "sha256",
        "m_size",
        "m_sha256",
        "m_encrypted",
        "m_run_id",
    )
    only_dest = manifest.join(routed.select("rel_path"), "rel_path", "left_anti").select(
        "rel_path",
        F.lit("untouched").alias("action"),
        F.col("encrypted"),
        F.col("size"),
        F.lit(None).cast("string").alias("dest_path"),
        F.lit(None).cast("binary").alias("content"),
        F.lit(None).cast("string").alias("sha256"),
        F.col("size").alias("m_size"),
        F.col("sha256").alias("m_sha256"),
        F.col("encrypted").alias("m_encrypted"),
        F.col("run_id").alias("m_run_id"),
    )
    return src.unionByName(only_dest)


def encrypt_payloads(chosen: DataFrame, key: Column) -> DataFrame:
    """AES-256-GCM ciphertext of each chosen file, with a decryption check.

    GCM uses a random nonce per file, so the ciphertext differs on every run; a wrong key or an
    altered byte makes ``aes_decrypt`` fail instead of returning data. ``key`` is a scalar
    subquery (``monitrail.secrets.Secret.column``) and never a literal in the plan.
    """
    enc = chosen.withColumn("payload", F.aes_encrypt("content", key, F.lit("GCM")))
    return enc.withColumn(
        "round_trip", F.aes_decrypt("payload", key, F.lit("GCM")) == F.col("content")
    ).withColumn("plain_sha256", sha256_hex("content"))


def refresh_manifest(plan: DataFrame, run_id: str | Column) -> DataFrame:
    """Destination manifest after a pass: sent and copied files get their new size and hash."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    moved = F.col("action").isin("send", "copy")
    kept = F.col("m_sha256").isNotNull()
    return plan.where(moved | kept).select(
        "rel_path",
        F.when(moved, F.col("size")).otherwise(F.col("m_size")).alias("size"),
        F.when(moved, F.col("sha256")).otherwise(F.col("m_sha256")).alias("sha256"),
        F.when(moved, F.col("encrypted")).otherwise(F.col("m_encrypted")).alias("encrypted"),
        F.when(moved, rid).otherwise(F.col("m_run_id")).alias("run_id"),
    )


# Header line of the delivered registry text, and the subject numbers that one block of it covers.
REGISTRY_HEADER = "subject_no;lifetime_id;day_offset"
REGISTRY_BLOCK = 100_000


def registry_text(registry: DataFrame, block_size: int = REGISTRY_BLOCK) -> DataFrame:
    """The registry as UTF-8 text in blocks: ``block``, ``rows`` and ``plain``.

    Block -1 is the header line. Each other one has the ``number;id;offset`` lines of ``block_size`` subject
    numbers. Joined by ``block``, they are one text sorted by subject number, which no task holds as a whole.
    """
    line = F.concat_ws(";", F.col("subject_no").cast("string"), F.col("lifetime_id"), F.col("day_offset").cast("string"))
    lines = registry.select(F.floor(F.col("subject_no") / block_size).alias("block"), F.struct("subject_no", line.alias("line")).alias("r"))
    in_order = F.array_join(F.transform(F.sort_array(F.collect_list("r")), lambda r: r["line"]), "\n")
    blocks = lines.groupBy("block").agg(F.count(F.lit(1)).alias("rows"), F.concat(in_order, F.lit("\n")).alias("text"))
    header = registry.sparkSession.range(1).select(
        F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("rows"), F.lit(REGISTRY_HEADER + "\n").alias("text")
    )
    return header.unionByName(blocks).select("block", "rows", F.encode("text", "UTF-8").alias("plain"))


def encrypt_registry(registry: DataFrame, key: Column, block_size: int = REGISTRY_BLOCK) -> DataFrame:
    """The blocks of the registry text encrypted on their own: ``block``, ``rows`` and ``payload``."""
    return registry_text(registry, block_size).select("block", "rows", F.aes_encrypt("plain", key, F.lit("GCM")).alias("payload"))


def decrypt_registry(encrypted: DataFrame, key: Column) -> DataFrame:
    """The blocks that ``registry_text`` gave; a wrong key or an altered byte fails."""
    return encrypted.select("block", "rows", F.aes_decrypt("payload", key, F.lit("GCM")).alias("plain"))


def registry_digest(blocks: DataFrame) -> DataFrame:
    """One row about the whole registry text: its ``rows`` and ``plain_sha256``.

    A SHA-256 depends on all bytes before, so one task reads the blocks in order, one after another.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sha = 0, hashlib.sha256()
        for batch in batches:
            rows += sum(batch.column(0).to_pylist())
            for plain in batch.column(1):
                sha.update(plain.as_buffer())
        yield pa.RecordBatch.from_pydict({"rows": [rows], "plain_sha256": [sha.hexdigest()]})

    in_order = blocks.repartition(1).sortWithinPartitions("block").select("rows", "plain")
    return in_order.mapInArrow(digest, "rows long, plain_sha256 string")


def leak_terms(registry: DataFrame, patient_list: DataFrame, min_length: int = 6) -> DataFrame:
    """Real identifiers that must never appear in a delivered file, lower-cased."""
    terms = (
        registry.select(F.trim("lifetime_id").alias("term"))
        .unionByName(patient_list.select(F.trim("patient_id").alias("term")))
        .unionByName(patient_list.select(F.trim("lifetime_id").alias("term")))
    )
    return (
        terms.where(F.col("term").isNotNull() & (F.length("term") >= min_length))
        .select(F.lower("term").alias("term"))
        .distinct()
    )


def leak_scan(routed: DataFrame, terms: DataFrame, size: int = 6, piece: int = 4096) -> DataFrame:
    """Files whose path or content contains a real identifier, ignoring case.

    The distinct strings of ``size`` characters in a file are joined with the first ``size`` of every
    identifier. Only the pairs found that way look up the text again and compare the whole
    identifier. Files are cut into pieces of ``piece`` characters for that, so the strings of a large file are
    never held together. Identifiers shorter than ``size`` are not looked for.
    """
    texts = routed.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.lit("path").alias("kind"), F.lower("path").alias("text")),
                F.struct(F.lit("content").alias("kind"), F.lower(utf8_text("content")).alias("text")),
            )
        ).alias("part"),
    ).select("path", "part.kind", "part.text")
    # Pieces overlap by what a string can reach into the next one.
    pieces = F.transform(
        F.sequence(F.lit(1), F.length("text"), F.lit(piece)), lambda at: F.substring(F.col("text"), at, F.lit(piece + size - 1))
    )
    cut = texts.where(F.length("text") >= size).select("path", "kind", F.explode(pieces).alias("piece")).where(F.length("piece") >= size)
    starts = F.transform(
        F.sequence(F.lit(1), F.length("piece") - F.lit(size - 1)), lambda i: F.substring(F.col("piece"), i, F.lit(size))
    )
    found = cut.select("path", "kind", F.explode(F.array_distinct(starts)).alias("start"))
    pairs = found.join(terms.select("term", F.substring("term", 1, size).alias("start")), "start").select("path", "kind", "term").distinct()
    hits = pairs.join(texts, ["path", "kind"]).where(F.contains("text", "term"))
    return hits.groupBy("path", "kind").agg(F.countDistinct("term").alias("terms"))
