"""One encrypted delivery pass.

Decide per file (``monitrail.operators.delivery.sync_plan``), encrypt the data files chosen for
sending, copy the changed clear files, replace the encrypted registry, and write the new manifest
only after every ciphertext was read back and decrypted to the content it stands for. A pass writes
into a folder of its own, so files of earlier passes stay. The decisions are kept outside the
destination, which never holds a data file in clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.operators.delivery import decrypt_registry, encrypt_registry, refresh_manifest, route_files, sha256_hex, sync_plan
from monitrail.schemas import MANIFEST
from monitrail.secrets import Secret
from monitrail.session import materialize
from monitrail.sources.files import DEFAULT_ROOT_MARKER
from monitrail.sources.state import StateStore


def export_registry(registry: DataFrame, dest: str, key: Secret) -> DataFrame:
    """Replace the encrypted registry under ``dest``; returns its text, decrypted from what was written, in blocks."""
    path = f"{dest}/registry"
    encrypted = encrypt_registry(registry, key.column())
    encrypted.write.mode("overwrite").parquet(path)
    return decrypt_registry(registry.sparkSession.read.schema(encrypted.schema).parquet(path), key.column())


def sync_encrypted(
    files: DataFrame,
    manifest: DataFrame,
    registry: DataFrame,
    dest: str,
    key: Secret,
    run_id: str,
    source_root: str = DEFAULT_ROOT_MARKER,
) -> DataFrame:
    """Run one pass into ``dest``; returns ``rel_path, action, encrypted, size`` per path.

    ``source_root`` is the folder that the files' paths are relative to. Layout under ``dest``:
    ``files/run_id=.../`` holds the ``(rel_path, dest_path, payload)`` rows of each pass
    (ciphertext for data files, content for clear files), ``registry/`` the encrypted registry
    and ``manifest/`` the manifest versions. A pass that is run again under its own ``run_id``
    replaces its own files only. Raises ``ValueError`` if a written file doesn't decrypt to its
    content; the manifest then stays as it was.
    """
    spark = files.sparkSession
    routed = route_files(files, source_root)
    plan = materialize(sync_plan(routed, manifest).drop("content"), "delivery-plan")
    k = key.column()
    chosen = plan.where(F.col("action").isin("send", "copy")).select("rel_path", "dest_path", "encrypted", "sha256")
    payload = F.when(F.col("encrypted"), F.aes_encrypt("content", k, F.lit("GCM"))).otherwise(F.col("content"))
    out = f"{dest}/files/run_id={run_id}"
    chosen.join(routed.select("rel_path", "content"), "rel_path").select(
        "rel_path", "dest_path", "encrypted", payload.alias("payload")
    ).write.mode("overwrite").parquet(out)

    plain = F.when(F.col("encrypted"), F.try_aes_decrypt("payload", k, F.lit("GCM"))).otherwise(F.col("payload"))
    written = spark.read.parquet(out).select("rel_path", sha256_hex(plain).alias("written"))
    wrong = chosen.join(written, "rel_path", "left").where(~F.col("sha256").eqNullSafe(F.col("written"))).count()
    if wrong:
        raise ValueError(f"{wrong} delivered files do not decrypt to their content")
    export_registry(registry, dest, key)
    store = StateStore(spark, dest)
    store.write_version("manifest", refresh_manifest(plan, run_id), store.next_version("manifest", MANIFEST))
    return plan.select("rel_path", "action", "encrypted", "size")
