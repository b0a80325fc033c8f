"""Identity clusters: patient ids and lifetime ids that refer to one person.

Readmissions give one person several patient ids, and typing variants give one patient several
lifetime ids. The bipartite graph patient id - lifetime id key is split into connected components
by iterative label propagation: each round, every node takes the least label among its
neighbours, then the label of the node its label names (pointer jumping). Rounds are joins and
group-bys over the edge list; the label table is written to the checkpoint folder every round to
keep lineage short, and the loop ends when no label changes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.config import DEFAULT
from monitrail.functions.text import fold, folded_literals
from monitrail.session import materialize


def identity_edges(ids: DataFrame, patient_list: DataFrame, denylist: Iterable[str] = DEFAULT.denylist) -> DataFrame:
    """Distinct ``(patient_id, id_key)`` edges; empty, NULL and test keys are left out."""
    edges = ids.select("patient_id", fold("value").alias("id_key")).unionByName(
        patient_list.select("patient_id", fold("lifetime_id").alias("id_key"))
    )
    bad = folded_literals(denylist)
    return edges.where(
        F.col("patient_id").isNotNull() & F.col("id_key").isNotNull() & (F.col("id_key") != "") & ~F.col("id_key").isin(bad)
    ).distinct()


def connected_patients(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per patient node: ``cluster_id`` (least patient id of its component) and ``keys``.

    ``nodes`` has one ``patient_id`` column; ``edges`` has ``patient_id`` and ``id_key``.
    Rounds run until no label changes; labels only ever decrease, so the loop always ends.
    """
    labels = materialize(nodes.select("patient_id", F.col("patient_id").alias("label")).distinct(), "labels")
    while True:
        key_label = edges.join(labels, "patient_id").groupBy("id_key").agg(F.min("label").alias("klabel"))
        offered = edges.join(key_label, "id_key").groupBy("patient_id").agg(F.min("klabel").alias("offer"))
        stepped = labels.join(offered, "patient_id", "left").select(
            "patient_id",
            F.col("label").alias("_old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"),
        )
        # Pointer jumping: a node's label names a node of the same component, whose own label
        # may be smaller still. Taking it halves path lengths, so long chains need about
        # log(length) rounds instead of length.
        hop = labels.select(F.col("patient_id").alias("label"), F.col("label").alias("_hop"))
        new = materialize(
            stepped.join(hop, "label", "left").select(
                "patient_id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"
            ),
            "labels",
        )
        moved = new.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if moved == 0:
            break
    keys = (
        edges.join(labels, "patient_id")
        .groupBy("label")
        .agg(F.countDistinct("id_key").alias("keys"))
    )
    return labels.join(keys, "label", "left").select(
        "patient_id", F.col("label").alias("cluster_id"), F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys")
    )
