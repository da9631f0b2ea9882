"""Connected components over shared keys, by iterative min-label propagation.

Records and the keys they carry form a bipartite graph (a record is linked to
each of its keys, never to every other record with the same key), so a key
held by a huge number of records costs rows linear in that number, not
quadratic. Each round gives every key the smallest label among its records
and every record the smallest label among its keys, then every record the
label of its label (pointer jumping), until no label changes.
Every round's labels are checkpointed, so lineage stays short and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.spread import join_spread
from ridgeline.session import checkpoint_root


def min_label_components(records: DataFrame, memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Label every record with the smallest record id reachable through shared keys.

    ``records`` holds one row per record id (column ``node``); ``memberships``
    holds (node, key) pairs. Output: node, ``component``.
    """
    checkpoint_root(records.sparkSession)
    members = memberships.select(node, key).distinct().checkpoint(eager=True)
    labels = records.select(node, F.col(node).alias("component")).checkpoint(eager=True)
    while True:
        key_labels = members.join(labels, node).groupBy(key).agg(F.min("component").alias("_kl"), F.count(F.lit(1)).alias("_n"))
        offered = join_spread(members, key_labels, key, "_n", node).groupBy(node).agg(F.min("_kl").alias("_offer"))
        stepped = labels.join(offered, node, "left").select(
            node, F.least("component", F.coalesce("_offer", "component")).alias("component"), F.col("component").alias("_old")
        )
        # Pointer jumping: a label is itself a record id, so take that record's
        # label too. Labels never exceed the record's own id, so this only
        # lowers them, and long chains settle in logarithmically many rounds.
        jumps = stepped.select(F.col(node).alias("component"), F.col("component").alias("_jump"))
        updated = (
            stepped.join(jumps, "component", "left")
            .select(node, F.least("component", F.coalesce("_jump", "component")).alias("component"), "_old")
            .checkpoint(eager=True)
        )
        changed = updated.filter(F.col("component") < F.col("_old")).limit(1).count()
        labels = updated.select(node, "component")
        if changed == 0:
            return labels
