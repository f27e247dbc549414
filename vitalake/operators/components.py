"""Connected components of records linked through shared attribute values.

Links are kept as (node, attribute value) pairs, never as node pairs, so a value shared
by millions of nodes costs one row per node. Each round gives every attribute value the
smallest label among its nodes and every node the smallest label among its values, both
as grouped minimums with map-side combining; then every node takes its label's own label
(pointer jumping, since a label is itself a node of the same component), which shortens long
chains geometrically instead of one link per round. Rounds repeat until no label changes.
The labels are checkpointed each round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.sources.warehouse import reliable_checkpoint


def min_label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id connected to the node.

    ``nodes`` has a column ``node``; ``links`` has ``node`` and ``value`` (non-null).
    """
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    links = reliable_checkpoint(links.select("node", "value").distinct())
    labels = reliable_checkpoint(labels)
    changed = True
    while changed:
        value_label = links.join(labels, "node").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = links.join(value_label, "value").groupBy("node").agg(F.min("vlabel").alias("offer"))
        stepped = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("label"))
        parents = stepped.select(F.col("node").alias("label"), F.col("label").alias("_parent"))
        updated = stepped.join(parents, "label", "left").select(
            "node", F.least("label", F.coalesce("_parent", "label")).alias("label"), "_old").select(
            "node", "label", (F.col("label") < F.col("_old")).alias("_changed"))
        updated = reliable_checkpoint(updated)
        changed = updated.where("_changed").take(1)
        labels = updated.drop("_changed")
    return labels.withColumnRenamed("label", "component")
