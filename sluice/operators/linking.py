"""Connected components of device identifiers that occur together in records.

Each record links its identifiers as a star around its least one (never all
pairs), so the edge count grows with the identifiers per record, not their
square.  Components are found by min-label propagation with pointer jumping:
every round a node takes the least label among itself and its neighbours,
then the label of its label.  Labels only decrease, so the loop ends, at the
least identifier of each component.  Every round's labels are written under
the checkpoint folder, which keeps the lineage one round long.  The label table
has a row per identifier and so grows with the log: it is joined by a shuffle
unless Spark finds it small, and never sent whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialize


def star_edges(ids: DataFrame, col: str = "ids") -> DataFrame:
    """Undirected edges (src, dst), both directions, from each row's identifier set."""
    hub = F.array_min(col)
    spokes = ids.select(hub.alias("_hub"), F.explode(col).alias("_other")).where(F.col("_hub") != F.col("_other"))
    one_way = spokes.select(F.col("_hub").alias("src"), F.col("_other").alias("dst"))
    both = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def components(ids: DataFrame, col: str = "ids") -> DataFrame:
    """(node, label) with label the least identifier of the node's component."""
    ids = materialize(ids.select(col).distinct(), "identifiers")
    nodes = ids.select(F.explode(col).alias("node")).distinct()
    edges = materialize(star_edges(ids, col), "edges")
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "labels")
    while True:
        lookup = labels.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        seen = edges.join(lookup, F.col("dst") == F.col("_n"))
        from_neighbours = seen.groupBy(F.col("src").alias("node")).agg(F.min("_l").alias("_nl"))
        stepped = labels.join(from_neighbours, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("_nl", "label")).alias("_step")
        )
        jumped = stepped.join(lookup, F.col("_step") == F.col("_n"), "left").select(
            "node", "label", F.least("_step", F.coalesce("_l", "_step")).alias("new_label")
        )
        step = materialize(jumped, "labels-step")
        changed = step.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = step.select("node", F.col("new_label").alias("label"))
        if changed == 0:
            return labels
