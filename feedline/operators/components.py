"""Connected components by hooking and pointer jumping.

Nodes are linked through shared groups.  Instead of emitting all pairs inside a
group, every member is linked to its group's smallest, so the number of links
stays linear in the input however large a group is.

In a round every label with smaller neighbours points to the smallest of them,
and pointers are followed until they end.  A chain of any length then has one
label, after a number of steps that grows with its logarithm.  Links between
labels that still differ go into the next round; there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import written


def _ends(pointers: DataFrame) -> DataFrame:
    """(label, end): where the pointers (label, end) lead when followed to the last."""
    while True:
        further = pointers.select(F.col("label").alias("end"), F.col("end").alias("further"))
        followed = written(pointers.join(further, "end", "left").select(
            "label", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("moved")),
            "component-pointers")
        pointers = followed.select("label", "end")
        if followed.where("moved").isEmpty():
            return pointers


def min_label_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Component label (smallest node id reachable) for every node of ``memberships``.

    ``memberships`` holds (node, group) pairs; nodes sharing a group are linked.
    """
    m = memberships.select(F.col(node).alias("node"), F.col(group).alias("grp"))
    hubs = m.groupBy("grp").agg(F.min("node").alias("small"))
    links = written(m.join(hubs, "grp").select(F.col("node").alias("large"), "small").distinct(), "component-links")
    labels = links.select(F.col("large").alias("node"), F.col("large").alias("label")).distinct()
    open_links = links.where("large != small")
    while not open_links.isEmpty():
        ends = _ends(open_links.groupBy(F.col("large").alias("label")).agg(F.min("small").alias("end")))
        labels = labels.join(ends, "label", "left").select("node", F.coalesce("end", "label").alias("label"))
        a, b = (ends.select(F.col("label").alias(side), F.col("end").alias(f"{side}_end")) for side in ("large", "small"))
        ended = open_links.join(a, "large", "left").join(b, "small", "left").select(
            F.coalesce("large_end", "large").alias("x"), F.coalesce("small_end", "small").alias("y")).where("x != y")
        open_links = written(ended.select(
            F.greatest("x", "y").alias("large"), F.least("x", "y").alias("small")).distinct(), "component-links")
    return labels
