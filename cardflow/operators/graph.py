"""Groups of client ids linked through shared card numbers (connected components).

The graph is bipartite: ids on one side, card numbers on the other, an edge
for every (id, card number) pair in the card table. Only cards held by at least
two ids can link anything, so the graph is first cut down to those edges.

Components are found by minimum-label propagation: each round passes the
smallest label across every shared card (two joins and two grouped minimums),
then lets every id jump to its label's own label (one join), which halves
long chains each round. Labels start as the ids themselves and only ever take
the value of another id of the same group and only decrease, so the loop ends,
and when nothing changes every group carries its smallest id. Every round is
checkpointed to the shared checkpoint folder: the plan stays short and a lost
executor costs one round. Every join is salted on its hot keys, so one card held
by very many ids, or one group holding a large share of all ids, is spread over
several tasks. The number of rounds grows with the logarithm of the
longest chain of shared cards, not with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.operators import joins


def linking_edges(df: DataFrame, node: str = "id", link: str = "cc_n") -> DataFrame:
    """Distinct (node, link) pairs whose link is held by at least two distinct nodes."""
    pairs = df.where(F.col(node).isNotNull() & F.col(link).isNotNull()).select(node, link).distinct()
    shared = pairs.groupBy(link).agg(F.count(F.lit(1)).alias("_holders")).where("_holders >= 2")
    return pairs.join(shared.select(link), link, "left_semi")


def connected_groups(
    df: DataFrame, node: str = "id", link: str = "cc_n", rows_per_task: int | None = None
) -> DataFrame:
    """One row per node in a group of at least two: ``node, group_id, group_size``.

    ``group_id`` is the smallest node of the group. ``rows_per_task`` bounds the
    rows of one key a join task takes (see ``operators.joins``).
    """
    per_task = rows_per_task or joins.ROWS_PER_TASK
    edges = workspace.cut_lineage(linking_edges(df, node, link))
    labels = workspace.cut_lineage(
        edges.select(node).distinct().withColumn("label", F.col(node))
    )
    # The edges never change between rounds, so their hot keys are found once.
    hot_nodes = joins.hot_keys(edges, node, per_task)
    hot_links = joins.hot_keys(edges, link, per_task)
    while True:
        link_labels = (
            joins.join_with_hot_keys(labels, edges, node, hot_nodes)
            .groupBy(link)
            .agg(F.min("label").alias("link_label"))
        )
        proposed = (
            joins.join_with_hot_keys(link_labels, edges, link, hot_links)
            .groupBy(node)
            .agg(F.min("link_label").alias("proposed"))
        )
        # Read three times below, so it is written once.
        spread = workspace.cut_lineage(labels.join(proposed, node, "left").select(
            node,
            F.col("label").alias("old_label"),
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("spread"),
        ))
        # Jump: an id takes the label its current label already reached. Every label is
        # the id of a node of the graph, so the inner join keeps every node.
        targets = spread.select(F.col(node).alias("spread"), F.col("spread").alias("_jump"))
        updated = workspace.cut_lineage(
            joins.salted_inner_join(targets, spread, "spread", per_task).select(
                node,
                "old_label",
                F.least(F.col("spread"), F.col("_jump")).alias("new_label"),
            )
        )
        changed = updated.where(F.col("new_label") != F.col("old_label")).limit(1).count()
        labels = updated.select(node, F.col("new_label").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return joins.salted_inner_join(sizes, labels, "label", per_task).select(
        node, F.col("label").alias("group_id"), "group_size"
    )
