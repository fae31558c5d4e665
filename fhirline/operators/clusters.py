"""Connected components of organizations linked by shared identifiers.

The graph is kept bipartite (organization id -- identifier) so no pair of ids is ever
materialized, even when one identifier is shared by a large share of all organizations.
Labels shrink to the least id reachable: each round takes the least label per identifier and
then the least label per id, both as grouped minimums with map-side partial aggregation, and
then lets every id take the label of its label (pointer jumping), so a long chain of linked ids
collapses in about log(length) rounds instead of one round per link.
Each round's labels are checkpointed to the cluster's checkpoint directory, so lineage stays
short and a lost executor never replays earlier rounds. A small graph is kept in one partition, where
a round is a single short task instead of a row of shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.session import ensure_checkpoint_dir

#: Graphs of at most this many (node, link) rows are kept in one partition.
SMALL_GRAPH = 100_000


def connected_components(memberships: DataFrame, node: str = "id", link: str = "link") -> DataFrame:
    """(node, label, size) for nodes sharing a link value with another node.

    `memberships` holds (node, link) rows; label is the least node of the component.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    edges = memberships.select(F.col(node).alias("n"), F.col(link).alias("k")).distinct()
    shared = edges.groupBy("k").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= 2).select("k")
    edges = edges.join(shared, "k", "left_semi").checkpoint()
    small = edges.count() <= SMALL_GRAPH

    def held(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if small else df

    edges = held(held(edges).checkpoint() if small else edges)
    labels = held(edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint())
    while True:  # labels only shrink, so they settle
        per_link = edges.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        proposed = edges.join(per_link, "k").groupBy("n").agg(F.min("kl").alias("label"))
        target = proposed.select(F.col("n").alias("_t"), F.col("label").alias("_tl"))
        jumped = proposed.join(target, proposed["label"] == target["_t"], "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label")
        )
        fresh = held(jumped.checkpoint())
        changed = fresh.alias("a").join(labels.alias("b"), "n") \
            .where(F.col("a.label") < F.col("b.label")).limit(1).count()
        labels = fresh
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("n").alias(node), "label", "size")


def org_duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """(id, cluster, size) from distinct (system, value, id) identifier claims."""
    memberships = pairs.select("id", F.struct("system", "value").alias("link"))
    comps = connected_components(memberships)
    return comps.select("id", F.col("label").alias("cluster"), "size")
