"""Graph jobs over the direct-message contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import materialize


def contact_edges(cont: DataFrame) -> DataFrame:
    """Both directions of every contact pair, self-pairs excluded: (src, dst)."""
    c = cont.where(F.col("u1") != F.col("u2")).select("u1", "u2")
    return c.select(F.col("u1").alias("src"), F.col("u2").alias("dst")).unionByName(
        c.select(F.col("u2").alias("src"), F.col("u1").alias("dst"))
    )


def contact_degree(flat: DataFrame, cont: DataFrame) -> DataFrame:
    """Per user: distinct contacts (self excluded), DM rows sent and received."""
    deg = contact_edges(cont).groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("contacts"))
    dm = flat.where(F.col("message_from").isNotNull() & F.col("message_to").isNotNull())
    sent = dm.groupBy(F.col("message_from").alias("user_id")).agg(F.count(F.lit(1)).alias("sent"))
    received = (
        dm.where(F.col("message_from") != F.col("message_to"))
        .groupBy(F.col("message_to").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("received"))
    )
    return (
        deg.join(sent, "user_id", "left")
        .join(received, "user_id", "left")
        .select(
            "user_id",
            "contacts",
            F.coalesce("sent", F.lit(0)).alias("sent"),
            F.coalesce("received", F.lit(0)).alias("received"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node: (node, component_id).

    ``edges`` holds every link in both directions (src, dst). It is written once
    and read in every round. In a round each node takes the smallest label among
    itself and its neighbours (one join on the edge source, then a grouped minimum
    with map-side combine, so a hub's fan-out is reduced per task), then jumps to
    its label's own label (label(label(v)) is in the same component and no
    larger), which cuts the rounds on long chains from the diameter to about
    its logarithm. Rounds go on until no label changes. Each is written with
    ``checkpoint()`` into the shared checkpoint folder, so a lost executor
    replays at most one round.
    """
    edges = materialize(edges.select("src", "dst"))
    labels = materialize(edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
                         .select("node", F.least("node", "near").alias("label")))
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), "label")
            .unionByName(labels)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        hop = spread.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = spread.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("hop", "label")).alias("label")
        )
        step = materialize(
            jumped.join(labels.withColumnRenamed("label", "old"), "node")
            .select("node", "label", (F.col("label") != F.col("old")).alias("changed"))
        )
        labels = step.select("node", "label")
        if step.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component_id")


def contact_components(cont: DataFrame) -> DataFrame:
    """Connected groups of users linked by direct messages, with group size."""
    comp = connected_components(contact_edges(cont)).withColumnRenamed("node", "user_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component_id").select("user_id", "component_id", "size")


def merge_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``groups`` that new contacts change, and those of users new to it.

    ``groups`` is a result of ``contact_components``; ``pairs`` holds distinct contacts
    u1 < u2. Only groups that a new contact joins to another are looked at, each as a
    single node, so the cost depends on the new contacts, not on all earlier ones.
    """
    ends = pairs.select(F.explode(F.array("u1", "u2")).alias("user_id")).distinct()
    found = materialize(ends.join(groups, "user_id", "left").select(
        "user_id", F.coalesce("component_id", "user_id").alias("node"), F.coalesce("size", F.lit(1)).alias("size"), F.col("size").isNull().alias("new")))
    node = found.select("user_id", "node")
    links = pairs.join(node.toDF("u1", "src"), "u1").join(node.toDF("u2", "dst"), "u2").where("src != dst").select("src", "dst").distinct()
    joined = connected_components(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    sizes = found.select("node", "size").distinct().join(joined, "node").groupBy("component_id").agg(F.sum("size").cast("long").alias("size"))
    members = groups.select("user_id", F.col("component_id").alias("node")).unionByName(found.where("new").select("user_id", "node"))
    return members.join(joined.join(sizes, "component_id"), "node").select("user_id", "component_id", "size")


def friends_of_friends(cont: DataFrame, hub_limit: int = 500) -> DataFrame:
    """Non-contact pairs with common contacts, counting the shared contacts.

    A common contact with more than ``hub_limit`` contacts is ignored, which
    bounds the pairs one middle user can produce to hub_limit^2 / 2.
    """
    edges = contact_edges(cont)
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    mids = edges.join(deg.where(F.col("deg") <= hub_limit).select("src"), "src")
    a, b = mids.alias("a"), mids.alias("b")
    pairs = (
        a.join(b, (F.col("a.src") == F.col("b.src")) & (F.col("a.dst") < F.col("b.dst")))
        .select(F.col("a.dst").alias("user_left"), F.col("b.dst").alias("user_right"), F.col("a.src").alias("mid"))
        .groupBy("user_left", "user_right")
        .agg(F.count(F.lit(1)).alias("mutual"))
    )
    known = cont.select(F.col("u1").alias("user_left"), F.col("u2").alias("user_right"))
    return pairs.join(known, ["user_left", "user_right"], "left_anti")
