"""Connected components of customer records linked by shared email or phone.

Records and the groups they belong to (a person key, a phone number) form a
bipartite graph. Each group is replaced by links from its members to the
first of them, and these links are shortened until each record is linked
to the smallest of its component. No pairs within a group are ever formed, so
a phone number shared by millions of records costs one link for each. Each
round is checkpointed, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clientele.session import stable

MIN_PHONE_DIGITS = 8


def memberships(identity: DataFrame) -> DataFrame:
    """(customer_id, group) pairs: every record's person key, and its phone if long enough."""
    digits = F.length(F.regexp_replace(F.col("phone_clean"), r"[^0-9]", ""))
    by_key = identity.select("customer_id", F.concat(F.lit("k:"), F.col("customer_key")).alias("grp"))
    by_phone = identity.filter(F.coalesce(digits >= MIN_PHONE_DIGITS, F.lit(False))).select(
        "customer_id", F.concat(F.lit("p:"), F.col("phone_clean")).alias("grp"))
    return by_key.unionByName(by_phone).distinct()


def connected_components(members: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Groups of one node link nothing, and nodes with no other group are their
    own component: neither takes part in the rounds.
    """
    members = stable(members)
    shared = members.groupBy("grp").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).where("first < last")
    found = _spread_labels(members.join(shared.drop("last"), "grp")).unionByName(members.select("customer_id", F.col("customer_id").alias("label")))
    return found.groupBy("customer_id").agg(F.min("label").alias("label"))


def _smallest_links(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("customer_id").alias("_node")).agg(F.min("label").alias("_least"))


def _spread_labels(members: DataFrame) -> DataFrame:
    """Label the nodes with a smaller one in their component with the smallest of it.

    Each member is linked to the first of its group. In a round, a node keeps the smallest of its links, and
    its other neighbours are linked to that one instead. Then each link goes on to where its end is linked,
    so long chains of linked records converge in about log-many rounds. There are never more links than at
    the start.
    """
    links = stable(members.where("customer_id > first").select("customer_id", F.col("first").alias("label")).distinct())
    while True:
        kept = F.col("label") == F.col("_least")
        hooked = links.join(_smallest_links(links), F.col("customer_id") == F.col("_node")).select(
            F.when(kept, F.col("customer_id")).otherwise(F.col("label")).alias("customer_id"), F.col("_least").alias("label"), (~kept).alias("moved"))
        jumped = hooked.join(_smallest_links(hooked), F.col("label") == F.col("_node"), "left").select(
            "customer_id", F.coalesce("_least", "label").alias("label"), (F.col("moved") | F.col("_least").isNotNull()).alias("moved"))
        new = stable(jumped.groupBy("customer_id", "label").agg(F.bool_or("moved").alias("moved")))
        links = new.select("customer_id", "label")
        if new.where("moved").isEmpty():
            return links


def identity_components(identity: DataFrame) -> DataFrame:
    """One row per customer_id with its component, component size and people merged."""
    nodes = identity.groupBy("customer_id").agg(F.min("customer_key").alias("customer_key"))
    labels = connected_components(memberships(identity))
    tagged = nodes.join(labels, "customer_id").withColumnRenamed("label", "component_id")
    # A record id that carries several emails contributes every one of its person keys.
    keys = identity.select("customer_id", "customer_key").distinct().join(labels, "customer_id")
    sizes = keys.groupBy(F.col("label").alias("component_id")).agg(
        F.count_distinct("customer_id").alias("component_size"),
        F.count_distinct("customer_key").alias("people_merged"))
    return tagged.join(sizes, "component_id").select(
        "customer_id", "customer_key", "component_id", "component_size", "people_merged")
