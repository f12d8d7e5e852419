"""Identity resolution: cluster devices and accounts that have been used together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedloom.feed.interactions import drop_nulls
from feedloom.operators.graphs import connected_components
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize


def build_identity_clusters(interactions: DataFrame) -> DataFrame:
    """Assign each device and user to a cluster, with the cluster's user and device counts.

    The cluster ID comes from its minimum user ID, or its device ID if it has no users. Each device
    is first mapped to its minimum user ID, so only shared devices leave edges to iterate over.
    """
    links = materialize(interactions.select("uuid", "user_id").distinct())
    devices = materialize(
        drop_nulls(links, "uuid").groupBy("uuid").agg(F.min("user_id").alias("node"))
    )
    edges = lookup_join(drop_nulls(links, "uuid", "user_id"), devices, ["uuid"]).select(
        "user_id", "node"
    )
    users = drop_nulls(links, "user_id").select("user_id").distinct()
    entities = devices.selectExpr(
        "'device' AS kind", "uuid AS member", "node"
    ).unionByName(
        users.selectExpr(
            "'user' AS kind", "string(user_id) AS member", "user_id AS node"
        )
    )
    members = materialize(
        lookup_join(entities, connected_components(edges), ["node"], "left").selectExpr(
            "kind",
            "member",
            "IF(node IS NULL, 'device:' || member, 'user:' || coalesce(root, node)) AS cluster_id",
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        expr("count_if(kind = 'user') AS users"),
        expr("count_if(kind = 'device') AS devices"),
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"]).select(
        *members.columns, "users", "devices"
    )
