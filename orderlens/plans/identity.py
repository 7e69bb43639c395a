"""Resolving customer records that denote one person.

Names and city are folded (NFKD, marks removed, case folded, spaces
normalised); two ids are linked when some row of each agrees on all three
non-empty folded values. Links are transitive: clusters are the connected
components of the id-to-key memberships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import folded
from orderlens.operators.components import connected_components


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per distinct customer_id: ``cluster_id`` (the least id of its
    component, itself when unlinked) and ``cluster_size``."""
    parts = [folded(F.col(c), casefold=True) for c in ("first_name", "last_name", "city")]
    keyed = customers.select(
        "customer_id", F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)]).alias("match_key")
    )
    usable = keyed.where(
        F.col("match_key.k0").isNotNull() & (F.col("match_key.k0") != "")
        & F.col("match_key.k1").isNotNull() & (F.col("match_key.k1") != "")
        & F.col("match_key.k2").isNotNull() & (F.col("match_key.k2") != "")
    ).distinct()
    shared = usable.groupBy("match_key").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") >= 2)
    memberships = usable.join(shared.select("match_key"), "match_key", "left_semi")
    components = connected_components(memberships, "customer_id", "match_key")
    ids = customers.select("customer_id").distinct()
    resolved = ids.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("component"), F.col("customer_id")).alias("cluster_id")
    )
    sizes = resolved.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return resolved.join(sizes, "cluster_id").select(
        "customer_id", F.col("cluster_id").cast("bigint"), F.col("cluster_size").cast("bigint")
    )
