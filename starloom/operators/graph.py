"""Connected components, and those of the seller-person purchase graph.

``connected_components`` alternates two steps that both hang nodes below the
smallest node they know. The *large* step links every neighbour greater than a
node to the smallest of the node and its neighbours; the *small* step does the
same for the smaller neighbours and the node itself. Chains shrink by a constant
factor per round, so rounds grow with the logarithm of the longest chain, and
the loop ends when the links are stars. Per-node minima are combined map-side
and joined back with joins that Spark can split, so a node with a large share of
all links does not end up in one task. Each round is checkpointed to the shared
checkpoint folder: the plan does not grow, and a lost executor costs one round.

In the purchase graph nodes are sellers (every seller with an item row) and
people (every ``customer_unique_id``); a seller and a person are linked when the
person bought an item from the seller. A component is named by the smallest node
id in it (binary string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def _with_least(links: DataFrame, by: str, how: str) -> DataFrame:
    """``links`` with the smallest node linked below the node in column ``by``.

    The second key makes Spark deal out both sides anew instead of joining where the
    minima were made. Only then can it split the links of one node over several tasks.
    """
    least = links.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("least"))
    return links.join(least, (F.col(by) == F.col("_node")) & (F.hash(by) == F.hash("_node")), how)


def _large_step(links: DataFrame) -> DataFrame:
    return _with_least(links, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_step(links: DataFrame) -> DataFrame:
    moved = _with_least(links, "high", "inner").select(
        F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("least").alias("low"))
    return moved.distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    ``edges`` has two columns of one orderable type. Direction, repeated edges
    and nulls do not matter; an edge from a node to itself makes a component of
    its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull())
    edges = edges.distinct().checkpoint()
    links = edges.where("high > low")
    before = None
    while (now := _state(links)) != before:
        links, before = _small_step(_large_step(links)).checkpoint(), now
    named = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    nodes = edges.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def purchase_edges(stg_orders: DataFrame, stg_order_items: DataFrame,
                   stg_customers: DataFrame) -> DataFrame:
    """Distinct (seller, person) pairs linked by at least one purchased item."""
    people = stg_customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    return (stg_order_items.select("order_id", F.col("seller_id").alias("seller"))
            .join(stg_orders.select("order_id", "customer_id"), "order_id", "inner")
            .join(people, "customer_id", "inner")
            .where(F.col("seller").isNotNull() & F.col("person").isNotNull())
            .select("seller", "person")
            .distinct())


def seller_customer_components(stg_orders: DataFrame, stg_order_items: DataFrame,
                               stg_customers: DataFrame) -> DataFrame:
    """One row per seller or person: kind, node id and its component's smallest id.

    Nodes are numbered in order of their ids, so the links that are shuffled again and
    again are pairs of numbers, and the smallest number stands for the smallest id.
    """
    ensure_checkpoint_dir(stg_orders.sparkSession)
    sellers = stg_order_items.where("seller_id is not null").select(F.lit("seller").alias("kind"), F.col("seller_id").alias("id"))
    people = (stg_customers.where("customer_unique_id is not null")
              .select(F.lit("person").alias("kind"), F.col("customer_unique_id").alias("id")))
    nodes = (sellers.unionByName(people).distinct().orderBy("id", "kind")
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    def numbered(kind: str, name: str) -> DataFrame:
        return nodes.where(F.col("kind") == kind).select(F.col("id").alias(kind), F.col("node").alias(name))

    edges = (purchase_edges(stg_orders, stg_order_items, stg_customers)
             .join(numbered("seller", "a"), "seller").join(numbered("person", "b"), "person").select("a", "b"))
    found = nodes.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = nodes.select(F.col("node").alias("component"), F.col("id").alias("name"))
    return found.join(names, "component").select("kind", F.col("id").alias("node"), F.col("name").alias("component"))
