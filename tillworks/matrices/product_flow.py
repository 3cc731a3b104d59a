"""Product PageRank over the transitions in clients' purchase sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from tillworks.matrices.iteration import steady_state
from tillworks.operators.sequences import transitions
from tillworks.operators.skew import HotKeys, lookup_join
from tillworks.plans.orders import dated_orders
from tillworks.workspace import cached, checkpoint

# Probability of staying in the teleport state for another step. Only affects the convergence rate.
_SELF_LOOP_PROBABILITY = 0.4


def product_flow_rank(orders: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each product's PageRank ``score`` and ``out_weight``, its outgoing transition count.

    The score is the stationary probability of a random walk that follows a next purchase with
    probability ``damping``. Otherwise, or at a dangling node, it teleports to a random product.
    """
    purchases = dated_orders(orders.dropna(subset=["client_id", "product_id"]))
    with cached(purchases.select("client_id", "ordered_at", "product_id")) as events:
        edges = checkpoint(
            transitions(events, "client_id", "ordered_at", "product_id")
            .groupBy(col("source").alias("product_id"), "target")
            .agg(count("*").alias("times"))
        )
        products = checkpoint(
            events.select("product_id", lit(0).alias("times"))
            .unionByName(edges.drop("target"))
            .groupBy("product_id")
            .agg(F.sum("times").alias("out_weight"))
            .withColumn("index", monotonically_increasing_id())
        )

    uniform_prob = 1 / max(products.count(), 1)
    initial_vector = products.select("index", lit(uniform_prob).alias("weight"))
    transition_matrix = checkpoint(
        _build_transition_matrix(edges, products, damping, uniform_prob)
    )
    weights = steady_state(transition_matrix, initial_vector).filter(col("index") >= 0)
    score = col("weight") / weights.agg(F.sum("weight")).scalar()
    return products.join(weights, "index").select(
        "product_id", score.alias("score"), "out_weight"
    )


def _build_transition_matrix(
    edges: DataFrame, products: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the sparse transition matrix over the product indices.

    Direct teleportation would need an edge between every pair of products. Routing it through one
    extra state, -1, avoids this and preserves the products' relative scores. That state has a
    self-loop so that the chain converges even if every product is a dangling node.
    """

    def to_entries(
        df: DataFrame, source: Column, target: Column, probability: Column
    ) -> DataFrame:
        return df.select(target, source, probability).toDF(
            "row_index", "col_index", "cell_value"
        )

    targets = products.selectExpr("product_id AS target", "index AS target_index")
    indexed_edges = HotKeys.find(edges, "target").join(
        lookup_join(edges, products, "product_id"), targets
    )
    product, teleport = col("index"), lit(-1)
    follow_prob = damping * col("times") / col("out_weight")
    teleport_prob = when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    return (
        to_entries(indexed_edges, product, col("target_index"), follow_prob)
        .union(to_entries(products, product, teleport, teleport_prob))
        .union(
            to_entries(
                products,
                teleport,
                product,
                lit((1 - _SELF_LOOP_PROBABILITY) * uniform_prob),
            )
        )
        .union(
            to_entries(
                edges.sparkSession.range(1, numPartitions=1),
                teleport,
                teleport,
                lit(_SELF_LOOP_PROBABILITY),
            )
        )
    )
