"""Product recommendations for each client, based on purchase history.

Clients are clustered by their purchases, and the whole catalogue is ranked per cluster. Each client is
recommended the top-ranked products they have not bought. For a client with n purchases these fall
within the first n + k ranks, so the cost of the exact top k is roughly linear in the purchases.
This avoids cross joining clients with the catalogue or generating product pairs within a basket.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    asc,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from tillworks.functions.times import months_before
from tillworks.matrices.dense import elementwise_sum
from tillworks.operators.ranking import (
    desc_with_tie_breaks,
    running_totals,
    top_k_per_group,
)
from tillworks.operators.skew import SaltedTable, laid_out, lookup_join
from tillworks.plans.orders import dated_orders, latest_order_time
from tillworks.workspace import checkpoint

# Cap each client's weight at this many purchases so that no wholesaler dominates a cluster.
_FULL_WEIGHT_BASKET = 20

# Smoothing pseudocount that keeps a rarely sold product from appearing typical of a cluster.
_PRIOR_BUYERS = 10

# Weight of a product's cluster share in its score; the remainder goes to its shop-wide share.
_CLUSTER_WEIGHT = 0.7

# Long rank ranges are distributed across tasks in chunks of this size.
_RANKS_PER_CHUNK = 1024


def held_out_recommendations(
    orders: DataFrame, months: int = 6, k: int = 10
) -> DataFrame:
    """Generate recommendations, holding out the last ``months`` months of orders for evaluation."""
    sales = orders.dropna(subset=["client_id", "product_id"]).filter(
        col("quantity") > 0
    )
    cutoff = months_before(latest_order_time(orders), months)
    return recommend(dated_orders(sales).filter(col("ordered_at") < cutoff), k)


def recommend(
    sales: DataFrame, k: int = 10, num_clusters: int = 12, num_iterations: int = 3
) -> DataFrame:
    """Return the top ``k`` products per ``client_id``, excluding those the client has already bought.

    ``score`` is the probability that a purchase in the client's cluster is of that product.
    """
    purchases = checkpoint(sales.select("client_id", "product_id").distinct())
    with laid_out(purchases, "client_id") as by_client, laid_out(
        purchases, "product_id"
    ) as by_product:
        clustering = _ClientClustering(by_client, by_product, num_clusters)
        assignments = clustering.first_groups()
        for _ in range(num_iterations):
            assignments = clustering.regroup(clustering.group_shares(assignments))
        assignments = checkpoint(assignments)
        products = clustering.group_shares(assignments)

    shares = products.select("*", posexplode("shares").alias("group", "share"))
    score = _CLUSTER_WEIGHT * col("share") + (1 - _CLUSTER_WEIGHT) * col("shop_share")
    scores = shares.select("group", "product_id", score.alias("score"))
    ranked = running_totals(
        scores, ["group"], desc_with_tie_breaks("score", "product_id"), {"rank": lit(1)}
    )

    join_key = (col("rank") * num_clusters + col("group")).alias("slot")
    candidates = lookup_join(
        _explode_ranks(assignments, col("basket") + k).select("client_id", join_key),
        ranked.select(join_key, "product_id", "score"),
        "slot",
    ).join(purchases, ["client_id", "product_id"], "left_anti")
    recommendations = top_k_per_group(candidates, ["client_id"], [asc("slot")], k)
    return recommendations.select("client_id", "place", "product_id", "score")


def _explode_ranks(assignments: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each client into one row per ``rank`` from 1 to ``max_rank``."""
    chunk_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK))
    ranks = sequence("start", least(col("start") + _RANKS_PER_CHUNK - 1, max_rank))
    chunks = assignments.withColumn("start", explode(chunk_starts)).repartition(
        "client_id", "start"
    )
    return chunks.withColumn("rank", explode(ranks))


@dataclass(frozen=True)
class _ClientClustering:
    """Alternating assignment and update steps for clustering clients by their distinct purchases."""

    by_client: SaltedTable
    by_product: SaltedTable
    groups: int

    def first_groups(self) -> DataFrame:
        """Assign initial clusters by hashing the most popular product each client has bought."""
        products = self.by_product.rows.groupBy("product_id").agg(
            count("*").alias("buyers")
        )
        cluster = pmod(xxhash64("product_id"), self.groups)
        # Pack buyer count and cluster into one number, ordered by buyers, so a plain max selects both.
        popularity = products.select(
            "product_id", (col("buyers") * self.groups + cluster).alias("fame")
        )
        return self._members(popularity, F.max("fame") % self.groups)

    def group_shares(self, assignments: DataFrame) -> DataFrame:
        """Compute each product's purchase share per cluster (``shares``) and overall (``shop_share``)."""
        weight_expr = f"least(1D, {_FULL_WEIGHT_BASKET} / basket)"
        sum_exprs = ", ".join(
            f"sum(if(`group` = {cluster}, {weight_expr}, 0D))"
            for cluster in range(self.groups)
        )
        products = checkpoint(
            self.by_client.join(assignments)
            .groupBy("product_id")
            .agg(expr(f"array({sum_exprs}) AS cells"), count("*").alias("buyers"))
        )
        cluster_totals, shop_total = products.agg(
            elementwise_sum(self.groups), F.sum("buyers")
        ).first()
        divisors = lit([total or 1.0 for total in cluster_totals])
        return products.select(
            "product_id",
            "buyers",
            zip_with("cells", divisors, lambda weight, total: weight / total).alias(
                "shares"
            ),
            (col("buyers") / shop_total).alias("shop_share"),
        )

    def regroup(self, products: DataFrame) -> DataFrame:
        """Reassign each client to the cluster where their products have the highest total lift."""
        lifts = transform(
            "shares", lambda share: share / (col("buyers") + _PRIOR_BUYERS)
        )
        cluster_scores = elementwise_sum(self.groups)
        best_cluster = array_position(cluster_scores, array_max(cluster_scores)) - 1
        return self._members(
            products.select("product_id", lifts.alias("cells")), best_cluster
        )

    def _members(self, products: DataFrame, cluster: Column) -> DataFrame:
        baskets = self.by_product.join(products).groupBy("client_id")
        return baskets.agg(cluster.alias("group"), count("*").alias("basket"))
