"""Client segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, datediff, greatest, lit, log1p

from tillworks.functions.money import to_amount
from tillworks.plans.orders import dated_orders
from tillworks.workspace import checkpoint

_FEATURE_COLUMNS = ("order_rows", "spent", "idle_days")


def client_segments(orders: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardised RFM features.

    ``spent`` is floored at 0. ``idle_days`` is measured up to the latest order date in the table.
    """
    totals = checkpoint(
        dated_orders(orders)
        .groupBy("client_id")
        .agg(
            count("*").alias("order_rows"),
            to_amount(greatest(F.sum("cents"), lit(0))).alias("spent"),
            F.max("ordered_at").cast("date").alias("last_day"),
        )
    )
    latest_date, buyer_count = totals.agg(F.max("last_day"), count("client_id")).first()
    buyers = (
        totals.dropna(subset="client_id")
        .withColumn("idle_days", datediff(lit(latest_date), "last_day"))
        .select("client_id", *_FEATURE_COLUMNS)
    )
    if buyer_count < 2:
        return buyers.withColumn("segment", lit(0))

    log_features = buyers.withColumn(
        "logs", array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        log_features
    )
    scaled_features = scaler.transform(log_features)
    # Extra initialisation steps find enough distinct centroids even if most buyers have identical features.
    k_means = KMeans(
        k=segments,
        seed=seed,
        initSteps=segments,
        maxIter=50,
        tol=0.01,
        predictionCol="segment",
    )
    return (
        k_means.fit(scaled_features)
        .transform(scaled_features)
        .select(*buyers.columns, "segment")
    )
