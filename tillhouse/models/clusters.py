"""K-means customer segmentation on recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.functions.columns import row_count
from tillhouse.models.holdout import feature_vector
from tillhouse.sources.scratch import materialise

# Maps each feature to its source snapshot measure, which is log1p-transformed.
FEATURES = {
    "recency": "days_since_last_order",
    "frequency": "orders_to_date",
    "spend": "ltv_to_date",
}
CELLS_PER_STDDEV = 32


def cluster_customers(
    measures: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return the three features and a ``cluster_id`` for each customer in one day's measures.

    Features are scaled by their standard deviation. Centroids are fitted on a fine grid of weighted
    cells, whose count plateaus as the customer base grows, so iterations never scan customer rows.
    Each customer is then assigned to the nearest centroid using their own features.
    """
    features_df = materialise(
        measures.select(
            "customer_id",
            *(
                log1p(greatest(measure, lit(0))).alias(name)
                for name, measure in FEATURES.items()
            ),
        )
    )
    stddevs = features_df.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in FEATURES
        )
    ).first()
    scaled_features = [col(name) / stddevs[name] for name in FEATURES if stddevs[name]]
    if not scaled_features:
        return features_df.withColumn("cluster_id", lit(0))
    grid_cells = features_df.groupBy(
        *(floor(feature * CELLS_PER_STDDEV) for feature in scaled_features)
    ).agg(
        feature_vector([avg(feature) for feature in scaled_features]).alias("features"),
        row_count().alias("customers"),
    )
    model = KMeans(
        k=num_clusters,
        weightCol="customers",
        predictionCol="cluster_id",
        maxIter=60,
        tol=5e-3,
        seed=seed,
    ).fit(materialise(grid_cells))
    return model.transform(
        features_df.withColumn("features", feature_vector(scaled_features))
    ).drop("features")
