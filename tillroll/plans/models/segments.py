"""Customer segmentation using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit

from tillroll.functions.measures import as_double
from tillroll.plans.marts.customers import compute_customer_rfm
from tillroll.plans.star.stored import Star
from tillroll.sources.lake import Lake

# Log-transform counts and amounts so that a few large buyers do not each get their own segment.
FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "log1p(fact_count)",
    "spending": "log1p(greatest(total_spent, 0))",
}


def fit_scaling(customers: DataFrame) -> DataFrame:
    """Return one row with the customer count and each feature's mean and standard deviation."""
    return customers.selectExpr(
        "count(*) AS customers",
        *(f"avg({expr}) AS {name}_mean" for name, expr in FEATURES.items()),
        *(f"stddev_pop({expr}) AS {name}_deviation" for name, expr in FEATURES.items()),
    )


def assign_segments(
    customers: DataFrame, scaling: DataFrame, segments: int
) -> DataFrame:
    """Add standardised features, fit k-means and assign each customer the nearest ``segment``."""
    stats = scaling.first()
    scaled = customers.withColumns(
        {
            name: (F.expr(expr) - stats[f"{name}_mean"])
            / (stats[f"{name}_deviation"] or 1.0)
            for name, expr in FEATURES.items()
        }
    )
    if not stats.customers:
        return scaled.withColumn("segment", lit(0))
    vectors = scaled.withColumn("features", array_to_vector(array(*FEATURES)))
    kmeans = KMeans(k=segments, predictionCol="segment", seed=0, tol=0.01, maxIter=30)
    return kmeans.fit(vectors).transform(vectors).drop("features")


def customer_segments(
    spark: SparkSession, source: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and spending.

    Writes ``segment_scaling`` and ``segment_centres`` so new customers can be assigned to segments.
    """
    lake = Lake.for_output(spark, output, "customer_segments")
    customers = compute_customer_rfm(Star.at(spark, source))
    scaling = lake.replace("segment_scaling", fit_scaling(customers))
    assignments = lake.replace(
        "customer_segments", assign_segments(customers, scaling, segments)
    )
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("customers"), *(avg(name).alias(name) for name in FEATURES)
    )
    lake.replace("segment_centres", centroids)
    return assignments.select(
        "customer_id", "recency_days", "fact_count", as_double("total_spent"), "segment"
    )
