"""Cluster cards into behavioural segments that serve as peer groups for anomaly detection."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.payments import PAYMENT, is_night
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.session import create_small_df, run_concurrently
from nightledger.site import create_dry_run_warehouse
from nightledger.storage.warehouse import Draft, Release, Warehouse

FEATURES = ("log_amount", "night_share", "payment_share")
CARD_FEATURES = Table(
    "card_features",
    ", ".join(["card_num string", *(f"{name} double" for name in FEATURES)]),
)
# ``scale`` holds the factors that give features unit variance; ``centre`` is in that scaled space.
SEGMENT_CENTROIDS = Table(
    "segment_centres", "segment int, scale array<double>, centre array<double>"
)

_MIN_TRANSACTIONS = 5
_KMEANS_RUNS = 4
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def card_features(transactions_df: DataFrame) -> DataFrame:
    """Compute features for each card with enough positive-amount transactions."""
    n_transactions = F.count("*")
    return (
        transactions_df.filter("card_num IS NOT NULL AND amt > 0")
        .groupBy("card_num")
        .agg(
            n_transactions.alias("n"),
            F.avg(F.log("amt")).alias("log_amount"),
            (F.count_if(is_night()) / n_transactions).alias("night_share"),
            (F.count_if(F.col("oper_type") == PAYMENT) / n_transactions).alias(
                "payment_share"
            ),
        )
        .filter(F.col("n") >= _MIN_TRANSACTIONS)
        .drop("n")
    )


def _scale_features(scale: list[float]) -> list[Column]:
    return [F.col(name) * factor for name, factor in zip(FEATURES, scale)]


def fit_segments(draft: Draft, features_df: DataFrame, n_segments: int) -> None:
    """Run k-means with several seeds and store the scale factors and lowest-cost centroids."""
    n_cards, *stddevs = features_df.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    scale = [
        1 / stddev if stddev and stddev > _MIN_STDDEV else 0.0 for stddev in stddevs
    ]
    centroids = [[0.0] * len(FEATURES)]
    if n_cards:
        training_df = features_df.select(
            array_to_vector(F.array(*_scale_features(scale))).alias("features")
        )
        # The row solver, unlike the default, handles fewer distinct points than clusters.
        params = {"k": n_segments, "solver": "row", "maxIter": 40, "tol": 0.005}
        estimators = (KMeans(seed=seed, **params) for seed in range(_KMEANS_RUNS))
        models = run_concurrently(
            draft.spark,
            (partial(estimator.fit, training_df) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    rows = [(segment, scale, centroid) for segment, centroid in enumerate(centroids)]
    draft.replace(
        SEGMENT_CENTROIDS, create_small_df(draft.spark, rows, SEGMENT_CENTROIDS.ddl)
    )


def assign_segments(tables: Release, features_df: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid. Also works for unseen cards."""
    squared_distances = F.array(
        *(
            sum(
                (value - coordinate) ** 2
                for value, coordinate in zip(_scale_features(scale), centroid)
            )
            for _, scale, centroid in sorted(tables.read(SEGMENT_CENTROIDS).collect())
        )
    )
    nearest_segment = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return features_df.withColumn("segment", nearest_segment.cast("int"))


def segment_cards(warehouse: Warehouse, n_segments: int = 4) -> DataFrame:
    """Fit and publish the segments, and return each card's features and segment."""
    with warehouse.change() as draft:
        features_df = draft.replace(
            CARD_FEATURES, card_features(draft.read(TRANSACTIONS))
        )
        fit_segments(draft, features_df, n_segments)
    return assign_segments(draft, features_df)


def card_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster active cards into four segments by mean log amount, night share and payment share."""
    return segment_cards(create_dry_run_warehouse(spark, location))
