"""Small fitted models: trained by MLlib, saved as JSON, and applied as plain column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.storage import Location, held

# Task completion order adds floating-point noise to fitted parameters. Rounding makes runs reproducible.
_DECIMALS = 5

_POINTS_PER_TASK = 2_000_000


class JsonModel:
    """JSON persistence for a dataclass with JSON-serialisable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        text = Location(spark, path).read_text()
        if not text:
            raise FileNotFoundError(f"no model is saved at {path}")
        return cls(**json.loads(text))


@dataclass(frozen=True)
class LogisticClassifier(JsonModel):
    """A multinomial logistic regression over named features; classes are numbered from 0."""

    intercepts: list[float]
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        num_classes: int = 2,
        penalty: float = 0.01,
    ) -> Self:
        """Fit on `df`, adding one low-weight synthetic example per class so that empty input still yields a model."""
        training_df = df.select(
            _to_double_array(features.values()).alias("values"),
            label.cast("double").alias("label"),
        )
        priors = df.sparkSession.range(num_classes, numPartitions=1).select(
            F.array_repeat(F.lit(0.0), len(features)),
            F.col("id").cast("double"),
            F.lit(0.01),
        )
        with held(training_df, "examples") as persisted_df:
            weighted_df = persisted_df.withColumn("weight", F.lit(1.0)).union(priors)
            estimator = LogisticRegression(
                family="multinomial", weightCol="weight", regParam=penalty, maxIter=50
            )
            model = estimator.fit(
                weighted_df.withColumn("features", array_to_vector("values"))
            )
        weights = _to_rounded_list(model.coefficientMatrix.toArray().T)
        return cls(
            _to_rounded_list(model.interceptVector.toArray()),
            dict(zip(features, weights)),
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of any class other than 0, strictly between 0 and 1."""
        reference_margin, *other_margins = self._margins(features)
        odds = sum(
            F.exp(
                F.least(
                    F.greatest(margin - reference_margin, F.lit(-30.0)), F.lit(30.0)
                )
            )
            for margin in other_margins
        )
        return odds / (1 + odds)

    def likeliest(self, features: Mapping[str, Column]) -> Column:
        """Return the index of the most probable class."""
        return _argmin([-margin for margin in self._margins(features)])

    def _margins(self, features: Mapping[str, Column]) -> list[Column]:
        return [
            sum(
                (
                    features[name] * weights[index]
                    for name, weights in self.weights.items()
                ),
                F.lit(intercept),
            )
            for index, intercept in enumerate(self.intercepts)
        ]


@dataclass(frozen=True)
class ClusterModel(JsonModel):
    """K-means centroids, ordered by the sum of their coordinates."""

    centres: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Column], count: int, seed: int = 0
    ) -> Self:
        """Fit `count` centroids (fewer if there are too few points) on distinct points weighted by frequency."""
        point_counts = df.groupBy(_to_double_array(features).alias("point")).count()
        with held(point_counts, "points") as points:
            num_points = points.count()
            if num_points <= count:
                return cls(
                    sorted(
                        [row.point for row in points.collect()]
                        or [[0.0] * len(features)],
                        key=sum,
                    )
                )
            # Initial centroids are sampled by row position, so partitioning and sort order must be deterministic.
            # An initialisation step may add only one centroid, so run one step per centroid.
            num_partitions = max(
                df.sparkSession.sparkContext.defaultParallelism,
                num_points // _POINTS_PER_TASK,
            )
            partitioned_df = points.repartition(
                num_partitions, "point"
            ).sortWithinPartitions("point")
            estimator = KMeans(
                k=count,
                weightCol="count",
                initSteps=count,
                maxIter=100,
                tol=1e-3,
                seed=seed,
            )
            model = estimator.fit(
                partitioned_df.withColumn("features", array_to_vector("point"))
            )
        return cls(sorted(_to_rounded_list(np.array(model.clusterCenters())), key=sum))

    def nearest(self, features: Sequence[Column]) -> Column:
        """Return the index of the nearest centroid."""
        return _argmin(
            [
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(features, centroid, strict=True)
                )
                for centroid in self.centres
            ]
        )


def _to_double_array(values: Iterable[Column]) -> Column:
    return F.array([value.cast("double") for value in values])


def _to_rounded_list(values: np.ndarray) -> list:
    return values.round(_DECIMALS).tolist()


def _argmin(values: Sequence[Column]) -> Column:
    indexed_values = [
        F.struct(value.alias("value"), F.lit(index).alias("index"))
        for index, value in enumerate(values)
    ]
    return F.array_min(F.array(indexed_values))["index"]
