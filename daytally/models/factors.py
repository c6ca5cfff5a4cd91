"""Implicit-feedback matrix factorisation by alternating least squares (Hu, Koren and Volinsky, ICDM 2008).

MLlib's ALS supports only 32-bit ids and processes all likes of a post in one task. Here the normal equations of a user
or post are plain sums, so Spark can use partial aggregation. Factors are fixed-point numbers, so the sums are exact and
the result does not depend on how the likes are partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.graph.links import Network
from daytally.storage import Workspace

RANK = 8

_FIXED_POINT_SCALE = 10_000
_CONFIDENCE = 10.0
_REGULARIZATION_PER_LIKE = 0.1


def fit_user_factors(
    likes: DataFrame, workspace: Workspace, iterations: int = 5, seed: int = 0
) -> DataFrame:
    """Fit `RANK` latent `factors` per user from distinct (`user_id`, `post_id`) rows; return a `workspace` table."""
    likes = likes.select("user_id", "post_id")
    random_factors = [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(dim), "post_id"), _FIXED_POINT_SCALE)
        - _FIXED_POINT_SCALE // 2
        for dim in range(RANK)
    ]
    # `Network` identifies every node by `user_id`, so post factors use that column name too.
    initial_df = (
        likes.select("post_id")
        .distinct()
        .select("post_id", F.array(random_factors))
        .toDF("user_id", "factors")
    )
    factors_df, metrics = workspace.save_and_measure(
        initial_df, products=_gram_upper_triangle()
    )
    with Network(likes.toDF("dst", "src")) as to_users, Network(
        likes.toDF("src", "dst")
    ) as to_posts:
        for network in [to_users, *[to_posts, to_users] * iterations]:
            previous_df, updated_df = factors_df, _solve_factors(
                network.send(factors_df), metrics["products"]
            )
            factors_df, metrics = workspace.save_and_measure(
                updated_df, products=_gram_upper_triangle()
            )
            workspace.discard(previous_df)
    return factors_df


def _gram_upper_triangle() -> Column:
    """Return an aggregate expression for the upper triangle of the factors' Gram matrix."""
    return F.array(
        [
            F.expr(f"sum(factors[{row}] * factors[{column}])")
            for row, column in zip(*np.triu_indices(RANK))
        ]
    )


def _solve_factors(neighbour_factors: DataFrame, global_gram: list[int]) -> DataFrame:
    """Solve for one side's factors, given its neighbours' factors and the Gram matrix of the entire other side."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.triu_indices(RANK)
        for batch in batches:
            sums, products = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("sums", "products")
            )
            matrices = np.empty((len(batch), RANK, RANK))
            matrices[:, rows, columns] = matrices[:, columns, rows] = (
                global_gram + _CONFIDENCE * products
            ) / _FIXED_POINT_SCALE**2
            matrices += (
                _REGULARIZATION_PER_LIKE
                * batch["likes"].to_numpy()[:, None, None]
                * np.eye(RANK)
            )
            factors = (
                np.linalg.solve(matrices, (1 + _CONFIDENCE) * sums[:, :, None])
                .round()
                .astype(np.int64)
                .ravel()
            )
            factor_lists = pa.FixedSizeListArray.from_arrays(factors, RANK).cast(
                pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"user_id": batch["user_id"], "factors": factor_lists}
            )

    sums = F.array([F.sum(F.col("factors")[dim]) for dim in range(RANK)])
    normal_equations = neighbour_factors.groupBy("user_id").agg(
        F.count("*").alias("likes"),
        sums.alias("sums"),
        _gram_upper_triangle().alias("products"),
    )
    return normal_equations.mapInArrow(
        solve_batches, "user_id long, factors array<long>"
    )
