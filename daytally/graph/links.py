"""Edge lists (`src`, `dst`) between users, and iterative message passing over them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import explode_records, is_between_two_users
from daytally.operators.joins import SALT_COLUMN, HotKeys

_EDGES_PER_TASK = 4_000_000


def directed_edges(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a sender-to-receiver edge for each message between two distinct, known users."""
    valid_messages = messages.where(is_between_two_users())
    return valid_messages.select(
        F.col("user_id").alias("src"), F.col("receiver_id").alias("dst"), *extra_columns
    )


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    src, dst = F.col("src"), F.col("dst")
    extra_columns = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(
        explode_records({"src": src, "dst": dst}, {"src": dst, "dst": src}),
        *extra_columns,
    )


def undirected_edges(messages: DataFrame) -> DataFrame:
    """Return one edge per messaging pair, smaller id first, with the message count as `weight` and a `mutual` flag."""
    is_ascending = F.col("src") < F.col("dst")
    return (
        directed_edges(messages)
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(
            F.count("*").alias("weight"),
            (F.bool_or(is_ascending) & F.bool_or(~is_ascending)).alias("mutual"),
        )
    )


def contacts(messages: DataFrame) -> DataFrame:
    """Return the undirected edges between users who have each messaged the other."""
    return undirected_edges(messages).where("mutual").drop("mutual")


class Network:
    """Materialised edges, partitioned once and cached so that each iteration shuffles only per-user values.

    A hub's edges are salted across several partitions. If an executor is lost, its cached partitions
    are recomputed from the materialised edges.
    """

    def __init__(self, links: DataFrame):
        num_partitions = max(
            links.sparkSession.sparkContext.defaultParallelism,
            links.count() // _EDGES_PER_TASK,
        )
        self._hubs = HotKeys(links, "src", num_partitions)
        salted = self._hubs.scatter(links, "src")
        self._links = salted.repartition(
            num_partitions, "src", SALT_COLUMN
        ).sortWithinPartitions("src", SALT_COLUMN)

    def __enter__(self) -> "Network":
        self._links.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._links.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Propagate each user's row along their outgoing edges, replacing `user_id` with the destination id."""
        replicated = self._hubs.replicate(
            values.withColumnRenamed("user_id", "src"), "src"
        )
        return (
            self._links.join(replicated, ["src", SALT_COLUMN])
            .drop("src", SALT_COLUMN)
            .withColumnRenamed("dst", "user_id")
        )
