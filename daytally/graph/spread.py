"""Temporal reachability and earliest arrival times in the message graph."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import epoch_micros, from_epoch_micros
from daytally.graph.links import directed_edges
from daytally.operators.reports import union_by_name
from daytally.shipping import ship_code
from daytally.storage import Workspace

_MIN_TIMESTAMP = -(2**63)
_MAX_BUCKETS = 100_000


def compute_message_spread(
    messages: DataFrame, source: int | None = None, edges_per_period: int = 2_000_000
) -> DataFrame:
    """Compute each user's earliest arrival time from `source` along messages with strictly increasing timestamps.

    `source` defaults to the sender with the most distinct receivers.

    Messages are range-partitioned by time into periods of bounded size. One time-ordered scan of a period follows
    paths of any length within it, so another iteration is needed only when a path crosses into another period, not
    for every hop. Each iteration reads only the periods in which a frontier user (one whose arrival time just
    improved) sends a later message, and writes only the users whose arrival time it improves. The messages are
    bucketed by period and never shuffled again.
    """
    spark = messages.sparkSession
    ship_code(spark)
    with Workspace(spark, "spread") as workspace:
        edges = (
            directed_edges(messages, "time")
            .withColumn("time", epoch_micros(F.col("time")))
            .dropna()
            .distinct()
        )
        edges, metrics = workspace.save_and_measure(edges, size=F.count("*"))
        if source is None:
            out_degrees = edges.groupBy("src").agg(
                F.count_distinct("dst").alias("receivers")
            )
            top_sender = out_degrees.orderBy(F.desc("receivers"), "src").first()
            source = top_sender.src if top_sender else None
        source_id = F.lit(source).cast("bigint")

        num_periods = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(metrics["size"] / edges_per_period),
        )
        partitioned = edges.repartitionByRange(
            num_periods, "time", "src", "dst"
        ).withColumn("period", F.spark_partition_id())
        bucketed = workspace.save_bucketed(
            partitioned, "period", min(num_periods, _MAX_BUCKETS)
        )
        senders = workspace.save(
            bucketed.groupBy("period", "src")
            .max("time")
            .toDF("period", "user_id", "last_sent")
        )

        frontiers = [
            spark.range(1).select(
                source_id.alias("user_id"), F.lit(_MIN_TIMESTAMP).alias("reached_at")
            )
        ]
        while True:
            active_senders = senders.join(frontiers[-1], "user_id").where(
                F.col("reached_at") < F.col("last_sent")
            )
            informed, metrics = workspace.save_and_measure(
                active_senders, periods=F.collect_set("period")
            )
            if not metrics["periods"]:
                break
            active_periods = bucketed.where(
                F.col("period").isin(metrics["periods"])
            ).groupBy("period")
            arrivals = active_periods.cogroup(informed.groupBy("period")).applyInArrow(
                _propagate_arrivals, "user_id long, reached_at long"
            )
            known_arrivals = union_by_name(frontiers).toDF("known_user", "known_at")
            already_reached = (F.col("user_id") == F.col("known_user")) & (
                F.col("known_at") <= F.col("reached_at")
            )
            frontiers.append(
                workspace.save(
                    _earliest_arrivals(arrivals).join(
                        known_arrivals, already_reached, "left_anti"
                    )
                )
            )
            workspace.discard(informed)

        reached = _earliest_arrivals(union_by_name(frontiers)).where(
            F.col("user_id") != source_id
        )
        reached_at = from_epoch_micros(F.col("reached_at")).alias("reached_at")
        return Workspace(spark, "reached").save(
            reached.select("user_id", source_id.alias("source_id"), reached_at)
        )


def _earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("user_id").agg(F.min("reached_at").alias("reached_at"))


def _propagate_arrivals(links: pa.Table, informed: pa.Table) -> pa.Table:
    arrival_times = dict(
        zip(informed["user_id"].to_pylist(), informed["reached_at"].to_pylist())
    )
    for batch in (
        links.sort_by("time").select(["src", "dst", "time"]).to_batches(100_000)
    ):
        for sender, receiver, time in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            if (
                arrival_times.get(sender, math.inf)
                < time
                < arrival_times.get(receiver, math.inf)
            ):
                arrival_times[receiver] = time
    return pa.table(
        {"user_id": list(arrival_times), "reached_at": list(arrival_times.values())}
    )
