"""An incrementally updated user profile table, derived from the logs because the source has no user table."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.measures import event_counts, totals
from daytally.schemas import ATTRIBUTES
from daytally.sources.logs import Logs
from daytally.storage import Location

_COUNT_COLUMNS = ("likes", "views", "messages_sent")

# Each attribute is stored with its event time, so that a late-arriving row cannot overwrite a newer value.
_STORED_PROFILE_SCHEMA = schemas.columns(
    schemas.columns(
        user_id=schemas.BIGINT,
        first_seen=schemas.TIMESTAMP,
        last_seen=schemas.TIMESTAMP,
    ),
    schemas.counts(*_COUNT_COLUMNS),
    **{
        field.name: schemas.columns(seen=schemas.TIMESTAMP, value=field.dataType)
        for field in schemas.RAW_ATTRIBUTES
    },
)


class ProfileTable:
    """One row per user: first and last activity, the latest value of each attribute, and lifetime counts.

    Counts are cumulative, so each load must be atomic. A load writes a new snapshot and then a numbered commit
    marker in `loads` that points to it; readers use the latest marker. The markers also record which loads
    are committed, so keep them when expiring old snapshots. Concurrent loads are not supported.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._folder = Location(spark, table_dir)

    def upsert(self, logs: Logs, load_id: str) -> bool:
        """Merge one load's events into the table and return True, or return False if `load_id` is already committed."""
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, '_', '.' and '-', not {load_id!r}"
            )
        committed_loads = self._loads()
        if load_id in committed_loads:
            return False
        merged_df = (
            self._stored(committed_loads)
            .unionByName(_build_partial_profiles(logs))
            .groupBy("user_id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                *(F.max(name).alias(name) for name in ("last_seen", *ATTRIBUTES)),
                *totals(_COUNT_COLUMNS),
            )
        )
        snapshot_id = uuid.uuid4().hex
        merged_df.write.parquet((self._folder / "snapshots" / snapshot_id).path)
        (self._folder / "loads" / f"{len(committed_loads):08d}-{load_id}").write_text(
            snapshot_id
        )
        return True

    def read(self) -> DataFrame:
        """Return the current profiles."""
        attributes = [F.col(name)["value"].alias(name) for name in ATTRIBUTES]
        return self._stored(self._loads()).select(
            "user_id", "first_seen", "last_seen", *attributes, *_COUNT_COLUMNS
        )

    def _loads(self) -> dict[str, str]:
        """Map each committed load id to its snapshot id, oldest first."""
        marker_dir = self._folder / "loads"
        snapshots = [
            (name.partition("-")[2], (marker_dir / name).read_text())
            for name in marker_dir.children()
        ]
        return {
            load_id: snapshot_id for load_id, snapshot_id in snapshots if snapshot_id
        }

    def _stored(self, committed_loads: dict[str, str]) -> DataFrame:
        if not committed_loads:
            return schemas.create_empty_df(self._spark, _STORED_PROFILE_SCHEMA)
        latest_snapshot = (
            self._folder / "snapshots" / list(committed_loads.values())[-1]
        )
        return self._spark.read.schema(_STORED_PROFILE_SCHEMA).parquet(
            latest_snapshot.path
        )


def _build_partial_profiles(logs: Logs) -> DataFrame:
    """Build one partial profile per user and attribute combination, which requires only a hash aggregate."""
    seen_at = F.col("last_seen").alias("seen")
    return (
        logs.user_events()
        .groupBy("user_id", *ATTRIBUTES)
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            *event_counts(),
        )
        .withColumns(
            {
                name: F.when(
                    F.col(name).isNotNull(),
                    F.struct(seen_at, F.col(name).alias("value")),
                )
                for name in ATTRIBUTES
            }
        )
    )
