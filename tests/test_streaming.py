"""Test the streaming jobs against their batch equivalents with out-of-order data, restarts and failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daytally.analytics.messaging import with_reply_times
from daytally.analytics.users import sessionize_events
from daytally.functions.measures import event_counts
from daytally.operators import activity, reports
from daytally.schemas import DATE, MESSAGE_EVENT, SchemaError, columns, counts
from daytally.sinks import FolderTable
from daytally.sources.dataset import read_logs, read_raw
from daytally.sources.deliveries import stream_lines
from daytally.sources.logs import Logs
from daytally.storage import Location
from daytally.streaming.activity import (
    FeedActivityStream,
    MessageActivityStream,
    ReportStream,
)
from daytally.streaming.changes import ChangeTable
from daytally.streaming.dashboard import DashboardStream
from daytally.streaming.deliveries import DeliveryStream
from daytally.streaming.messages import DeduplicationStream, ReminderStream
from daytally.streaming.sessions import SessionStream
from daytally.streaming.sources import stream_events, stream_feed, stream_messages
from tests.compare import collect_sorted_rows
from tests.metering import tasks_of
from tests.rows import action, at, message, create_raw_df


def feed_outputs(job, logs):
    is_on_time = "inserted_at < cast(event_date AS timestamp_ntz) + INTERVAL 26 HOUR"
    yield job.read(), activity.feed_activity(logs.feed.where(is_on_time))
    yield job.set_aside.read(), logs.feed.where(f"({is_on_time}) IS NOT TRUE")


def message_outputs(job, logs):
    yield job.read(), activity.message_activity(logs.messages)


def report_outputs(job, logs):
    yield job.tables.wide.read(), reports.wide_report(activity.user_activity(logs))
    yield job.tables.long.read(), reports.long_report(activity.user_activity(logs))


def clean_outputs(job, logs):
    yield job.read(), logs.dated().messages.select(MESSAGE_EVENT.names).distinct()


def reminder_outputs(job, logs):
    unanswered_df = with_reply_times(logs.messages, timedelta(hours=1)).where(
        "answered_at IS NULL"
    )
    yield job.read(), unanswered_df.select("time", "user_id", "receiver_id")


def session_outputs(job, logs):
    yield job.read(), sessionize_events(Logs(logs.feed, logs.messages.limit(0))).drop(
        "messages_sent"
    )


def dashboard_outputs(job, logs):
    events_by_window = logs.events().groupBy(
        F.window("time", "1 hour", "15 minutes")["start"].alias("period_start")
    )
    yield job.read(), events_by_window.agg(
        *event_counts(), F.count_distinct("user_id").alias("active_users")
    )


FEED = ["feed_actions"]
MESSAGES = ["message_actions"]
JOBS = {
    FeedActivityStream: (stream_feed, FEED, feed_outputs),
    SessionStream: (stream_feed, FEED, session_outputs),
    MessageActivityStream: (stream_messages, MESSAGES, message_outputs),
    DeduplicationStream: (stream_messages, MESSAGES, clean_outputs),
    ReminderStream: (stream_messages, MESSAGES, reminder_outputs),
    ReportStream: (stream_events, FEED + MESSAGES, report_outputs),
    DashboardStream: (stream_events, FEED + MESSAGES, dashboard_outputs),
}


def die(*_):
    raise InterruptedError


def make_crashing_job(job_class):
    class CrashBeforeCommitJob(job_class):
        def store(self, changes, batch_id):
            super().store(changes, batch_id)
            raise InterruptedError

    return CrashBeforeCommitJob


@pytest.mark.parametrize("job_class", JOBS)
def test_stream_matches_batch_after_out_of_order_data_and_failures(
    spark, awkward_data, tmp_path, monkeypatch, job_class
):
    reader, tables, get_outputs = JOBS[job_class]
    job_dir = f"{tmp_path}/job"
    original_replace_days = FolderTable.replace_days

    def append_input(hash_buckets):
        for table in tables:
            log_df = read_raw(spark, awkward_data, table)
            batch_df = log_df.where(
                F.pmod(F.hash(*log_df.columns), 10).isin(*hash_buckets)
            )
            batch_df.write.mode("append").parquet(f"{tmp_path}/{table}")

    def run_job(job):
        job.drain(reader(spark, *(f"{tmp_path}/{table}" for table in tables)))
        return job

    append_input(range(8))
    run_job(job_class(spark, job_dir))

    # Fail the second batch twice: before its changes are visible, then with report partitions deleted but not rewritten.
    append_input([8])
    job = job_class(spark, job_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Location, "write_text", die)
        run_job(job)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(
            FolderTable,
            "replace_days",
            lambda table, df, days: original_replace_days(table, df.limit(0), days),
        )
        run_job(make_crashing_job(job_class)(spark, job_dir))

    append_input([9])
    for actual_df, expected_df in get_outputs(
        run_job(job_class(spark, job_dir)), read_logs(spark, awkward_data)
    ):
        assert (
            collect_sorted_rows(actual_df.select(expected_df.columns))
            == collect_sorted_rows(expected_df)
            != []
        )


@pytest.fixture
def take(spark):
    """Return a function that appends log rows to a job's input and processes them as one micro-batch."""

    def process_batch(job, feed=(), messages=()):
        reader, tables, _ = next(
            entry for job_class, entry in JOBS.items() if isinstance(job, job_class)
        )
        for table in tables:
            batch_df = create_raw_df(spark, table, feed if table in FEED else messages)
            batch_df.coalesce(1).write.mode("append").parquet(
                f"{job.folder}/inbox/{table}"
            )
        job.drain(reader(spark, *(f"{job.folder}/inbox/{table}" for table in tables)))

    return process_batch


def test_late_reply_on_next_day_retracts_reminder(spark, tmp_path, take):
    job = ReminderStream(spark, str(tmp_path))
    take(job, messages=[message(at("23:30"), 1, 2)])
    assert collect_sorted_rows(job.read().select("user_id")) == [(1,)]
    take(job, messages=[message(at("00:30", 1), 2, 1)])
    assert collect_sorted_rows(job.read().select("user_id")) == [(2,)]


def test_batch_replay_is_idempotent_for_windows_spanning_midnight(
    spark, tmp_path, take
):
    job = DashboardStream(spark, str(tmp_path))
    take(job, [action(at("12:00", -1), 1), action(at("00:05", 1), 1)])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        take(
            make_crashing_job(DashboardStream)(spark, job.folder),
            [action(at("00:05"), 1), action(at("12:00"), 1)],
        )
    rows_before_replay = collect_sorted_rows(job.read())
    take(job)
    assert (
        collect_sorted_rows(job.read()) == rows_before_replay
        and len(rows_before_replay) == 16
    )


def test_late_event_merges_multi_day_sessions(spark, tmp_path, take):
    times = [at("00:00") + timedelta(minutes=30 * step) for step in range(400)]
    job = SessionStream(spark, str(tmp_path))
    take(job, [action(time, 1) for time in times if time != times[170]])
    assert job.read().count() == 2
    take(job, [action(times[170], 1, "like")])
    assert collect_sorted_rows(job.read().drop("event_date")) == [
        (1, times[0], times[-1], 400, 1, 399)
    ]


@pytest.mark.parametrize("job_class", JOBS)
def test_batch_cost_is_independent_of_state_size(spark, tmp_path, take, job_class):
    def make_events(users, time_of_day):
        return [action(at(time_of_day), user) for user in users], [
            message(at(time_of_day), user, user ^ 1) for user in users
        ]

    costs = []
    for num_users in (100, 2000):
        job = job_class(spark, f"{tmp_path}/{num_users}")
        take(job, *make_events(range(num_users), "12:00"))
        existing_files = set(tmp_path.glob("*/*/run-*/*.parquet"))
        with tasks_of(spark) as tasks:
            take(job, *make_events(range(10), "12:10"))
        costs.append(sum(task.rows_moved for task in tasks))
        assert existing_files < set(tmp_path.glob("*/*/run-*/*.parquet"))
    assert 0 < costs[1] <= 1.1 * costs[0]


def test_compaction_limits_file_count_and_preserves_sums(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("daytally.streaming.changes._RUNS_PER_LEVEL", 2)
    table = ChangeTable.of_sums(
        spark, str(tmp_path), columns(counts("amount"), event_date=DATE), ["amount"]
    )
    for batch_id in range(19):
        for _ in range(2):
            table.record(
                spark.sql(
                    f"SELECT {2**batch_id} AS amount, DATE '2024-01-15' AS event_date"
                ),
                batch_id,
            )
        assert table.read().first().amount == 2 ** (batch_id + 1) - 1
    assert len(list(tmp_path.rglob("*.parquet"))) == 5


def test_detects_lost_checkpoint(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), columns(event_date=DATE))
    batch_df = spark.sql("SELECT current_date AS event_date")
    for batch_id in range(2):
        table.record(batch_df, batch_id)
    with pytest.raises(RuntimeError, match="ahead of"):
        table.record(batch_df, 0)


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    create_raw_df(spark, "feed_actions", [action(at("12:00"), 1)]).drop(
        "os"
    ).write.parquet(f"{tmp_path}/feed")
    with pytest.raises(SchemaError, match="os is missing"):
        stream_feed(spark, f"{tmp_path}/feed")


def test_each_delivered_file_is_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    input_dir.mkdir()
    # Synthetic test data, including one empty line and one truncated line.
    event = "2024-01-15 09:00:00\t1\tview\t1\tiOS\t30\t7\n"
    (input_dir / "a.tsv").write_text(
        f"time\tuser_id\taction\tgender\tos\tage\tpost_id\n{event}{event}\n"
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        make_crashing_job(DeliveryStream)(spark, job_dir).drain(
            stream_lines(spark, str(input_dir))
        )
    (input_dir / "b.tsv").write_text("2024-01\n")
    for _ in range(2):
        job = DeliveryStream(spark, job_dir)
        job.drain(stream_lines(spark, str(input_dir), files_per_batch=1))

    assert collect_sorted_rows(job.read()) == [
        ("a.tsv", 1, 2, 1, at("09:00")),
        ("b.tsv", 0, 0, 1, None),
    ]
    assert collect_sorted_rows(job.quarantine.read().select("file_name", "line")) == [
        ("a.tsv", ""),
        ("b.tsv", "2024-01"),
    ]
    assert job.log.read().count() == 2
