import json
from datetime import timedelta

import pytest

from daytally.cli import main
from daytally.functions.dates import utc_now
from daytally.plans.profiles import ProfileTable
from tests import worked_day
from tests.rows import action, at, create_raw_df


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@` to a temp directory containing the `worked_day` tables."""
    create_raw_df(spark, "feed_actions", worked_day.FEED).write.parquet(
        f"{tmp_path}/feed_actions.parquet"
    )
    create_raw_df(spark, "message_actions", worked_day.MESSAGES).write.parquet(
        f"{tmp_path}/message_actions.parquet"
    )

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


LOG_ARGS = "--feed @/feed_actions.parquet --messages @/message_actions.parquet"
REPORT_ARGS = "--wide @/wide --long @/long"


def test_erase_is_idempotent(spark, run, tmp_path):
    spark.range(1, 2).toDF("user_id").write.parquet(f"{tmp_path}/users")
    run(f"land {LOG_ARGS} --output @/landed")
    erase_command = (
        f"erase --users @/users --logs @/landed {REPORT_ARGS} --zone Asia/Kolkata"
    )
    assert [run(erase_command), run(erase_command)] == [
        "deleted 8 rows\n",
        "deleted 0 rows\n",
    ]


def test_repair_lists_dates_to_rerun(spark, run, tmp_path):
    for report, rows in (
        ("wide", worked_day.EXPECTED_WIDE_REPORT),
        ("long", worked_day.EXPECTED_LONG_REPORT[1:]),
    ):
        create_raw_df(
            spark, f"stored_{report}_report", [(*row, at("00:00", 1)) for row in rows]
        ).write.parquet(f"{tmp_path}/{report}")
    assert run(f"repair {REPORT_ARGS} --output @/repaired") == "run again: 2024-01-15\n"


def test_restate_leaves_incomplete_days_to_nightly_run(spark, run, tmp_path):
    incomplete_day_df = create_raw_df(
        spark, "feed_actions", [action(utc_now() + timedelta(minutes=5), 1)]
    )
    incomplete_day_df.write.mode("append").parquet(f"{tmp_path}/feed_actions.parquet")
    assert (
        run(f"restate {LOG_ARGS} {REPORT_ARGS} --since 2024-02-01")
        == "changed 0 rows of the wide report\n"
    )


def test_profiles_merge_is_idempotent(spark, run, tmp_path):
    merge_command = f"profiles {LOG_ARGS} --load-id monday --output @/profiles"
    assert [run(merge_command), run(merge_command)] == ["merged\n", "already merged\n"]
    assert ProfileTable(spark, f"{tmp_path}/profiles").read().count() == 7
