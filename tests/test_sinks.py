import uuid
from dataclasses import replace
from datetime import date

import pytest

from daytally import schemas
from daytally.schemas import SchemaError
from daytally.sinks import FolderTable

SCHEMA = schemas.columns(
    event_date=schemas.DATE, os=schemas.STRING, views=schemas.BIGINT
)
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
STORED_ROWS = [(FIRST, "iOS ", 1), (SECOND, "", 2), (None, "Web", 3)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


def test_replace_days_does_not_overwrite_unrelated_data(spark, tmp_path, frame):
    frame(STORED_ROWS).write.partitionBy("event_date").parquet(f"{tmp_path}/other")
    with pytest.raises(SchemaError, match="not written as this table"):
        FolderTable(spark, f"{tmp_path}/other", SCHEMA).replace_days(frame([]), [FIRST])
    assert spark.read.parquet(f"{tmp_path}/other").count() == len(STORED_ROWS)
