"""Distribute this library to executors for the few jobs that run Python code in their tasks."""

import io
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from daytally.storage import Location, is_local_mode, new_scratch_path

_ARCHIVE_NAME = "daytally-code.zip"


def ship_code(spark: SparkSession) -> None:
    """Distribute the library with `addPyFile`, once per application, so executors do not need it installed."""
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    # In local mode, use the SparkFiles directory so the archive has the same lifetime as the application.
    archive_dir = (
        f"{SparkFiles.getRootDirectory()}/code"
        if is_local_mode(spark)
        else new_scratch_path(spark, "code")
    )
    archive_location = Location(spark, archive_dir) / _ARCHIVE_NAME
    archive_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_location.path)
