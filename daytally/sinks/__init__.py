"""Schema-enforced sinks organized by day: Parquet directories, catalog tables and database tables."""

from daytally.sinks.base import DayTable
from daytally.sinks.folder import FolderTable

__all__ = ["DayTable", "FolderTable"]
