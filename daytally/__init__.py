"""Daily engagement reports and analytics for a news feed and a messenger, built on Apache Spark."""

__version__ = "0.1.0"
