"""Strict parsers for delivered text. Unlike Spark casts, they reject padding, plus signs and other date formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as a string, integer or `yyyy-MM-dd HH:mm:ss` timestamp, returning null if it is malformed."""
    if isinstance(data_type, StringType):
        return text
    pattern = _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _TIME_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))
