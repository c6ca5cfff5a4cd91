"""Read the text files delivered by the two services and validate them line by line.

Validation returns one row per line with a `status` and the typed event columns, which are null unless the
status is 'ok'. The raw `line` is kept only for rejected rows; other columns pass through.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally import schemas
from daytally.functions import json_objects
from daytally.functions.labels import first_match
from daytally.functions.parsing import parse_as

STATUS_OK = "ok"
STATUS_HEADER = "header"

_NULL_MARKER = r"\N"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under `folder` into `file_name` and `line` columns.

    A delivery is a single file or a `file_name=<name>` subdirectory of part files. A name that is not a valid
    directory name is encoded as UTF-8 hex instead, split across nested directories `name0=x<digits>`, `name1=...`.
    A byte-order mark at the very start of a file is not included in its first line.
    """
    return _select_lines_with_file_name(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the same rows as `read_lines` as a stream, processing each new file once."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_file_name(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    # The path is URI-encoded and Spark also escapes partition values on write, so `file_name` values are decoded twice.
    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    prefix = "file_name="
    file_name = F.when(
        parent_dir.startswith(prefix),
        percent_decode(F.substr(parent_dir, F.lit(len(prefix) + 1))),
    )
    file_name = percent_decode(file_name.otherwise(F.substring_index(path, "/", -1)))
    hex_chunks = F.regexp_extract_all(path, F.lit("/name[0-9]+=x([0-9A-F]*)(?=/)"), 1)
    file_name = F.when(
        F.array_size(hex_chunks) > 0,
        F.unhex(F.array_join(hex_chunks, "")).cast("string"),
    ).otherwise(file_name)
    return text_df.select(file_name.alias("file_name"), F.col("value").alias("line"))


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    r"""Parse and validate tab-separated feed lines. `\N` means null, and values are not quoted or trimmed.

    The status is the first match among 'header', 'bad_shape', 'bad_time', 'bad_number' and 'ok'.
    """
    field_names = schemas.FEED_EVENT.names
    is_header = F.col("line") == "\t".join(field_names)
    structure_checks = [
        (is_header, STATUS_HEADER),
        (F.array_size("_fields") != len(field_names), "bad_shape"),
    ]
    string_values = {
        name: F.nullif(F.get("_fields", index), F.lit(_NULL_MARKER))
        for index, name in enumerate(field_names)
    }
    split_df = _with_column_evaluated_once(lines, "_fields", F.split("line", "\t"))
    return _parse_and_validate(
        split_df, schemas.FEED_EVENT, string_values, {}, structure_checks, "bad_number"
    ).drop("_fields")


def validate_message_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate messenger JSON Lines. Missing keys, extra keys and quoted integers are allowed.

    The status is the first match among 'bad_shape', 'bad_time', 'bad_value' and 'ok'.
    """
    schema = schemas.MESSAGE_EVENT
    line = F.col("line")
    members = F.col("_members")
    raw_values = {
        name: F.get(members, F.array_position(members["key"], key).cast("int") - 1)[
            "value"
        ]
        for name, key in zip(schema.names, schemas.to_source_schema(schema).names)
    }
    string_values = {
        name: json_objects.unquote(F.col("_written")[name]) for name in schema.names
    }
    type_mismatches = {"os": ~F.col("_written.os").rlike(r'\A("|null)')}
    parsed_df = _with_column_evaluated_once(
        lines, "_scalars", json_objects.extract_scalars(line)
    )
    parsed_df = _with_column_evaluated_once(
        parsed_df, "_members", json_objects.members(line, F.col("_scalars"))
    ).drop("_scalars")
    raw_struct = F.when(
        members.isNotNull(),
        F.struct([value.alias(name) for name, value in raw_values.items()]),
    )
    parsed_df = _with_column_evaluated_once(parsed_df, "_written", raw_struct).drop(
        "_members"
    )
    structure_checks = [(F.col("_written").isNull(), "bad_shape")]
    return _parse_and_validate(
        parsed_df, schema, string_values, type_mismatches, structure_checks, "bad_value"
    ).drop("_written")


def _parse_and_validate(
    df: DataFrame,
    schema: StructType,
    string_values: Mapping[str, Column],
    type_mismatches: Mapping[str, Column],
    structure_checks: Sequence[tuple[Column, str]],
    invalid_value_status: str,
) -> DataFrame:
    """Parse `string_values` into the types in `schema` and set `status` from each line's first failed check."""
    string_struct = F.col("_texts")
    event = F.col("_event")
    parsed_struct = F.struct(
        [
            parse_as(string_struct[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )
    checks = list(structure_checks)
    for name in schema.names:
        parse_failed = string_struct[name].isNotNull() & event[name].isNull()
        checks.append(
            (
                parse_failed | type_mismatches.get(name, False),
                "bad_time" if name == "time" else invalid_value_status,
            )
        )
    strings_df = _with_column_evaluated_once(
        df,
        "_texts",
        F.struct([value.alias(name) for name, value in string_values.items()]),
    )
    return (
        _with_column_evaluated_once(strings_df, "_event", parsed_struct)
        .withColumn("status", first_match(checks, STATUS_OK))
        .withColumns(
            {
                "_event": F.when(F.col("status") == STATUS_OK, event),
                "line": F.when(is_rejected(), F.col("line")),
            }
        )
        .select(*df.columns, "status", "_event.*")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via `explode`, so that predicate pushdown cannot duplicate its expression."""
    return df.withColumn(name, F.explode(F.array(expr)))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that contain a valid event."""
    return validated_df.where(F.col("status") == STATUS_OK)


def is_rejected() -> Column:
    """Return a predicate for lines that failed validation. Headers are neither accepted nor rejected."""
    return ~F.col("status").isin(STATUS_OK, STATUS_HEADER)
