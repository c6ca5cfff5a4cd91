"""Normalise chat records of various layouts to canonical turns by schema fingerprinting, using only DataFrame operations.

The nested field paths of a JSON record are hashed, and the hash selects the declarative `Layout` that parses it.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_OBJECT_SCHEMA = "map<string, string>"
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)


@dataclass(frozen=True)
class SingleTurn:
    """A fixed-role turn whose text is the values at `paths` joined by blank lines. Omitted if all are null."""

    role: str
    paths: tuple[str, ...]

    def read(self, fields: Column) -> Column:
        values = F.array_compact(
            F.array(*(_get_value_at_path(fields, path) for path in self.paths))
        )
        turn = F.struct(
            F.lit(self.role), F.array_join(F.array_remove(values, ""), "\n\n")
        )
        return F.array_repeat(turn, F.least(F.size(values), F.lit(1))).cast(
            TURNS_SCHEMA
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per object in the array at `path`. Role names are mapped through `roles`; unmapped ones are kept."""

    path: str
    role_key: str
    text_key: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, fields: Column) -> Column:
        def parse_turn(message: Column) -> Column:
            role, text = (
                F.coalesce(message[key], F.lit(""))
                for key in (self.role_key, self.text_key)
            )
            mapped_roles = [F.when(role == old, new) for old, new in self.roles.items()]
            return F.struct(F.coalesce(*mapped_roles, role), text)

        return F.transform(
            F.from_json(
                _get_value_at_path(fields, self.path),
                f"array<{_OBJECT_SCHEMA}>",
                _UNLIMITED_JSON_OPTIONS,
            ),
            parse_turn,
        ).cast(TURNS_SCHEMA)


@dataclass(frozen=True)
class Layout:
    """Rules for extracting turns from records that have all `required` paths and any subset of the `optional` ones.

    Paths use dots for nested fields and `[]` for the objects in an array, as in `messages[].role`.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: tuple[SingleTurn | TurnList, ...]

    def fingerprints(self) -> Iterator[str]:
        for size in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, size):
                yield hashlib.sha256(
                    "\n".join(sorted(self.required + optional_paths)).encode()
                ).hexdigest()


_SYSTEM_TURN = SingleTurn("system", ("system",))
LAYOUTS = (
    Layout(
        "messages",
        required=("messages[].role", "messages[].content"),
        optional=("system",),
        turns=(_SYSTEM_TURN, TurnList("messages", "role", "content")),
    ),
    Layout(
        "dialogue",
        required=("conversations[].from", "conversations[].value"),
        optional=("system",),
        turns=(
            _SYSTEM_TURN,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        required=("instruction", "output"),
        optional=("system", "input"),
        turns=(
            _SYSTEM_TURN,
            SingleTurn("user", ("instruction", "input")),
            SingleTurn("assistant", ("output",)),
        ),
    ),
    Layout(
        "completion",
        required=("prompt", "completion"),
        optional=("system",),
        turns=(
            _SYSTEM_TURN,
            SingleTurn("user", ("prompt",)),
            SingleTurn("assistant", ("completion",)),
        ),
    ),
    Layout(
        "question",
        required=("question.text", "answer.text"),
        optional=("question.context",),
        turns=(
            SingleTurn("user", ("question.context", "question.text")),
            SingleTurn("assistant", ("answer.text",)),
        ),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record`, returning `conv_id`, `fingerprint`, `layout` and `turns` (`role`, `text`) per row.

    The fingerprint includes only paths declared by a layout, so metadata fields do not affect layout detection. No
    shuffle is needed. Records that are null, are not JSON objects or match no layout get a null layout and null turns.
    A null role or text in an array becomes an empty string, and long texts are not truncated. All rows are kept,
    including those with null or duplicate ids. Empty input produces empty output, and extra columns are ignored.
    """
    fingerprint_layouts = [
        (fingerprint, layout.name)
        for layout in layouts
        for fingerprint in layout.fingerprints()
    ]
    if len(dict(fingerprint_layouts)) < len(fingerprint_layouts):
        raise ValueError("two layouts claim the same set of fields")
    known_paths = sorted(
        {path for layout in layouts for path in layout.required + layout.optional}
    )
    fields = F.col("fields")
    present_paths = F.array_intersect(
        F.lit(known_paths),
        _field_paths(fields, depth=max(path.count(".") for path in known_paths)),
    )
    matched_layout = F.create_map(
        *(F.lit(value) for pair in fingerprint_layouts for value in pair)
    )[F.col("fingerprint")]
    turn_exprs = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(turn_spec.read(fields) for turn_spec in layout.turns)),
        )
        for layout in layouts
    ]
    return (
        records.select(
            "conv_id",
            F.from_json("record", _OBJECT_SCHEMA, _UNLIMITED_JSON_OPTIONS).alias(
                "fields"
            ),
        )
        .withColumn(
            "fingerprint", F.sha2(F.array_join(F.sort_array(present_paths), "\n"), 256)
        )
        .withColumn("layout", matched_layout)
        .select(
            "conv_id", "fingerprint", "layout", F.coalesce(*turn_exprs).alias("turns")
        )
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into an ordered `turns` array per `conv_id`.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role and text, and
    duplicates are kept. Each conversation becomes one training example, so it must fit in a single row.
    """
    turn = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ).alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", turn)
        )
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _field_paths(fields: Column, depth: int) -> Column:
    """Return an object's field paths, including those nested up to `depth` levels deep."""
    if depth == 0:
        return F.map_keys(fields)

    def get_nested_paths(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        is_object = value.startswith("{")
        is_array = value.startswith("[{")
        json_array = F.when(is_object, F.concat(F.lit("["), value, F.lit("]"))).when(
            is_array, value
        )
        objects = F.array_compact(
            F.from_json(json_array, f"array<{_OBJECT_SCHEMA}>", _UNLIMITED_JSON_OPTIONS)
        )
        child_paths = F.array_distinct(
            F.flatten(F.transform(objects, lambda item: _field_paths(item, depth - 1)))
        )
        return F.transform(
            child_paths,
            lambda path: F.concat(key, F.when(is_array, "[].").otherwise("."), path),
        )

    return F.concat(
        F.map_keys(fields),
        F.flatten(
            F.array_compact(F.transform(F.map_entries(fields), get_nested_paths))
        ),
    )


def _get_value_at_path(fields: Column, path: str) -> Column:
    name, _, rest = path.partition(".")
    return (
        _get_value_at_path(
            F.from_json(fields[name], _OBJECT_SCHEMA, _UNLIMITED_JSON_OPTIONS), rest
        )
        if rest
        else fields[name]
    )
