"""Regex-based parsing of the top-level members of a JSON object.

Spark's JSON parsers reject long numbers, long keys and deep nesting even in unselected fields, and ignore trailing
content after the object. This module first reduces the text to a skeleton, replacing each string with `s` and each
other scalar with `v`, followed by its index among the text's scalars. Values are only decoded on demand.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[Ee][+-]?[0-9]++)?"

# Matches punctuation followed by a scalar or the end of input. Tokenization stops at the first invalid token.
_TOKEN_PATTERN = rf"\G([{{}}\[\]:, \t\r\n]*+)({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|\z)"

_VALUE_PATTERN = "[sv][0-9]*+"
_OBJECT_PATTERN = (
    rf"\{{(?:s[0-9]++:{_VALUE_PATTERN}(?:,s[0-9]++:{_VALUE_PATTERN})*+)?\}}"
)
_ARRAY_PATTERN = rf"\[(?:{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+)?\]"
_INNERMOST_PATTERN = rf"(?!\A)(?:{_OBJECT_PATTERN}|{_ARRAY_PATTERN})"

# Placeholder for a member value that is a nested array or object.
_NESTED_PLACEHOLDER = "[]"


def extract_scalars(text: Column) -> Column:
    """Extract the raw string, number and literal tokens. An empty token marks the end of input."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 2)


def members(text: Column, scalars: Column) -> Column:
    """Return each member's decoded `key` and raw `value`, or null unless `text` is exactly one valid JSON object."""

    def encode_token(punctuation: Column, index: Column) -> Column:
        scalar = scalars[index]
        symbol = F.concat(
            F.when(scalar.startswith('"'), "s").otherwise("v"), index.cast("string")
        )
        return F.when(scalar == "", punctuation).otherwise(
            F.concat(punctuation, symbol)
        )

    def make_state(skeleton: Column, should_continue: Column) -> Column:
        return F.struct(skeleton.alias("outline"), should_continue.alias("goes_on"))

    def collapse_innermost(state: Column, _: Column) -> Column:
        next_state = make_state(
            F.regexp_replace(state["outline"], _INNERMOST_PATTERN, "v"),
            state["outline"].rlike(_INNERMOST_PATTERN),
        )
        return F.when(state["goes_on"], next_state).otherwise(state)

    def lookup_scalar(symbol: Column) -> Column:
        return F.get(scalars, F.substr(symbol, F.lit(2)).try_cast("int"))

    def parse_member(symbol_pair: Column) -> Column:
        key, value = (
            lookup_scalar(F.substring_index(symbol_pair, ":", side)) for side in (1, -1)
        )
        return F.struct(
            unquote(key).alias("key"),
            F.coalesce(value, F.lit(_NESTED_PLACEHOLDER)).alias("value"),
        )

    def parse_object(state: Column) -> Column:
        symbol_pairs = F.regexp_extract_all(state["outline"], F.lit("[^{,}]+"), 0)
        return F.when(
            state["outline"].rlike(rf"\A{_OBJECT_PATTERN}\z"),
            F.transform(symbol_pairs, parse_member),
        )

    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1), encode_token
    )
    skeleton = F.regexp_replace(F.array_join(tokens, ""), r"\s+", "")
    inner_brackets = F.regexp_extract_all(text, F.lit(r"[{\[](?<!\A.)"), 0)
    is_complete = F.try_element_at(scalars, F.lit(-1)) == ""
    return F.when(
        is_complete,
        F.aggregate(
            inner_brackets,
            make_state(skeleton, F.lit(True)),
            collapse_innermost,
            parse_object,
        ),
    )


def unquote(scalar: Column) -> Column:
    """Decode a raw JSON scalar: unquote and unescape strings, map `null` to null, and leave others unchanged."""
    decoded = F.from_json(
        F.concat(F.lit("["), scalar, F.lit("]")),
        "array<string>",
        {"maxStringLen": str(2**31 - 1)},
    )
    return F.when(scalar.contains("\\"), decoded[0]).when(
        scalar != "null", F.btrim(scalar, F.lit('"'))
    )
