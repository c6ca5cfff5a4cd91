"""Format normalized chat turns as training text with a loss mask and parse them back, using only DataFrame operations."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.chat_layouts import LAYOUTS, Layout, normalize_turns


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close the turns of each role.

    Roles missing from `roles` use the three strings in `other` to delimit the role name and text. The first character
    of a control string must not appear at a later position in any control string. Control strings inside a text are
    escaped by inserting a backslash after that character, even if backslashes are already there. This prevents turn
    injection and keeps escaping reversible.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        reserved_chars = {control[0] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs a first character that none has elsewhere, and no backslash"
            )

    @property
    def _controls(self) -> list[str]:
        return [
            control
            for controls in (*self.roles.values(), self.other)
            for control in controls
        ]

    def _control_start(self, followed_by: str) -> str:
        head_pattern = _alternation_pattern(text[0] for text in self._controls)
        tail_pattern = _alternation_pattern(text[1:] for text in self._controls)
        return rf"({head_pattern}){followed_by}(?=\\*+(?:{tail_pattern}))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(r"\\"), "$1")

    def segments(self, turns: Column) -> Column:
        """Format turns as an array of text segments, each with a `loss` mask flag."""

        def format_turn(turn: Column) -> Column:
            role = turn["role"]
            fallback_opening = F.concat(
                F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
            )
            opening, closing = (
                F.coalesce(
                    *(
                        F.when(role == name, controls[side])
                        for name, controls in self.roles.items()
                    ),
                    fallback,
                )
                for side, fallback in enumerate(
                    [fallback_opening, F.lit(self.other[2])]
                )
            )
            turn_segments = [
                (opening, False),
                (self.escape(turn["text"]), role == self.trained_role),
                (closing, False),
            ]
            return F.array(
                *(
                    F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                    for text, loss in turn_segments
                )
            )

        return F.flatten(F.transform(turns, format_turn))

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text back into an array of turns."""
        openings = _alternation_pattern(opening for opening, _ in self.roles.values())
        closings = _alternation_pattern(
            [*(closing for _, closing in self.roles.values()), self.other[2]]
        )
        prefix, suffix = self.other[:2]
        pattern = F.lit(
            rf"(?s)({openings}|{_alternation_pattern([prefix])}.*?{_alternation_pattern([suffix])})(.*?)(?:{closings})"
        )

        def parse_turn(opening: Column, text: Column) -> Column:
            custom_role = self.unescape(
                opening.substr(
                    F.lit(len(prefix) + 1), F.length(opening) - len(prefix + suffix)
                )
            )
            role = F.coalesce(
                *(
                    F.when(opening == controls[0], name)
                    for name, controls in self.roles.items()
                ),
                custom_role,
            )
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.zip_with(
            *(F.regexp_extract_all(formatted_text, pattern, group) for group in (1, 2)),
            parse_turn,
        )

    def trained_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of all segments with `loss` set."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return F.array_join(
            F.transform(loss_segments, lambda segment: self.unescape(segment["text"])),
            "",
        )


def _alternation_pattern(literals: Iterable[str]) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in dict.fromkeys(literals))


DEFAULT_TEMPLATE = ChatTemplate(
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format conversations as training text, given a `conv_id` and a JSON `record` in any of the `layouts`.

    Returns `conv_id`, `layout`, the formatted `text` and its `segments` for each row. A segment's `loss` flag is set
    only for the trained role's text. Records that `normalize_turns` cannot parse have nulls in the last three columns.
    All turns are kept regardless of role or order, including empty and duplicate ones. Empty input returns no rows.
    """
    segments = template.segments(F.col("turns")).alias("segments")
    formatted_df = normalize_turns(records_df, layouts).select(
        "conv_id", "layout", segments
    )
    return formatted_df.select(
        "conv_id", "layout", F.array_join("segments.text", "").alias("text"), "segments"
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and checksums for reconciliation with the source.

    `turns_sha256` covers each turn's role and text, each terminated by a line feed. `loss_chars` and `loss_sha256`
    cover the unescaped text of the segments with `loss` set.
    """
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "loss": template.trained_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "layout",
    )
