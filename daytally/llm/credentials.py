"""Scan text for secrets and related credential components, using only DataFrame operations.

A username, host or random-looking string is weak evidence on its own. Weak matches are reported only if an interval
join finds a complementary match nearby: a secret for an identifier or endpoint, and vice versa.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.corpus import select_clean_texts
from daytally.storage import Workspace


@dataclass(frozen=True)
class CredentialRule:
    """A regex detection rule. `pattern` must end with its only capturing group, whose span is reported.

    Matches are leftmost and non-overlapping. A match whose group is shorter than `min_length` is dropped but still
    consumes its text.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint", "scope"]
    pattern: str
    min_length: int = 1
    weak: bool = False


def _assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*+[:=]\x20*+["']?"""


RULES = (
    CredentialRule(
        "assign",
        "secret",
        _assignment_pattern("password|passwd|secret|token|api_?key")
        + "([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    CredentialRule("access", "identifier", "(AKIA[A-Z0-9]{16,})"),
    CredentialRule("hex", "secret", "([0-9a-f]{24,})"),
    CredentialRule(
        "opaque",
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?[0-9])([\w+/-]+={0,2})",
        weak=True,
    ),
    CredentialRule(
        "passcode",
        "secret",
        _assignment_pattern(r"\b(?:pwd|pass|passphrase|pin)") + r"""([^\s"',;]+)""",
        4,
        weak=True,
    ),
    CredentialRule(
        "url_password", "secret", r"://[^\s:/@]*+:([^\s/@]++)(?=@)", weak=True
    ),
    CredentialRule(
        "account",
        "identifier",
        _assignment_pattern(
            r"\b(?:user(?:name|_id)?|uid|login|client_?id|account(?:_s?id)?)|key_?id"
        )
        + r"([\w.@-]+)",
        weak=True,
    ),
    CredentialRule(
        "url", "endpoint", r"://(?:[^\s/@]++@)?([A-Za-z0-9.-]+(?::[0-9]+)?)", weak=True
    ),
    CredentialRule(
        "host",
        "endpoint",
        _assignment_pattern(r"\b(?:host(?:name)?|server|endpoint)")
        + r"(?![a-z]++://)([A-Za-z0-9.-]+(?::[0-9]+)?)",
        weak=True,
    ),
)

# Matches a blank line or a config section header.
_SCOPE_BREAK_RULE = CredentialRule(
    "break", "scope", r"(\n[\x20\t\r]*+(?:\n|\[[^\[\]\n]++\]))"
)
_MATCHES_SCHEMA = "array<struct<rule: int, number: int, advance: int, length: int, match_length: int>>"
_SPANS_SCHEMA = "array<struct<kind: string, role: string, start: long, end: long, weak: boolean, match_start: long>>"


def find_credentials(
    docs_df: DataFrame, rules: Sequence[CredentialRule] = RULES, max_distance: int = 200
) -> DataFrame:
    """Return `doc_id` and the detected credential `spans` for each row, with spans sorted by start, then rule.

    Each span has `kind`, `role`, `start`, `end`, `weak` and `match_start`. The value begins at `start`; the full match,
    including the key of an assignment, begins at `match_start`. Offsets are zero-based code points, end exclusive.
    Strong matches are always reported. A weak match needs a complementary match within `max_distance` code points in
    the same paragraph or section, and must not overlap a strong match.

    Null or empty text has no spans, and long text is scanned in full. Every row is returned with the spans of its own
    text, including rows with null or duplicate ids. Empty input returns no rows. Other columns are ignored.
    """
    texts_df = select_clean_texts(docs_df).select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text"
    )
    matches_df = Workspace(docs_df.sparkSession, "credentials").save(
        _find_match_spans(texts_df, [*rules, _SCOPE_BREAK_RULE])
    )
    findings_df = matches_df.where(~F.col("weak")).unionByName(
        _filter_corroborated_matches(matches_df, max_distance)
    )
    span = F.struct("kind", "role", "start", "end", "weak", "match_start").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", span)))["span"]
    result_df = texts_df.select("doc").join(
        findings_df.groupBy("doc").agg(sorted_spans.alias("spans")), "doc", "left"
    )
    return result_df.select(
        "doc.doc_id", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def _find_match_spans(
    texts_df: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return one row per match, with its span and scope number.

    Secondary rules only matter near a secret, so they run only on texts with a secret or a strong match.
    """
    is_primary = [
        rule.role == "secret" or not (rule.weak or rule.role == "scope")
        for rule in rules
    ]
    primary_matches, secondary_matches = (
        F.flatten(
            F.array(
                *(
                    _extract_rule_matches(i, rule)
                    for i, rule in enumerate(rules)
                    if is_primary[i] == primary
                )
            )
        )
        for primary in (True, False)
    )
    all_matches = F.when(F.size("leading") > 0, F.concat("leading", secondary_matches))
    matches_df = (
        texts_df.withColumn("leading", primary_matches)
        .select("doc", F.inline(all_matches))
        .distinct()
    )

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in rules])[F.col("rule")]

    end = F.sum("advance").over(Window.partitionBy("doc", "rule").orderBy("number"))
    spans_df = matches_df.withColumns(
        {
            "end": end,
            **{field: get_rule_field(field) for field in ("kind", "role", "weak")},
        }
    )
    spans_df = spans_df.where(
        F.col("length") >= get_rule_field("min_length")
    ).withColumn("start", F.col("end") - F.col("length"))
    spans_df = spans_df.withColumn("match_start", F.col("end") - F.col("match_length"))
    is_break = F.col("role") == "scope"
    scoped_df = spans_df.withColumn(
        "scope", F.count_if(is_break).over(Window.partitionBy("doc").orderBy("start"))
    )
    return scoped_df.where(~is_break).select(
        "doc", "scope", "rule", "kind", "role", "weak", "match_start", "start", "end"
    )


def _extract_rule_matches(rule_index: int, rule: CredentialRule) -> Column:
    """Extract the rule's matches from `text`, each with its end offset relative to the end of the previous match.

    Spark's regex extraction returns no offsets, so a second pattern also consumes the text skipped before each match.
    """
    values = F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("value")
    full_matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole")
    prefixed_matches = F.regexp_extract_all(
        "text", F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0
    ).alias("stretch")

    def to_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule_index),
            index,
            *(F.length(match[field]) for field in ("stretch", "value", "whole")),
        )

    matches = F.transform(
        F.arrays_zip(values, full_matches, prefixed_matches), to_match_struct
    ).cast(_MATCHES_SCHEMA)
    return F.when(F.col("text").rlike(rule.pattern), matches).otherwise(
        F.array().cast(_MATCHES_SCHEMA)
    )


def _filter_corroborated_matches(matches_df: DataFrame, max_distance: int) -> DataFrame:
    """Keep weak matches that have a complementary match within `max_distance` and overlap no strong match.

    Binning by position keeps the interval join linear in long scopes.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(edge / (max_distance + 1))
            for edge in (F.col("start") - margin, F.col("end") + margin)
        )
        return df.withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))

    neighbors_df = explode_bins(matches_df, max_distance).select(
        "doc", "scope", "bin", F.struct("role", "weak", "start", "end").alias("other")
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complementary = (F.col("role") == "secret") != (F.col("other.role") == "secret")
    is_corroborated = F.bool_or((gap >= 0) & is_complementary) & ~F.bool_or(
        (gap < 0) & ~F.col("other.weak")
    )
    pairs_df = (
        explode_bins(matches_df.where("weak"), 0)
        .join(neighbors_df, ["doc", "scope", "bin"])
        .where(gap <= max_distance)
    )
    return (
        pairs_df.groupBy(*matches_df.columns)
        .agg(is_corroborated.alias("linked"))
        .where("linked")
        .drop("linked")
    )
