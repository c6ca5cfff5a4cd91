"""Tests for credential detection. All credentials are fake."""

import random
import re

from daytally.llm.credentials import find_credentials
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, documents

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp0/" * 5
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_high_confidence_spans(text, group=1):
    for kind, (pattern, min_length) in HIGH_CONFIDENCE_PATTERNS.items():
        matches = re.finditer(pattern, text or "")
        yield from (
            (kind, *match.span(group))
            for match in matches
            if len(match[1]) >= min_length
        )


def collect_findings(spark, *texts):
    spans_by_doc = dict(
        collect_sorted_rows(find_credentials(documents(spark, enumerate(texts))))
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_high_confidence_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "=",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "🙂é",
        "abc",
        "0f" * 7,
        "AKIA",
        ACCESS,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂 " * 300_000 + "secret=abcdef",
        "token=abcdefg " * 20_000,
        "token=token = abcdefg",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    rows = [
        *enumerate(texts),
        (None, ACCESS),
        (-1, ACCESS),
        (-1, ACCESS),
        (-1, f" {ACCESS}"),
    ]
    findings_df = find_credentials(documents(spark, rows))
    spans_df = (
        findings_df.selectExpr("doc_id", "inline(spans)")
        .where("NOT weak")
        .select("doc_id", "kind", "start", "end")
    )
    assert collect_sorted_rows(spans_df) == sort_rows(
        (doc_id, *span)
        for doc_id, text in rows
        for span in find_high_confidence_spans(text)
    )
    assert findings_df.count() == len(rows)
    assert_no_python_udfs(findings_df)


def test_reports_low_confidence_spans_near_supporting_match(spark):
    texts = (
        f"{ACCESS}\n{OPAQUE}",
        "host=db.invalid;uid=ann;pwd=h4rd!",
        "pg://ann:hunter2@db.invalid:5432/x",
    )
    assert collect_findings(spark, *texts) == [
        [("access", ACCESS), ("opaque", OPAQUE)],
        [("host", "db.invalid"), ("account", "ann"), ("passcode", "h4rd!")],
        [("url_password", "hunter2"), ("url", "db.invalid:5432")],
    ]


def test_low_confidence_spans_require_supporting_match_within_scope_and_distance(spark):
    unpaired = [OPAQUE, f"{OPAQUE} pwd=h4rd!", "user=ann at https://db.invalid"]
    separated = [
        f"{ACCESS}\n \n{OPAQUE}",
        f"{OPAQUE}\n[other]\n{ACCESS}",
        ACCESS + " " * 201 + OPAQUE,
    ]
    at_max_distance = [
        " " * offset + OPAQUE + " " * 200 + ACCESS for offset in (0, 160, 161, 162)
    ]
    assert collect_findings(spark, *unpaired, *separated, *at_max_distance) == [
        *[[]] * 3,
        *[[("access", ACCESS)]] * 3,
        *[[("opaque", OPAQUE), ("access", ACCESS)]] * 4,
    ]


def test_orders_ties_by_rule_and_drops_redundant_low_confidence_spans(spark):
    assert collect_findings(
        spark, f"token={'ab' * 12}", f"{ACCESS} secret={OPAQUE}"
    ) == [
        [("assign", "ab" * 12), ("hex", "ab" * 12)],
        [("access", ACCESS), ("assign", OPAQUE)],
    ]


def test_spans_include_match_and_value_offsets(spark):
    findings_df = find_credentials(
        documents(spark, [(1, f"🙂 token=abc Secret : 'abcdef' user=ann {ACCESS}")])
    )
    spans_df = findings_df.selectExpr("inline(spans)").select(
        "match_start", "start", "end", "kind"
    )
    assert collect_sorted_rows(spans_df) == [
        (12, 22, 28, "assign"),
        (30, 35, 38, "account"),
        (39, 39, 59, "access"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).collect() == []
