"""Tests for the corpus queries against the sample tables."""

import hashlib
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from daytally.llm import queries
from daytally.llm.tables import read_benchmark, read_documents
from daytally.llm.vocabulary import resolve_tokenizer_path
from daytally.sources.dataset import read_raw
from daytally.statements import get_statement
from tests.compare import collect_sorted_rows, run_sql
from tests.llm.corpora import documents
from tests.llm.test_credentials import ACCESS, find_high_confidence_spans


@pytest.fixture(scope="module")
def texts(spark, medium_data):
    return dict(
        collect_sorted_rows(read_documents(spark, medium_data).select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.exact_copy_groups, queries.near_copy_groups],
)
def test_query_matches_reference_sql(spark, medium_data, query):
    result = query(spark, medium_data).toArrow()
    expected = run_sql(
        get_statement(query.__name__),
        medium_data,
        documents=read_documents(spark, medium_data),
    )
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, large_data, tmp_path
):
    scores = queries.quality_scores(spark, large_data)
    labels = read_raw(spark, large_data, "labels")
    held_out_rows = collect_sorted_rows(
        scores.where("held_out")
        .join(labels, "doc_id")
        .select("doc_id", "quality", "predicted")
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, *_ in held_out_rows
    )
    confusion_matrix = Counter(row[1:] for row in held_out_rows)
    assert (
        confusion_matrix[1, 0] < 0.01 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
    )

    read_documents(spark, large_data).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)


def test_credential_findings(spark, medium_data, texts):
    findings = collect_sorted_rows(queries.credential_findings(spark, medium_data))
    assert len(findings) == len(texts) and any(row[1] for row in findings)
    for doc_id, *counts, digest, spans in findings:
        high_confidence = sorted(
            find_high_confidence_spans(texts[doc_id], group=0), key=lambda span: span[1]
        )
        formatted = [f"{kind}:{start}:{end}" for kind, start, end in high_confidence]
        assert counts == [
            sum(span[0] == kind for span in high_confidence)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(
            ",".join(formatted).encode()
        ).hexdigest() and set(formatted) <= set(spans.split(","))


def test_assignment_spans_start_at_key_name_and_sort_by_offset(spark, tmp_path):
    # These credentials are fake. Each case is (text, counts, high-confidence findings, all findings).
    cases = [
        (None, (0, 0, 0), "", ""),
        ("password=short", (0, 0, 0), "", ""),
        (
            f'🙂 token = "{"ab" * 12}"',
            (1, 0, 1),
            "assign:2:35,hex:11:35",
            "assign:2:35,hex:11:35",
        ),
        (
            f"token=a API_KEY':{ACCESS}",
            (1, 1, 0),
            "assign:8:37,access:17:37",
            "assign:8:37,access:17:37",
        ),
        ("user=token=abcdef", (1, 0, 0), "assign:5:17", "assign:5:17,account:5:10"),
        ("user=ann passwd=abcdef", (1, 0, 0), "assign:9:22", "account:5:8,assign:9:22"),
    ]
    documents(spark, enumerate(case[0] for case in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(queries.credential_findings(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(high_confidence.encode()).hexdigest(), spans)
        for doc_id, (_, counts, high_confidence, spans) in enumerate(cases)
    ]


def test_token_counts(spark, medium_data, texts):
    counts = map(
        len,
        Tokenizer.from_file(
            resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
        ).encode_batch(list(texts.values())),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, medium_data)) == expected


def test_packed_pieces(spark, medium_data, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).encode_batch(list(texts.values()))
    token_ids = {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)
    }
    pieces = collect_sorted_rows(queries.packed_pieces(spark, medium_data))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            b"".join(
                token.to_bytes(4, "little")
                for token in token_ids[doc_id][start : start + length]
            )
        )
    total_capacity = 4096 * len({piece[5] for piece in pieces})
    assert (
        sum(piece[2] for piece in pieces)
        == sum(map(len, token_ids.values()))
        > 0.99 * total_capacity
    )


def test_shard_manifest(spark, medium_data, texts):
    manifest = queries.shard_manifest(spark, medium_data)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(manifest.drop("shard", "slot")) == expected
    sizes = dict(collect_sorted_rows(manifest.groupBy("shard").sum("size")))
    assert list(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )


def test_flags_documents_quoting_benchmark_with_few_false_positives(
    spark, medium_data, texts
):
    items = [
        " ".join(text.split())
        for _, text in collect_sorted_rows(read_benchmark(spark, medium_data))
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(" ".join(text.split()).__contains__, items))
    }
    flagged_ids = {
        row[0]
        for row in collect_sorted_rows(
            queries.benchmark_contamination(spark, medium_data)
        )
        if row[1]
    }
    assert set() < exact_match_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(
        exact_match_ids
    )
