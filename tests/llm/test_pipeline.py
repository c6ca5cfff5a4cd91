import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_sentences
from tests.llm.test_quality import generate_mixed_quality_corpus


def write_corpus(spark, data_dir, rows, items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id, _ in rows[:120]] + [(None, 1), (-5, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    rows = generate_mixed_quality_corpus(1, 200, 0.8)
    item = generate_sentences(rng, 3)
    original = generate_sentences(rng, 30)
    rows += [
        (300, original),
        (301, original.replace(". ", ".  ")),
        (302, original + " And one more."),
        (303, f"{generate_sentences(rng, 9)} {item}"),
    ]
    rows += [(304, None), (305, ""), (None, generate_sentences(rng, 9)), rows[0]]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, item), (2, None)])

    docs, retained_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), list(
        range(160)
    )
    expected = [
        [0, *retained_ids, 300, 301, 302, 303],
        [*retained_ids, 301, 302, 303],
        [*retained_ids, 301, 303],
        [*retained_ids, 301],
        [*retained_ids, 301],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected, strict=True
    ):
        assert docs.columns == documents(spark, []).columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        ] == expected_ids
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality", [4, 5, 5, 6, 7]),
        ("exact_dedup", [3, 4, 5, 7]),
        ("near_dedup", [1, 2, 3, 4, 5, 5, 7]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 6]),
    ],
)
def test_each_filter_leaves_retained_edge_case_rows_unchanged(
    spark, tmp_path, name, staying
):
    rng = random.Random(2)
    item = generate_sentences(rng, 3)
    duplicate = generate_sentences(rng, 5)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_sentences(rng, 10_000)),
        (5, duplicate),
        (5, duplicate),
        (6, duplicate),
        (7, item),
    ]
    docs = documents(spark, [*rows, (None, generate_sentences(rng, 5))]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_corpus(spark, tmp_path, [], [(1, item), (None, None)])
    rows_by_id = {row[0]: row for row in collect_sorted_rows(docs)}
    assert collect_sorted_rows(stage(spark, docs, data_dir)) == [
        rows_by_id[doc_id] for doc_id in staying
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
