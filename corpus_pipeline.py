"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from daytally.llm.decontamination import drop_contaminated
from daytally.llm.exact_copies import drop_exact_duplicates
from daytally.llm.near_copies import drop_near_duplicates
from daytally.llm.packing import pack_documents
from daytally.llm.quality import drop_low_quality
from daytally.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from daytally.llm.tables import read_benchmark, read_documents, read_trusted_ids
from daytally.llm.vocabulary import resolve_tokenizer_path
from daytally.session import get_or_create_session
from daytally.storage import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.7 with a classifier trained on the positive `labels` in `sf_dir`.

    Rows with a null id or no words are dropped, and long texts are scored without truncation. Rows sharing an id are
    kept only if all of them pass. If no document has a positive label, all documents containing words are kept.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are duplicates of each other. Identical rows are kept once, and rows with a null id
    are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, matched at 80% similarity on five-word shingles.

    Texts with no words never match and are kept. Rows sharing an id are kept or dropped together, and rows with a
    null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any `benchmark` item in `sf_dir`, in any order.

    Null and empty texts are kept. Rows sharing an id are kept only if none is contaminated, and rows with a null id
    are dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, packed into sequences of 4,096 tokens.

    A null or empty text yields only the end-of-document token, and long texts are split. Rows with a null or
    duplicate id are also packed.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks with their token ids.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor only recomputes part of
    one stage. Every stage except the last returns rows of `documents` unchanged, including any extra columns. The
    first stage drops rows with a null id or no words, and the second removes duplicate rows. Empty input produces
    empty output.
    """
    workspace = Workspace(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    checkpoints = []
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
        workspace.discard(*checkpoints)
        checkpoints = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
