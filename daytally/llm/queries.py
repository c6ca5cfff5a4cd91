"""Queries that run the corpus operators on a data directory with production settings. Large outputs are hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.credentials import find_credentials
from daytally.llm.decontamination import flag_contaminated
from daytally.llm.exact_copies import find_exact_duplicates
from daytally.llm.near_copies import find_near_duplicates
from daytally.llm.packing import pack_documents
from daytally.llm.quality import DEFAULT_MIN_SCORE, score_quality
from daytally.llm.sharding import assign_shards
from daytally.llm.substrings import remove_duplicate_substrings
from daytally.llm.tables import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_trusted_ids,
)
from daytally.llm.token_counts import count_tokens
from daytally.llm.vocabulary import resolve_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. Training excludes the labels of `held_out` documents."""
    scores, _ = score_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= DEFAULT_MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all findings as `kind:start:end`.

    A strong finding spans the full match, so an assignment starts at the variable name. A weak finding spans only the
    value. Findings are sorted by start offset, with strong findings first on ties.
    """

    def to_sortable_entry(span: Column, position: Column) -> Column:
        start = F.when(span.weak, span.start).otherwise(span.match_start)
        return F.struct(
            start,
            span.weak,
            position,
            F.concat_ws(":", span.kind, start, span.end).alias("text"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, ["assign", "access", "hex"]),
        F.sha2(format_spans(F.filter("spans", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 13-grams seen in an earlier document, and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds `limit`."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    `grown_shard` is always null: shards are balanced by byte size, so adding one moves every boundary.
    """
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), num_shards
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which document is kept."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains at least half of any benchmark item, and the item with the highest overlap."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
