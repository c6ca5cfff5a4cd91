"""Exact deduplication by a Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, IEEE Big Data 2013).

Each input partition sends its distinct short fingerprints, sorted and compressed to a few bytes each, to the owners
of their hash ranges. Each owner returns a bitmap marking the fingerprints that another partition also sent. Only
these candidate duplicates have their text shuffled and compared byte for byte.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm import golomb
from daytally.llm.arrays import factorize
from daytally.llm.corpus import DocIdFilter, drop_null_ids, select_clean_texts
from daytally.operators.joins import HotKeys, get_shuffle_partitions
from daytally.shipping import ship_code
from daytally.storage import Workspace

_SENDER_ROW_BITS = 20
_FINGERPRINTS_PER_PARTITION = 4_000_000
_MAX_BUCKETS = 100_000


def find_exact_duplicates(
    docs_df: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns `doc_id`, `keep_id` (the group's longest document in code points, with ties broken by smallest id),
    `group_size`, `kept` and `text_sha256` (of the text without whitespace) for each row. `false_positive_rate` is the
    fraction of unique texts that may be shuffled unnecessarily; it sets the fingerprint length and never changes the
    result.

    Null, empty and blank texts form one group. Long texts are compared in full. Rows with duplicate ids are each
    returned and counted, and rows with null ids are dropped. Empty input returns no rows. Other columns are ignored.
    """
    texts_df = drop_null_ids(select_clean_texts(docs_df))
    workspace = Workspace(docs_df.sparkSession, "copies")
    # A sender is a bounded chunk of rows in one input partition. Materializing it keeps it stable for later tasks.
    sender = F.shiftright(F.monotonically_increasing_id(), _SENDER_ROW_BITS).alias(
        "sender"
    )
    digests_df = texts_df.select(
        sender, "doc_id", F.sha2(_text_without_whitespace(), 256).alias("text_sha256")
    )
    digests_df = workspace.save_bucketed(
        digests_df, "sender", min(get_shuffle_partitions(docs_df), _MAX_BUCKETS)
    )

    candidate_filter = DocIdFilter(
        _find_duplicate_candidates(digests_df, false_positive_rate), workspace
    )
    unique_df = candidate_filter.dropped_from(digests_df).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        "text_sha256",
    )
    result_df = unique_df.unionByName(
        _verify_duplicates(candidate_filter.kept_from(texts_df), workspace)
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return result_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate to the ids that `find_exact_duplicates` keeps, preserving all columns. Repeated rows appear once."""
    groups_df = find_exact_duplicates(docs_df)
    duplicate_filter = DocIdFilter(groups_df.where(F.col("group_size") > 1))
    canonical_filter = DocIdFilter(duplicate_filter.kept_from(groups_df.where("kept")))
    return duplicate_filter.dropped_from(docs_df).union(
        canonical_filter.kept_from(docs_df).dropDuplicates(["doc_id", "text"])
    )


def _text_without_whitespace() -> Column:
    return F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")


def _find_duplicate_candidates(
    digests_df: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Return the ids of rows that share a fingerprint with another row."""
    num_rows = max(digests_df.count(), 1)
    num_owners = max(
        get_shuffle_partitions(digests_df),
        math.ceil(num_rows / _FINGERPRINTS_PER_PARTITION),
    )
    range_size = math.ceil(num_rows / false_positive_rate / num_owners)
    fingerprint = F.pmod(
        F.xxhash64("text_sha256"), F.lit(num_owners * range_size)
    ).alias("fingerprint")
    rows_by_sender = digests_df.select("sender", "doc_id", fingerprint).groupBy(
        "sender"
    )
    ship_code(digests_df.sparkSession)
    messages_df = rows_by_sender.applyInArrow(
        lambda rows: _encode_fingerprints(rows, range_size),
        "sender long, owner long, count long, code binary",
    )
    answers = messages_df.groupBy("owner").applyInArrow(
        lambda messages: _build_collision_bitmaps(messages, range_size),
        "sender long, owner long, count long, bitmap binary",
    )
    return rows_by_sender.cogroup(answers.groupBy("sender")).applyInArrow(
        _select_candidates, "doc_id long"
    )


def _encode_fingerprints(rows: pa.Table, range_size: int) -> pa.Table:
    owners, offsets = np.divmod(np.unique(rows["fingerprint"].to_numpy()), range_size)
    unique_owners, counts = np.unique(owners, return_counts=True)
    payloads = [
        golomb.encode(values, range_size)
        for values in np.split(offsets, np.cumsum(counts)[:-1])
    ]
    return pa.table(
        {
            "sender": rows["sender"][: len(unique_owners)],
            "owner": unique_owners,
            "count": counts,
            "code": payloads,
        }
    )


def _build_collision_bitmaps(messages: pa.Table, range_size: int) -> pa.Table:
    counts = messages["count"].to_pylist()
    fingerprints = [
        golomb.decode(payload, count, range_size)
        for payload, count in zip(messages["code"].to_pylist(), counts)
    ]
    groups = factorize(np.concatenate(fingerprints))
    collision_masks = np.split(np.bincount(groups)[groups] > 1, np.cumsum(counts)[:-1])
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in collision_masks])
    return messages.drop_columns("code").append_column("bitmap", bitmaps)


def _select_candidates(rows: pa.Table, answers: pa.Table) -> pa.Table:
    _, inverse, local_counts = np.unique(
        rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
    )
    remote_collisions = [
        np.unpackbits(np.frombuffer(answer["bitmap"], np.uint8), count=answer["count"])
        for answer in answers.sort_by("owner").to_pylist()
    ]
    return rows.select(["doc_id"]).filter(
        (local_counts + np.concatenate(remote_collisions) > 1)[inverse]
    )


def _verify_duplicates(candidates_df: DataFrame, workspace: Workspace) -> DataFrame:
    normalized_df = candidates_df.select(
        "doc_id",
        F.length("text").alias("length"),
        _text_without_whitespace().alias("content"),
    )
    normalized_df = workspace.save(
        normalized_df.withColumn("hash", F.xxhash64("content"))
    )
    groups_df = normalized_df.groupBy("hash", "content").agg(
        F.min_by("doc_id", F.struct(-F.col("length"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    joined_df = HotKeys(normalized_df, "hash").join(
        normalized_df, groups_df, ["hash", "content"]
    )
    digest = F.sha2("content", 256).alias("text_sha256")
    verified_df = workspace.save(
        joined_df.select("doc_id", "keep_id", "group_size", digest)
    )
    workspace.discard(normalized_df)
    return verified_df
