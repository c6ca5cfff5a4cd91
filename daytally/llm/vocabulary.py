"""Helpers to locate tokenizer definitions, broadcast them to executors and parse their merges."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a `tokenizers` JSON file (a few megabytes), so only the driver needs the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_bpe_merges(model: dict) -> list[tuple[str, str]]:
    """Return a BPE model's merge pairs in rank order."""
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
