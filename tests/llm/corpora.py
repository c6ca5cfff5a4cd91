"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block bin cell content count doc features group hash key leading length offset part row score sender shard size "
    "slot spans start task trusted _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "é 漢字 🙂 \x00 e\u0301",
    "no\u00a0break\u2003space",
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words. A small `vocab_size` makes chance repeats likely."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_sentences(rng: random.Random, count: int) -> str:
    """Generate random sentences that resemble natural-language text."""
    syllables = "ka lo mi ren tu sha vel dor pin est".split()
    stop_words = "the of and to in is it on".split()

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    return " ".join(
        " ".join(generate_word() for _ in range(rng.randint(5, 16))).capitalize() + "."
        for _ in range(count)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], edit_count: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), edit_count):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
