import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import corpus
from daytally.llm.corpus import DocIdFilter, select_clean_texts
from daytally.llm.words import Words
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, split_words


@settings(deadline=None)
@given(
    st.lists(st.text("ab \t\n\x0b\x00é🙂\u00a0", max_size=40), min_size=1, max_size=6)
)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.phrases(np.arange(len(words)), words.counts).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words.hashes, expected)))
        == len(set(words.hashes))
        == len(set(expected))
    )


def test_long_words_with_permuted_chunks_have_distinct_hashes():
    first = "aaaaaaaa"
    second = "bbbbbbbb"
    third = "cccccccc"
    assert (
        len(
            set(
                Words(
                    pa.array(
                        [
                            f"{first}{second}{third} {first}{third}{second} {second}{first}{third}"
                        ]
                    )
                ).hashes
            )
        )
        == 3
    )


def test_replaces_invalid_utf8_bytes(spark):
    assert collect_sorted_rows(
        select_clean_texts(
            spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
        )
    ) == [(1, "a\ufffd")]


def test_doc_id_filter_returns_same_rows_with_and_without_broadcast(spark, monkeypatch):
    docs = documents(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    for broadcast_limit in (10, 0):
        monkeypatch.setattr(corpus, "MOST_BROADCAST_IDS", broadcast_limit)
        id_filter = DocIdFilter(docs.where("doc_id = 2"))
        assert collect_sorted_rows(id_filter.kept_from(docs).select("doc_id")) == [
            (2,),
            (2,),
        ]
        assert collect_sorted_rows(id_filter.dropped_from(docs)) == collect_sorted_rows(
            docs.where("doc_id = 1")
        )
