import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from setwright.errors import VerificationError
from setwright.literals import create_local_dataframe
from setwright.llm import sentence_pieces
from setwright.llm.jobs import get_sentencepiece_model_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_sentencepiece_model_path())


@pytest.fixture(scope="module")
def unchecked():
    return sentence_pieces._Codec(get_sentencepiece_model_path(), verify=False)


def test_merges_lowest_cost_pair_first_with_leftmost_tie_break():
    assert sentence_pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert sentence_pieces.merge_symbols("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert sentence_pieces.merge_symbols(
        "abcd", {"bc": 5, "abc": 1, "cd": 6, "abcd": 9}
    ) == ["abcd"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("the ing.\n=-▁é日"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(library, unchecked, texts):
    (ids,) = unchecked.encoded_columns(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
        max_size=5,
    )
)
def test_decoding_matches_sentencepiece(library, unchecked, id_lists):
    decoded = unchecked.decoded_columns(pa.array(id_lists, pa.list_(pa.int32())))[
        0
    ].to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def test_mismatch_with_sentencepiece_raises_verification_error(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda segment, costs: list(segment)
    )
    with pytest.raises(VerificationError):
        sentence_pieces._Codec(
            get_sentencepiece_model_path(), verify=True
        ).encoded_columns(pa.array(["hello"]))


def test_edge_case_and_duplicate_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_long_text(), "ab" * 50_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "ids", "decoded", "packed_ids"
    )
    two_step_rows = collect_by_id(
        sentence_pieces.decode(
            sentence_pieces.encode(docs, get_sentencepiece_model_path()),
            get_sentencepiece_model_path(),
        )
    )
    round_trip_rows = collect_by_id(
        sentence_pieces.round_trip(docs, get_sentencepiece_model_path())
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (
            two_step_rows[doc_id].ids
            == np.frombuffer(round_trip_rows[doc_id].packed_ids, "<u4").tolist()
            == ids
        )
        assert (
            two_step_rows[doc_id].decoded
            == round_trip_rows[doc_id].decoded
            == library.decode(ids)
        )


def test_invalid_id_lists_decode_to_null(spark):
    ids_df = create_local_dataframe(
        spark,
        enumerate([None, [None], [-1], [32_000], [], [264]]),
        "doc_id bigint, ids array<bigint>",
    )
    decoded = (
        sentence_pieces.decode(ids_df, get_sentencepiece_model_path())
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in decoded] == [None, None, None, None, "", "a"]


def test_empty_input_returns_no_rows(spark):
    assert (
        sentence_pieces.round_trip(
            documents(spark, []), get_sentencepiece_model_path()
        ).collect()
        == []
    )
