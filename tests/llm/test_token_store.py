import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from setwright.errors import InputError, VerificationError
from setwright.literals import create_local_dataframe
from setwright.llm.jobs import get_tokenizer_path
from setwright.llm.token_ids import IdSerializer
from setwright.llm.token_store import TokenStore, write_store
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_stored_tokens(store, condition="true"):
    rows = store.read(condition).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in rows
    ]


@pytest.fixture(scope="module")
def short_documents(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store") / "a folder 100%"
    write_store(
        documents(spark, [generate_text(seed, 30) for seed in range(1500)]),
        str(store_dir),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    return store_dir


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_stored_ids_match_tokenizer_and_offsets_are_contiguous(
    spark, tmp_path, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_text(seed, 50) for seed in range(40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "shard", "offset"
    ).orderBy("text")
    store = write_store(docs, str(tmp_path), get_tokenizer_path(name), end_id)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    assert read_stored_tokens(store) == list(
        zip(range(len(ids)), np.cumsum([0, *map(len, ids)]), ids)
    )


@pytest.fixture(scope="module")
def encoders():
    return IdSerializer(
        get_tokenizer_path(WORD_TOKENIZER_FILE), 2
    ), Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))


@settings(deadline=None, max_examples=500)
@given(st.text() | st.text("aSt'.,!?;:<|1 \né\u0301\u0338Σİ"))
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    serializer, tokenizer = encoders
    (serialized,) = serializer.serialize(pa.array([text]))
    assert np.frombuffer(serialized, "<u2").tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_stores_rows_with_null_and_duplicate_doc_ids(spark, tmp_path):
    docs = create_local_dataframe(
        spark,
        [(5, "a", None), (None, None, None), (5, "a", None), (-1, "", None)],
        DOCUMENT_SCHEMA,
    )
    store = write_store(docs, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER_FILE), 2)
    assert read_stored_tokens(store) == [
        (None, 0, [2]),
        (-1, 1, [2]),
        (5, 2, [320, 2]),
        (5, 4, [320, 2]),
    ]


def test_empty_input_creates_empty_store_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        read_stored_tokens(
            write_store(
                documents(spark, []),
                str(tmp_path),
                get_tokenizer_path(WORD_TOKENIZER_FILE),
                2,
            )
        )
        == []
    )
    with pytest.raises(InputError):
        write_store(
            documents(spark, ["a"]),
            str(tmp_path),
            get_tokenizer_path(WORD_TOKENIZER_FILE),
            2,
        )


def test_supports_random_access_by_offset(spark, short_documents):
    store = TokenStore(spark, str(short_documents))
    entry = store.index.filter("doc_id = 700").first()
    frame = (short_documents / "shards" / entry.shard).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (short_documents / "dictionary.zdict").read_bytes()
    )
    ids = np.frombuffer(
        zstandard.ZstdDecompressor(dictionary).decompress(frame), "<u2"
    ).tolist()
    assert read_stored_tokens(store, "doc_id IN (3, 700)")[1] == (700, entry.start, ids)


def test_dictionary_improves_compression_of_short_documents(spark, short_documents):
    store = TokenStore(spark, str(short_documents))
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for _, _, ids in read_stored_tokens(store)
    )
    assert (
        sum(shard.stat().st_size for shard in (short_documents / "shards").iterdir())
        < 0.9 * size_without_dictionary
    )


def test_ignores_orphaned_shard_from_failed_task(spark, short_documents, tmp_path):
    store_copy = Path(shutil.copytree(short_documents, tmp_path / "copy"))
    # Write a truncated shard to simulate a failed task.
    (store_copy / "shards" / "00000000-lost.bin").write_bytes(
        next((store_copy / "shards").iterdir()).read_bytes()[:999]
    )
    assert read_stored_tokens(TokenStore(spark, str(store_copy))) == read_stored_tokens(
        TokenStore(spark, str(short_documents))
    )


def test_rejects_mismatched_dictionary(spark, short_documents, tmp_path):
    store_copy = Path(shutil.copytree(short_documents, tmp_path / "copy"))
    # Deliberately corrupt the compression dictionary.
    (store_copy / "dictionary.zdict").write_bytes(b"something else")
    with pytest.raises(VerificationError):
        TokenStore(spark, str(store_copy))
