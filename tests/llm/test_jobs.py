import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from setwright.literals import create_local_dataframe
from setwright.llm import jobs, jobs_sql
from setwright.llm.__main__ import main
from setwright.llm.token_store import TokenStore
from tests.llm.support import VECTOR_SCHEMA, collect_by_id
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus(larger_dir):
    return (
        pq.read_table(f"{larger_dir}/documents.parquet").sort_by("doc_id").to_pandas()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_vectors, jobs_sql.NEAREST_VECTORS),
        (jobs.embedding_duplicates, jobs_sql.EMBEDDING_DUPLICATES),
    ],
    ids=["nearest", "duplicates"],
)
def test_vector_jobs_match_reference_sql(spark, sample_dir, tmp_path, job, sql):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    noise = np.random.default_rng(0).normal(0, 0.02, (200, 64))
    rows += [
        (1000 + i, (rows[i % 40][1] + noise[i]).tolist(), rows[i % 40][2])
        for i in range(200)
    ]
    rows += [
        (2000, None, 1),
        (2050, [float("nan")] * 64, 1),
        (2100, [0.0] * 64, 1),
        (2150, rows[0][1], None),
    ]
    create_local_dataframe(spark, rows, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_matches_sql(job(spark, str(tmp_path)), tmp_path, sql)


def test_stored_token_ids_match_reference_tokenizer(spark, larger_dir, corpus):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path("word_bpe_49k.json"))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in corpus.text
    ]
    expected = zip(
        corpus.doc_id,
        np.cumsum([0, *map(len, ids)]),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    multi_shard_session = spark.newSession()
    multi_shard_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert sorted(
        map(tuple, jobs.store_token_ids(multi_shard_session, larger_dir).collect())
    ) == list(expected)


def test_cli_rerun_overwrites_token_store(spark, sample_dir, tmp_path):
    for _ in range(2):
        main(["store_token_ids", sample_dir, str(tmp_path)])
    n_bytes = (
        TokenStore(spark, str(tmp_path / "tokens"))
        .read()
        .selectExpr("sum(length(packed_ids))")
        .first()[0]
    )
    assert (
        n_bytes
        == 4
        * spark.read.parquet(str(tmp_path / "answer"))
        .selectExpr("sum(n_tokens)")
        .first()[0]
    )


def test_round_trip_digests_match_sentencepiece(spark, larger_dir, corpus):
    processor = SentencePieceProcessor(model_file=jobs.get_sentencepiece_model_path())
    actual = collect_by_id(jobs.piece_round_trip(spark, larger_dir))
    for doc_id, ids in zip(
        corpus.doc_id, processor.encode(list(corpus.text), add_bos=True, add_eos=True)
    ):
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), processor.decode(ids).encode())
        )
        assert tuple(actual[doc_id]) == (doc_id, len(ids), *digests)


def test_license_report(spark, larger_dir, corpus):
    actual = collect_by_id(jobs.license_report(spark, larger_dir))
    for doc_id, text in zip(corpus.doc_id, corpus.text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        hits = {
            start: label
            for label, phrase in jobs.LICENSE_PHRASES
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + len(phrase.split())] == phrase.split()
        }
        hit_labels = ",".join(sorted(set(hits.values())))
        assert actual[doc_id][1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            hit_labels,
        )
        notice_labels = (
            {"gpl-3"} if "GNU General Public License, version 3" in text else set()
        )
        assert actual[doc_id].labels == ",".join(
            sorted({*hits.values(), *notice_labels})
        )


def test_source_mix(spark, larger_dir, corpus):
    mix = jobs.source_mix(spark, larger_dir).toPandas().merge(corpus, on="doc_id")
    assert (mix["size"] == mix.text.str.count(r"[^\x20\x09-\x0D]+")).all()
    assert (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        words=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    )
    weights = np.resize([5, 2, 1], len(sources))
    target_per_weight = (sources.target / weights).max()
    assert np.allclose(
        sources.target, np.minimum(2 * sources.words, target_per_weight * weights)
    )
    assert sources.target.sum() == pytest.approx(1.5 * sources.words.sum())
    assert np.allclose(sources.taken, sources.target, rtol=0.01)


def test_document_jobs_return_every_document_once(spark, sample_dir):
    for job in (jobs.similar_documents, jobs.fluency_scores, jobs.without_boilerplate):
        assert sorted(row.doc_id for row in job(spark, sample_dir).collect()) == list(
            range(200)
        )
