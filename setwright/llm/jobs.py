"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The input tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``) and
``embeddings`` (``vec_id``, ``embedding``, ``label``). Tokenizer files are read from ``tokenizer_dir``, which defaults
to ``$TOKENIZER_DIR``.
"""

import os
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, row_number

from setwright.errors import InputError
from setwright.llm import masked_lm, mixing, sentence_pieces, toxicity
from setwright.llm.embedding_dedup import cluster_near_duplicates
from setwright.llm.licenses import scan_licenses
from setwright.llm.line_templates import drop_template_lines
from setwright.llm.ngram_join import cluster_by_jaccard
from setwright.llm.token_store import TokenStore, write_store
from setwright.llm.top_k import top_k_search
from setwright.sources.tables import read_table
from setwright.storage.workspace import Workspace

TOXICITY_THRESHOLD = 0.7
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHT_CYCLE = (5, 2, 1)

# (label, phrase) pairs where the phrase alone is enough to identify the license.
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, scale=256
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the ``tokens`` token store and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    writer = SimpleNamespace(
        save=lambda root: write_store(docs, root, tokenizer_path, END_OF_DOCUMENT_ID)
    )
    store = TokenStore(
        spark, Workspace(spark, "store_token_ids", output_dir).save("tokens", writer)
    )
    return store.read().selectExpr(
        "doc_id",
        "start",
        "length(packed_ids) div 4 AS n_tokens",
        "crc32(packed_ids) AS ids_crc32",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the one-third holdout set whose labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_classifier(docs, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98 and mark one per cluster as ``kept``."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word 5-gram sets have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash both the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(
        docs, get_sentencepiece_model_path(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by its pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    scored = masked_lm.score_documents(docs, masked_lm.train_model(docs))
    return scored.select("doc_id", "n_words", "log_likelihood", "pseudo_perplexity")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses matched by phrase (``base_labels``) and all detected licenses (``labels``)."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), phrases=LICENSE_PHRASES
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_hits)) AS n_base",
        "array_min(phrase_hits.start) AS first_word",
        "array_max(phrase_hits.start) AS last_word",
        "array_join(sort_array(array_distinct(phrase_hits.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrase_hits.label, spans.label)), ',') AS labels",
        "coverage AS score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources to 150% of the corpus size and report the words sampled per document (``taken``)."""
    mix_plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def train_toxicity_classifier(docs: DataFrame, data_dir: str) -> toxicity.Classifier:
    """Train a toxicity classifier on ``docs``, excluding the held-out labels."""
    return toxicity.train_classifier(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 = 1")


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan the source mix, assigning weights round-robin to sources sorted by name (nulls last)."""
    weight_idx = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHT_CYCLE)
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(SOURCE_WEIGHT_CYCLE))[weight_idx])
    )
    return mixing.plan_mix(docs, weights, total_share=1.5, max_copies=2)


def get_sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    return get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
