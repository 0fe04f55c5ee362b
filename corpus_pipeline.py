"""From raw documents to token ids: drop toxic documents, boilerplate and near copies, mix the sources, and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns. Null and empty text, null sources, duplicate rows, empty tables and extra columns are all supported.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from setwright.deployment import create_session_builder
from setwright.llm import jobs, mixing, sentence_pieces, toxicity
from setwright.llm.columns import unwrap_original_columns, wrap_original_columns
from setwright.llm.line_templates import drop_template_lines
from setwright.llm.ngram_join import drop_near_duplicates
from setwright.sources.tables import read_table
from setwright.storage.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Documents with no words are kept."""
    scored_df = toxicity.score_toxicity(
        wrap_original_columns(docs, text=col("text")),
        jobs.train_toxicity_classifier(docs, sf_dir),
    )
    return scored_df.filter(col("toxicity") < jobs.TOXICITY_THRESHOLD).select(
        "original.*"
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in the first document that contains it, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents that were already null or blank pass through unchanged.
    """
    cleaned_df = drop_template_lines(
        wrap_original_columns(docs, doc_id=col("doc_id"), text=col("text")),
        keep_first_by="doc_id",
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "IF(n_dropped = 0, original.n_chars, length(text))"
        )
    return unwrap_original_columns(
        cleaned_df.filter(r"n_dropped = 0 OR text RLIKE '\\S'"), updated_columns
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Documents with no words form one group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, dropping those with no words.

    Each document appears at most twice and keeps its original id.
    """
    mix_plan_df = jobs.plan_source_mix(
        wrap_original_columns(
            docs, doc_id=col("doc_id"), text=col("text"), source=col("source")
        )
    )
    return mixing.repeat_documents(mix_plan_df).select("original.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, treating null text as empty.

    Returns ``doc_id``, ``source``, ``n_tokens`` and the token ``ids``.
    """
    encoded_df = sentence_pieces.encode(docs, jobs.get_sentencepiece_model_path())
    return encoded_df.selectExpr(
        "doc_id", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet under its name and read back."""
    workspace = Workspace(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the Parquet tables 'documents' and 'labels'"
    )
    parser.add_argument("output_dir", help="gets a subfolder for each stage")
    arguments = parser.parse_args()
    run(
        create_session_builder("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.output_dir,
    )
