from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from setwright.literals import create_local_dataframe
from setwright.llm.jobs import get_sentencepiece_model_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter"


def run_pipeline_on_rows(spark, data_dir, rows, labels):
    docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "toxicity", "n_dropped", "id", "copies", "copy", "size", "ids"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    outputs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(output.dtypes == docs.dtypes for output in list(outputs.values())[:-1])
    return {name: output.collect() for name, output in outputs.items()}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    # The insult is synthetic test data.
    texts = {doc_id: f"{generate_text(doc_id, 30)} blockhead" for doc_id in range(30)}
    texts |= {doc_id: generate_text(doc_id, 60) for doc_id in range(30, 200)}
    texts |= {
        doc_id: f"{generate_text(doc_id, 60)}\n{FOOTER}" for doc_id in range(200, 210)
    }
    texts |= {
        300: FOOTER,
        301: texts[30],
        302: f"{texts[31]} extra",
        303: None,
        304: "",
        305: generate_long_text(),
    }
    rows = [
        (doc_id, text, ["a", "b", "c", None][doc_id % 4])
        for doc_id, text in texts.items()
    ]
    rows += [rows[40], (None, generate_text("no id", 60), "a")]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 150)]
    return run_pipeline_on_rows(
        spark, tmp_path_factory.mktemp("pipeline"), rows, labels
    )


def count_removed_docs(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_removes_labelled_and_unlabelled_toxic_documents(stages):
    assert {row.doc_id for row in stages["toxicity"]} == {
        *range(30, 210),
        *range(300, 306),
        None,
    }


def test_keeps_boilerplate_only_in_first_document(stages):
    assert [
        row.doc_id for row in stages["line_dedup"] if FOOTER in (row.text or "")
    ] == [200]
    assert count_removed_docs(stages["toxicity"], stages["line_dedup"]) == {300: 1}
    assert all(row.n_chars == len(row.text) for row in stages["line_dedup"] if row.text)


def test_deduplication_keeps_one_document_per_cluster(stages):
    assert count_removed_docs(stages["line_dedup"], stages["near_duplicates"]) == {
        40: 1,
        301: 1,
        302: 1,
        304: 1,
    }


def test_detects_near_duplicates_sharing_long_lines_with_another_text(spark):
    quoted = generate_text("quoted", 8)
    passage = generate_text("passage", 200)
    unique_text = generate_text("own", 10)
    body = generate_text("body", 300)
    texts = [f"{quoted}\n{passage}\n{generate_text('first', 200)}"]
    texts += [
        f"{passage}\n{unique_text}",
        f"{passage}\n{generate_text('edited', 10)}",
        f"{body}\n{quoted}",
        f"{body}\n{quoted}\nend",
    ]
    cleaned = corpus_pipeline.remove_boilerplate(spark, documents(spark, texts), "")
    cleaned = [row.text for row in sorted(cleaned.collect())]
    assert cleaned == [*texts[:3], body, f"{body}\nend"]
    deduplicated = corpus_pipeline.remove_near_copies(
        spark, documents(spark, cleaned), ""
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1, 3]


def test_mix_upsamples_documents_and_every_copy_is_encoded(stages):
    assert max(Counter(row.doc_id for row in stages["source_mix"]).values()) == 2
    processor = SentencePieceProcessor(model_file=get_sentencepiece_model_path())
    decoded = Counter(
        (row.doc_id, processor.decode(row.ids)) for row in stages["sentence_pieces"]
    )
    assert decoded == Counter((row.doc_id, row.text) for row in stages["source_mix"])


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert not any(run_pipeline_on_rows(spark, tmp_path, [], []).values())
