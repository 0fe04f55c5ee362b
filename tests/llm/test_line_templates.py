import re

import pytest

from setwright.literals import create_local_dataframe
from setwright.llm import line_templates
from setwright.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import measured_work

# Synthetic names used as test data.
NAMES = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]


def make_boilerplate_pages():
    """Return texts containing boilerplate and the expected texts after cleaning."""
    bodies = [f"The same {generate_text(i, 8)}\n\n{i} 17 4.5" for i in range(6)]
    return [
        f"Page {i} of 6\nPosted by {name} in the forum today\r\n{text}\n  All rights\treserved.\nPage 0 of 0"
        for i, (name, text) in enumerate(zip(NAMES, bodies))
    ], bodies


def test_variable_fields_become_wildcards(spark):
    templates = find_recurring_templates(documents(spark, make_boilerplate_pages()[0]))
    assert dict(templates.collect()) == {
        "Page <*> of <*>": 6,
        "Posted by <*> in the forum today": 6,
        "All rights reserved.": 6,
    }


def test_drops_only_template_lines(spark):
    texts, bodies = make_boilerplate_pages()
    unchanged = [
        *EDGE_CASE_TEXTS,
        "Posted by someone who has much else",
        "again and again\n" * 20,
        generate_long_text(),
    ]
    unchanged += [
        f"in four documents only\n{generate_text(seed, 5)}" for seed in range(4)
    ] + [generate_text("copied", 9)] * 30
    many_lines = "\n".join(["All rights reserved."] * 20_000 + ["the end"])
    docs = with_conflicting_columns(
        documents(spark, [*texts, *unchanged, many_lines]),
        "lines",
        "digest",
        "dropped",
        "n_lines",
    )
    cleaned = drop_template_lines(docs)
    rows = [row for _, row in sorted(collect_by_id(cleaned).items())]
    assert [row.text for row in rows] == [*bodies, *unchanged, "the end"]
    assert [row.n_dropped for row in rows] == [4] * 6 + [0] * len(unchanged) + [20_000]
    assert [row.n_lines for row in rows[5:8]] == [7, 0, 1]
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert {row.lines for row in rows} == {"mine"}
    assert not re.search(
        "Python|Pandas|Arrow", cleaned._jdf.queryExecution().executedPlan().toString()
    )


def test_downstream_filter_does_not_resplit_text_per_line(spark, tmp_path):
    documents(spark, make_boilerplate_pages()[0]).write.parquet(str(tmp_path / "docs"))
    filtered = drop_template_lines(spark.read.parquet(str(tmp_path / "docs"))).where(
        "text != ''"
    )
    assert (
        filtered._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )


def test_keep_first_by_preserves_lines_in_first_document(spark):
    rows = [
        (None, "shared line\na", None),
        (7, "shared line\nb", None),
        (3, "c\nshared line", None),
    ]
    docs = create_local_dataframe(
        spark, [*rows, rows[1], (9, "shared line", None)], DOCUMENT_SCHEMA
    )
    cleaned = drop_template_lines(
        docs, TemplateRules(min_documents=2), keep_first_by="doc_id"
    )
    assert sorted(row.text for row in cleaned.collect()) == [
        "",
        "a",
        "b",
        "b",
        "c\nshared line",
    ]


def test_distinct_templates_in_same_leaf_are_not_merged(spark):
    texts = [
        f"You can write to {name} at any time\nYou can never reach {name} on a Sunday"
        for name in NAMES
    ]
    assert {
        row.template
        for row in find_recurring_templates(documents(spark, texts)).collect()
    } == {
        "You can write to <*> at any time",
        "You can never reach <*> on a Sunday",
    }


def test_detects_trailing_variable_field_in_short_and_long_lines(spark):
    texts = [
        f"This page was written by {name}\n{generate_text(1, 30_000)} {name}"
        for name in NAMES
    ]
    assert {
        row.template
        for row in find_recurring_templates(documents(spark, texts)).collect()
    } == {
        "This page was written by <*>",
        f"{generate_text(1, 30_000)} <*>",
    }


def test_drops_long_line_shared_by_two_texts_unless_near_duplicates(spark):
    quoted = generate_text("quoted", 5)
    unspaced = "空白なし" * 10
    body = generate_text("body", 100)
    passage = generate_text("passage", 80)
    unique_texts = [generate_text(seed, 20) for seed in range(6)]
    overlapping_texts = [
        f"{line}\n{text}"
        for line, text in zip([quoted, unspaced, passage] * 2, unique_texts)
    ]
    # The first and last texts are near-duplicates of the middle one, but not of each other.
    near_duplicates = [
        f"{generate_text('head', 20)}\n{body}",
        body,
        f"{body}\n{generate_text('tail', 20)}",
    ]
    rows = collect_by_id(
        drop_template_lines(documents(spark, overlapping_texts + near_duplicates))
    )
    assert [rows[doc_id].text for doc_id in range(9)] == unique_texts + near_duplicates
    assert [rows[doc_id].n_dropped for doc_id in range(9)] == [1] * 6 + [0] * 3


def test_lines_with_digit_in_every_token_require_exact_match(spark):
    # The URLs and footer are synthetic test data.
    shared_lines = "https://example.com/v2/terms\n版权所有2024年"
    unique_texts = [
        f"https://example.com/v{i}/faq\n1 2 3 4 {i}" + "\n4 4" * (i < 4)
        for i in range(6)
    ]
    rows = collect_by_id(
        drop_template_lines(
            documents(spark, [f"{text}\n{shared_lines}" for text in unique_texts])
        )
    )
    assert [(rows[doc_id].text, rows[doc_id].n_dropped) for doc_id in range(6)] == [
        (text, 2) for text in unique_texts
    ]


def test_prose_in_same_leaf_avoids_per_token_shuffle(spark):
    texts = [f"It was {generate_text(seed, 198)}" for seed in range(200)]
    with measured_work(spark) as metrics:
        rows = drop_template_lines(documents(spark, texts)).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    assert metrics["rows_shuffled"] < 20 * len(texts)


@pytest.mark.parametrize("lines_per_leaf", [0, 16])
def test_oversized_leaves_produce_same_templates(spark, monkeypatch, lines_per_leaf):
    monkeypatch.setattr(line_templates, "LINES_PER_LEAF", lines_per_leaf)
    separators = [" ", "  ", "\t", "\v", "\f", "\r"]
    texts = [
        f"{text}\n{sep}Build{sep}v{i}b{sep}"
        for i, (text, sep) in enumerate(zip(make_boilerplate_pages()[0], separators))
    ]
    assert dict(find_recurring_templates(documents(spark, texts * 2)).collect()) == {
        "Page <*> of <*>": 6,
        "Posted by <*> in the forum today": 6,
        "All rights reserved.": 6,
        "Build <*>": 6,
    }


def test_oversized_leaf_of_similar_lines_avoids_per_token_shuffle(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "LINES_PER_LEAF", 100, raising=False)
    prefix = generate_text("before", 100)
    suffix = generate_text("after", 102)
    texts = [f"{prefix} {'x' * length} {suffix}" for length in range(1, 201)]
    with measured_work(spark) as metrics:
        templates = find_recurring_templates(documents(spark, texts)).collect()
    assert dict(templates) == {f"{prefix} <*> {suffix}": 200}
    assert metrics["rows_shuffled"] < 100 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
