import random

import numpy as np
import pytest

from setwright.literals import create_local_dataframe
from setwright.llm.mixing import plan_mix, repeat_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_long_text,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 1500 + ["middle"] * 600 + ["small"] * 50 + [None] * 400
    rows = [
        (doc_id, "w " * (1 + int(rng.lognormvariate(3, 1))), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = create_local_dataframe(
        spark,
        [("hot", 1.0), ("middle", 2.0), ("small", 5.0), (None, 1.0)],
        WEIGHT_SCHEMA,
    )
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA), weights


@pytest.fixture(scope="module")
def plan(corpus):
    return (
        plan_mix(*corpus, total_share=0.8)
        .orderBy("doc_id")
        .toPandas()
        .fillna({"source": "null"})
    )


def test_excess_from_capped_source_is_redistributed_by_weight(plan):
    sizes = plan.groupby("source")["size"].sum()
    targets = plan.groupby("source").target.first()
    size_per_weight = (0.8 * sizes.sum() - 2 * sizes["small"]) / 4
    assert dict(targets) == pytest.approx(
        {
            "hot": size_per_weight,
            "middle": 2 * size_per_weight,
            "small": 2 * sizes["small"],
            "null": size_per_weight,
        }
    )
    assert dict(plan.groupby("source").source_size.first()) == dict(sizes)


def test_rates_are_exponentially_tilted_and_meet_targets(plan):
    for _, rows in plan.groupby("source"):
        assert (rows.rate * rows["size"]).sum() == pytest.approx(
            rows.target.iloc[0], rel=1e-5
        )
        tilts = (np.log(rows.rate) / rows["size"])[rows.rate < 2]
        assert np.allclose(tilts, tilts.mean())


def test_copy_counts_are_rounded_rates_and_approximate_targets(plan):
    assert ((plan.copies - plan.rate).abs() < 1).all()
    assert plan.copies.between(0, 2).all()
    for _, rows in plan.groupby("source"):
        assert (rows.copies * rows["size"]).sum() == pytest.approx(
            rows.target.iloc[0], rel=0.002
        )


def test_mix_is_independent_of_partitioning(corpus, plan):
    docs, weights = corpus
    repeated = repeat_documents(
        plan_mix(docs.repartition(5), weights, total_share=0.8)
    ).toPandas()
    assert (
        np.bincount(repeated.doc_id, minlength=len(plan)).tolist()
        == plan.copies.tolist()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x\x0by z", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    rows += [
        (4, "", "wordless"),
        (5, "x", "unweighted"),
        (6, "x", "negative"),
        (7, generate_long_text(), "long"),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "size",
        "rate",
        "tilt",
        "count",
        "draw",
    )
    weights = [
        ("a", 1.0),
        ("wordless", 1.0),
        ("negative", -1.0),
        ("long", 1.0),
        ("absent", 9.0),
    ]
    plan_rows = (
        plan_mix(
            docs, create_local_dataframe(spark, weights, WEIGHT_SCHEMA), total_share=1.9
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.size, row.copies) for row in plan_rows] == [
        *[(2, 2), (0, 0), (0, 0), (2, 2), (2, 2)],
        *[(0, 0), (1, 0), (1, 0), (400_000, 2)],
    ]
    assert {row.tilt for row in plan_rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            create_local_dataframe(spark, [], DOCUMENT_SCHEMA),
            create_local_dataframe(spark, [], WEIGHT_SCHEMA),
        ).collect()
        == []
    )
