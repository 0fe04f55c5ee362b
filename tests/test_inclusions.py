"""Test inclusion dependencies against Python sets, and approximate jobs against exact results."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from setwright.errors import InputError
from setwright.literals import create_local_dataframe
from setwright.operators import column_sketches, inclusions, key_model
from setwright.operators.cells import (
    MAX_SCANS_PER_TABLE,
    Cells,
    bare_names,
    unpivot_frames,
)
from setwright.plans import (
    integrity,
    integrity_sql,
    profiling,
    profiling_sql,
    typed_tables,
)
from setwright.sources.exports import read_exports
from tests.support import (
    assert_matches_sql,
    read_report,
    to_row_multiset,
    run_sql,
    read_text_lines,
    write_tables,
)


def build_cells(spark, columns):
    rows = [
        (column_id, str(value))
        for column_id, values in enumerate(columns)
        for value in values
    ]
    names = tuple(f"c{column_id:05d}" for column_id in range(len(columns)))
    return Cells(
        names, create_local_dataframe(spark, rows, "column_id int, value string")
    )


def generate_random_columns(n_columns):
    rng = random.Random(n_columns)
    starts = [rng.randrange(n_columns // 10 + 1) * 10 for _ in range(n_columns)]
    return [
        {start + rng.randrange(12) for _ in range(rng.randrange(25))}
        for start in starts
    ]


@pytest.mark.parametrize("n_columns", [1, 64, 65, inclusions.DENSE_MASK_COLUMNS + 1])
def test_inclusions_match_subset_checks_at_any_schema_width(spark, n_columns):
    columns = generate_random_columns(n_columns)
    inclusions_df = inclusions.explode_inclusion_pairs(
        inclusions.find_referenced_columns(build_cells(spark, columns))
    )
    assert sorted(to_row_multiset(inclusions_df).elements()) == [
        (i, j, len(a), len(b))
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i != j and a and a <= b
    ]


@pytest.mark.parametrize("share", [Fraction(1), Fraction(9, 10), Fraction(1, 3)])
def test_partial_inclusion_pruning_has_no_false_negatives(spark, share):
    columns = generate_random_columns(150)
    inclusions_df = inclusions.find_partial_inclusions(
        inclusions.count_attribute_sets(build_cells(spark, columns)), share
    )
    assert sorted(to_row_multiset(inclusions_df).elements()) == [
        (i, j, len(a), len(a & b))
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i != j and a and len(a & b) >= share * len(a)
    ]


def test_null_counts_as_value_unless_dropped(spark):
    cells = unpivot_frames(
        {"t": create_local_dataframe(spark, [(1, 1), (None, 1)], "a int, b int")},
        bare_names,
    )

    def collect_report_lines(input_cells):
        return [
            row.report_line
            for row in inclusions.build_inclusion_report(input_cells)
            .orderBy("line_no")
            .collect()
        ]

    assert collect_report_lines(cells.nulls_as_text()) == ["b < a"]
    assert collect_report_lines(cells.without_nulls()) == ["a < b", "b < a"]


def test_batched_scan_of_wide_table_covers_all_columns(spark, tmp_path):
    n_columns = MAX_SCANS_PER_TABLE + 4
    n_rows = 40_000
    columns = {f"c.{i}": range(i * n_rows, (i + 1) * n_rows) for i in range(n_columns)}
    data_dir = write_tables(
        tmp_path,
        {"wide": pa.table({**columns, "`copy`": columns[f"c.{n_columns - 1}"]})},
    )
    inclusions_df = typed_tables.intersect_inclusion_lists(spark, data_dir, ["wide"])
    assert {row.n_values for row in inclusions_df.collect()} == {
        n_rows
    } and inclusions_df.count() == n_columns + 1
    assert (
        inclusions_df.filter("dependent = '`copy`'").first().referenced_list
        == f"c.{n_columns - 1}"
    )


def test_discovery_requires_at_least_one_table():
    with pytest.raises(InputError, match="no table"):
        typed_tables.discover_table_inclusions({})


def test_rerun_overwrites_text_report(spark, sample_dir, odd_dir, tmp_path):
    for data_dir in (sample_dir, odd_dir):
        report_df = profiling.profile_csv_folder(spark, data_dir, str(tmp_path))
        assert read_text_lines(tmp_path / "report") == [
            row.report_line for row in report_df.orderBy("line_no").collect()
        ]


@pytest.fixture(params=["larger", "odd"])
def estimated_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_inclusions_have_no_false_negatives_and_few_false_positives(
    spark, estimated_dir
):
    exact_pairs = {
        row[:2]
        for row in to_row_multiset(
            run_sql(estimated_dir, profiling_sql.SIZED_INCLUSIONS)
        )
    }
    candidate_pairs = set(
        to_row_multiset(profiling.approx_discover_inds(spark, estimated_dir))
    )
    assert exact_pairs <= candidate_pairs
    assert len(candidate_pairs - exact_pairs) <= 5 + 0.05 * len(exact_pairs)


def assert_similarities_are_close(estimated, exact):
    assert {pair for pair, similarity in exact.items() if similarity >= 0.6} <= set(
        estimated
    )
    assert all(
        exact[pair] >= 0.4 and abs(similarity - exact[pair]) <= 0.1
        for pair, similarity in estimated.items()
    )


def collect_similarities_by_pair(result):
    return {
        (left, right): similarity for left, right, similarity in to_row_multiset(result)
    }


def test_approx_column_similarities_are_within_tolerance(spark, estimated_dir):
    exact = collect_similarities_by_pair(
        run_sql(estimated_dir, profiling_sql.EXACT_SIMILARITIES)
    )
    assert_similarities_are_close(
        collect_similarities_by_pair(
            profiling.approx_similar_columns(spark, estimated_dir)
        ),
        exact,
    )


def test_sketches_of_large_columns_stay_bounded_and_accurate(spark):
    bounds = [
        (0, 30_000),
        (0, 19_000),
        (5000, 35_000),
        (16_000, 40_000),
        (0, 900),
        (0, 1400),
        (29_000, 30_000),
    ]
    columns = [set(range(*bound)) for bound in bounds]
    sketches = column_sketches.sketch_columns(build_cells(spark, columns))
    assert sketches.rows.count() == sum(
        min(len(values), column_sketches.SKETCH_SIZE) for values in columns
    )
    exact = {
        (i, j): len(a & b) / len(a | b)
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i < j
    }
    assert_similarities_are_close(
        collect_similarities_by_pair(
            column_sketches.find_similar_columns(sketches, Fraction(1, 2))
        ),
        exact,
    )


def test_key_model_has_high_held_out_auc_and_can_be_reloaded(
    spark, larger_dir, sample_dir, tmp_path
):
    scores_df = integrity.learn_foreign_keys(spark, larger_dir, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("score"), larger_dir, integrity_sql.LABELLED_INCLUSIONS
    )
    rows = scores_df.collect()
    positives, negatives = (
        [row.score for row in rows if row.is_declared is label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert auc >= 0.9
    assert read_report(tmp_path, "held_out_quality")["area_under_roc"] == pytest.approx(
        auc
    )

    model = PipelineModel.load(str(tmp_path / "model"))
    sample_scores_df = key_model.score_inclusions(
        key_model.build_inclusion_features(read_exports(spark, sample_dir)), model
    )
    min_score, max_score = sample_scores_df.selectExpr(
        "min(score)", "max(score)"
    ).first()
    assert 0 <= min_score < 0.1 and 0.5 < max_score <= 1


def test_key_model_scores_every_pair_with_few_labels(spark, odd_dir):
    scores_df = integrity.learn_foreign_keys(spark, odd_dir)
    assert_matches_sql(
        scores_df.filter("score BETWEEN 0 AND 1").drop("score"),
        odd_dir,
        integrity_sql.LABELLED_INCLUSIONS,
    )
