"""A classifier that separates true foreign keys from spurious inclusions, such as small integers contained in ids."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from setwright.concurrency import run_concurrently
from setwright.literals import create_local_dataframe
from setwright.operators.cells import (
    compute_column_statistics,
    qualified_names,
    unpivot_cells,
)
from setwright.operators.inclusions import discover_inclusions
from setwright.operators.integrity import ForeignKey
from setwright.sources.text_tables import TextTables
from setwright.storage.scratch import materialize

NUM_FOLDS = 4
DEFAULT_SCORE = 0.5


def _name_similarity_expr(left: str, right: str) -> str:
    return f"1 - levenshtein(lower({left}), lower({right})) / greatest(length({left}), length({right}), 1)"


# SQL expressions over the profiles of the dependent column (dep) and the referenced column (ref).
FEATURES = {
    "referenced_is_unique": "ref.is_unique",
    "referenced_distinct_share": "ref.n_distinct / ref.n_rows",
    "referenced_comes_first": "ref.place = 0",
    "dependent_distinct_share": "dep.n_distinct / dep.n_rows",
    "dependent_is_own_key": "dep.place = 0 AND dep.n_distinct >= 0.9 * dep.n_rows",
    "dependent_size": "ln(dep.n_distinct)",
    "coverage": "dep.n_distinct / ref.n_distinct",
    "same_longest_value": "dep.max_length = ref.max_length",
    "same_table": "dep.table = ref.table",
    "name_likeness": _name_similarity_expr("dep.column", "ref.column"),
    "table_name_likeness": _name_similarity_expr(
        "substring_index(dep.column, '_', 1)", "ref.table"
    ),
    "rival_targets": "ln(count(*) OVER (PARTITION BY dependent))",
}


def build_inclusion_features(tables: TextTables) -> DataFrame:
    """Return each inclusion dependency (ignoring nulls) with its ``dependent_table`` and the ``FEATURES`` columns."""
    cells = unpivot_cells(tables)
    names = qualified_names(tables.headers)
    column_metadata = {
        names[table, column]: (table, column, position)
        for table, header in tables.headers.items()
        for position, column in enumerate(header)
    }
    columns = create_local_dataframe(
        tables.rows.sparkSession,
        [
            (column_id, name, *column_metadata[name])
            for column_id, name in enumerate(cells.names)
        ],
        "column_id int, name string, table string, column string, place int",
    )
    profiles = (
        compute_column_statistics(cells)
        .join(columns, "column_id")
        .selectExpr("name", "struct(*) AS profile")
    )
    pairs, profiles = run_concurrently(
        tables.rows.sparkSession,
        partial(materialize, discover_inclusions(cells.without_nulls())),
        partial(materialize, profiles),
    )
    return (
        pairs.join(profiles.toDF("dependent", "dep"), "dependent")
        .join(profiles.toDF("referenced", "ref"), "referenced")
        .selectExpr(
            "dependent",
            "referenced",
            "dep.table AS dependent_table",
            *(f"double({feature}) AS {name}" for name, feature in FEATURES.items()),
        )
    )


def label_inclusions(
    pairs: DataFrame, documented_tables: Collection[str], keys: Collection[ForeignKey]
) -> DataFrame:
    """Add the ``is_declared`` label and a ``fold`` assigned per table. Both are null for undocumented tables."""
    spark = pairs.sparkSession
    fold_assignments = [
        (table, index % NUM_FOLDS)
        for index, table in enumerate(sorted(documented_tables))
    ]
    folds = create_local_dataframe(
        spark, fold_assignments, "dependent_table string, fold int"
    )
    declared_keys = create_local_dataframe(
        spark,
        [(*key, True) for key in set(keys)],
        "dependent string, referenced string, listed boolean",
    )
    return (
        pairs.join(folds, "dependent_table", "left")
        .join(declared_keys, ["dependent", "referenced"], "left")
        .selectExpr(
            "* EXCEPT (listed)",
            "IF(fold IS NULL, NULL, listed IS NOT NULL) AS is_declared",
        )
    )


def fit_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the labelled pairs. Return None unless both classes are present."""
    training = labelled.filter("is_declared IS NOT NULL").selectExpr(
        "*", "double(is_declared) AS label"
    )
    if not training.selectExpr("min(label) < max(label)").first()[0]:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=0.01, maxIter=15).fit(
        assembler.transform(training)
    )
    return PipelineModel([assembler, regression])


def score_inclusions(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the predicted probability that a pair is a foreign key, or ``DEFAULT_SCORE`` without a model."""
    if model is None:
        return pairs.withColumn("score", lit(DEFAULT_SCORE))
    return model.transform(pairs).select(
        *pairs.columns, vector_to_array("probability")[1].alias("score")
    )


def cross_fit(labelled: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Compute out-of-fold scores, so that no labels from a pair's dependent table leak into its score.

    Each fold is scored by a model trained on the other folds. Undocumented tables are scored by a model trained on
    all folds, which is also returned.
    """

    def score_fold(fold: int | None) -> tuple[DataFrame, PipelineModel | None]:
        is_held_out = col("fold").eqNullSafe(fold)
        model = fit_model(labelled.filter(~is_held_out))
        return score_inclusions(labelled.filter(is_held_out), model), model

    folds = run_concurrently(
        labelled.sparkSession,
        *(partial(score_fold, fold) for fold in [*range(NUM_FOLDS), None]),
    )
    scored, models = zip(*folds)
    return reduce(DataFrame.union, scored), models[-1]


def held_out_quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the number of labelled pairs per class, and the ROC AUC if both classes are present."""
    labelled = scored.filter("is_declared IS NOT NULL").selectExpr(
        "score", "double(is_declared) AS label"
    )
    counts = labelled.selectExpr(
        "count_if(label = 1) AS n_declared", "count_if(label = 0) AS n_undeclared"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
        if all(counts)
        else None
    )
    return {**counts.asDict(), "area_under_roc": auc}
