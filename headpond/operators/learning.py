"""Out-of-fold prediction with Spark ML: each row is scored by a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headpond.functions.sql import finite_or_null
from headpond.session import run_in_parallel, materialize

NUM_FOLDS = 3
CATEGORY_HASH_BUCKETS = 16
# A label column with more distinct values than this is treated as free text and rejected.
MAX_CLASSES = 10_000


def feature_vector(
    numeric_columns: Sequence[str], categorical_columns: Sequence[str] = ()
) -> Column:
    """Build the ``features`` column. Missing or non-finite values are imputed as 0 and flagged, so no row is dropped."""
    values = [
        f"coalesce({finite_or_null(f'double({name})')}, 0D)" for name in numeric_columns
    ]
    missing_flags = [
        f"double({finite_or_null(f'double({name})')} IS NULL)"
        for name in numeric_columns
    ]
    one_hot_arrays = [
        f"transform(sequence(1, {CATEGORY_HASH_BUCKETS}), i -> double(pmod(hash({name}), {CATEGORY_HASH_BUCKETS}) + 1 = i))"
        for name in categorical_columns
    ]
    return array_to_vector(
        F.expr(
            " || ".join(
                [f"array({', '.join(values + missing_flags)})", *one_hot_arrays]
            )
        )
    ).alias("features")


def _assign_folds(df: DataFrame, key: str) -> DataFrame:
    return materialize(
        df.selectExpr("*", f"pmod(xxhash64({key}), {NUM_FOLDS}) AS fold")
    )


def _predict_out_of_fold(
    with_folds: DataFrame,
    estimator_factory: Callable[[], Estimator],
    num_classes: int = 0,
) -> DataFrame:
    """Add a ``prediction`` of ``label`` to each fold by training on the other folds, or 0 if they have no labels."""

    def predict_fold(fold: int) -> DataFrame:
        held_out = with_folds.filter(f"fold = {fold}")
        training = with_folds.filter(f"fold != {fold} AND label IS NOT NULL")
        [(min_label, max_label)] = training.selectExpr(
            "min(label)", "max(label)"
        ).collect()
        if min_label == max_label:
            return held_out.withColumn("prediction", F.lit(min_label or 0.0))
        if num_classes:
            label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
            training = training.withMetadata("label", label_metadata)
        return (
            estimator_factory()
            .fit(training)
            .transform(held_out)
            .select(*with_folds.columns, "prediction")
        )

    predictions = run_in_parallel(
        with_folds.sparkSession,
        *(partial(predict_fold, fold) for fold in range(NUM_FOLDS)),
    )
    return materialize(reduce(DataFrame.union, predictions).drop("features", "fold"))


def cross_val_regress(
    df: DataFrame, key: str, estimator_factory: Callable[[], Estimator]
) -> DataFrame:
    """Add an out-of-fold ``prediction`` to rows with ``features`` and a nullable numeric ``label``."""
    return _predict_out_of_fold(_assign_folds(df, key), estimator_factory)


def cross_val_classify(
    df: DataFrame, key: str, estimator_factory: Callable[[], Estimator]
) -> DataFrame:
    """Add an out-of-fold ``predicted`` label to rows with ``features`` and a nullable string label ``known``."""
    with_folds = _assign_folds(df, key)
    label_counts = (
        with_folds.filter("known IS NOT NULL")
        .groupBy("known")
        .count()
        .orderBy(F.desc("count"), "known")
    )
    class_names = [row.known for row in label_counts.take(MAX_CLASSES + 1)]
    if len(class_names) > MAX_CLASSES:
        raise ValueError(f"Cannot learn more than {MAX_CLASSES} distinct labels.")
    classes = F.lit(class_names).cast("array<string>")
    label_index = F.nullif(F.array_position(classes, F.col("known")), F.lit(0)) - 1.0
    predictions = _predict_out_of_fold(
        with_folds.withColumn("label", label_index), estimator_factory, len(class_names)
    )
    predicted_label = F.get(classes, F.col("prediction").cast("int"))
    return predictions.withColumn("predicted", predicted_label).drop(
        "label", "prediction"
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row comparing held-out accuracy with the majority-class baseline."""
    per_label = predictions.filter("known IS NOT NULL").groupBy("known")
    return per_label.agg(
        F.expr("count(*) AS rows"), F.expr("count_if(known = predicted) AS hits")
    ).selectExpr(
        "coalesce(sum(rows), 0) AS labelled_rows",
        "sum(hits) / sum(rows) AS held_out_accuracy",
        "max(rows) / sum(rows) AS commonest_label_share",
    )


def rmse_report(predictions: DataFrame) -> DataFrame:
    """Return one row comparing held-out RMSE with the baseline of always predicting the mean."""
    return predictions.selectExpr(
        "count(label) AS labelled_rows",
        "sqrt(avg(pow(prediction - label, 2))) AS held_out_error",
        "stddev_pop(label) AS label_deviation",
    )
