"""Test that models beat a naive baseline on held-out data and drop no rows on edge-case inputs."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from headpond.operators import learning
from headpond.plans import models
from tests.compare import assert_columns, run_concurrently

MODEL_JOBS = (
    models.hazard_class_model,
    models.storage_imputation_model,
    models.waterbody_type_model,
)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("reports")


@pytest.fixture(scope="module")
def predictions(spark, sample_dir, out_dir):
    tables = run_concurrently(
        lambda model: model(spark, sample_dir, str(out_dir)).toArrow(), MODEL_JOBS
    )
    for model, table in zip(MODEL_JOBS, tables):
        assert_columns(model.__name__, table)
    return {model: table.to_pandas() for model, table in zip(MODEL_JOBS, tables)}


def read_report(report_dir):
    return json.loads("".join(path.read_text() for path in report_dir.glob("*.json")))


@pytest.mark.parametrize(
    "model, name, margin",
    [
        (models.hazard_class_model, "hazard_class_report", 0.12),
        (models.waterbody_type_model, "waterbody_type_report", 0.15),
    ],
)
def test_held_out_accuracy(predictions, out_dir, model, name, margin):
    _, labels, predicted = (column for _, column in predictions[model].dropna().items())
    accuracy = (labels == predicted).mean()
    assert accuracy >= labels.value_counts(normalize=True).max() + margin
    assert read_report(out_dir / name)["held_out_accuracy"] == pytest.approx(accuracy)


def test_held_out_storage_error(predictions, out_dir):
    log_values = np.log(
        predictions[models.storage_imputation_model].dropna()[
            ["known_storage", "predicted_storage"]
        ]
    )
    rmse = (
        (log_values.predicted_storage - log_values.known_storage) ** 2
    ).mean() ** 0.5
    assert rmse <= 0.75 * log_values.known_storage.std()
    assert read_report(out_dir / "storage_report")["held_out_error"] == pytest.approx(
        rmse
    )


def test_models_preserve_all_rows_on_edge_case_inputs(spark, world_dir, brute_force):
    hazard, storage, types = run_concurrently(
        lambda model: model(spark, world_dir).toPandas(), MODEL_JOBS
    )
    assert (
        sorted(hazard.dam_id)
        == sorted(storage.dam_id)
        == sorted(dam.id for dam in brute_force.all_dams)
    )
    assert hazard.predicted_hazard.isin(models.HAZARD_CLASSES).all()
    assert np.isfinite(np.log(storage.predicted_storage)).all()
    assert (
        len(types) == len(brute_force.waterbodies)
        and types.predicted_ftype.isin(types.ftype.dropna()).all()
    )


def test_predictions_are_out_of_fold(spark):
    df = (
        spark.range(24)
        .selectExpr("id", "string(id) AS known")
        .select("*", learning.feature_vector(["id"]))
    )
    classified_df = learning.cross_val_classify(
        df, "id", lambda: DecisionTreeClassifier(maxDepth=8)
    )
    assert classified_df.where("known != predicted").count() == 24
