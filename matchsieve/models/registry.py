"""Save and load versioned integrity models under a name prefix.

Each save creates a new version directory and writes its manifest last. The current model is the
latest version with a manifest, so replacement is atomic and a failed save leaves the previous
version in use.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from matchsieve.errors import MissingModelError
from matchsieve.models.integrity import IntegrityModel
from matchsieve.models.isolation_forest import IsolationForest
from matchsieve.models.random_forest import RandomForest
from matchsieve.models.regression import Regression
from matchsieve.models.scaling import Scaling
from matchsieve.operators.distribution import SummaryStats
from matchsieve.operators.ensemble import AnomalyRange
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse, generate_sortable_id

_MANIFEST = "manifest.json"
_SCALING = "scaling.json"


def save_model(warehouse: Warehouse, prefix: str, model: IntegrityModel) -> None:
    """Save `model` and its feature importances as the latest version under `prefix`."""
    spark = warehouse.spark
    version_dir = f"models/{prefix}/{generate_sortable_id()}"
    trees_df = model.isolation.to_frame(spark)
    importances_df = model.forest.importances(spark, model.scaling.features)
    run_concurrently(
        spark,
        lambda: model.forest.save(warehouse.path(f"{version_dir}/random_forest")),
        lambda: warehouse.replace(f"{version_dir}/isolation_forest", trees_df),
        lambda: warehouse.replace(f"{version_dir}/feature_importance", importances_df),
    )
    save_scaling(warehouse, version_dir, model.scaling)
    manifest = {
        "regression": asdict(model.regression),
        "cards": asdict(model.cards),
        "anomaly_range": asdict(model.anomaly_range),
    }
    warehouse.files.create_text(
        warehouse.path(f"{version_dir}/{_MANIFEST}"), json.dumps(manifest)
    )


def load_model(warehouse: Warehouse, prefix: str) -> IntegrityModel:
    """Load the latest model saved under `prefix`."""
    version_dir = get_saved_model_path(warehouse, prefix)
    full_path = warehouse.path(version_dir)
    manifest = json.loads(warehouse.files.read_text(f"{full_path}/{_MANIFEST}"))
    isolation_forest, random_forest = run_concurrently(
        warehouse.spark,
        lambda: IsolationForest.from_frame(
            warehouse.read(f"{version_dir}/isolation_forest")
        ),
        lambda: RandomForest.load(f"{full_path}/random_forest"),
    )
    return IntegrityModel(
        load_scaling(warehouse, version_dir),
        isolation_forest,
        random_forest,
        Regression(**manifest["regression"]),
        SummaryStats(**manifest["cards"]),
        AnomalyRange(**manifest["anomaly_range"]),
    )


def save_scaling(warehouse: Warehouse, directory: str, scaling: Scaling) -> None:
    """Write the feature names, means and standard deviations to a new warehouse `directory`."""
    warehouse.files.create_text(
        warehouse.path(f"{directory}/{_SCALING}"), json.dumps(scaling.moments)
    )


def load_scaling(warehouse: Warehouse, directory: str) -> Scaling:
    """Load the scaling parameters saved in `directory`."""
    saved = json.loads(
        warehouse.files.read_text(warehouse.path(f"{directory}/{_SCALING}"))
    )
    return Scaling({feature: tuple(moments) for feature, moments in saved.items()})


def load_feature_importances(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Load the feature importances of the latest model saved under `prefix`."""
    return warehouse.read(
        f"{get_saved_model_path(warehouse, prefix)}/feature_importance"
    )


def get_saved_model_path(warehouse: Warehouse, prefix: str) -> str:
    """Return the warehouse-relative path of the latest complete model version under `prefix`.

    Raises `MissingModelError` if there is none.
    """
    for version_id in reversed(
        warehouse.files.names(warehouse.path(f"models/{prefix}"))
    ):
        version_dir = f"models/{prefix}/{version_id}"
        if warehouse.files.exists(warehouse.path(f"{version_dir}/{_MANIFEST}")):
            return version_dir
    raise MissingModelError(
        f"No model '{prefix}' is saved in {warehouse.root}; train one first"
    )
