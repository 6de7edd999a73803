"""Model bundle store: a Parquet table with one row per bundle, where the latest is current.

Logistic models are stored in ``weight`` and boosted models in ``tree_nodes``. Other models are
serialized to the additional JSON column ``model_state``, with large components written to their
own subdirectories as attachments. Nothing is pickled, so loading a bundle never runs code from it.

Saves are append-only and write the bundle row last, so a failed save leaves the table unchanged.
"""

import json
import time
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskmill.learners.bundle import Bundle
from riskmill.learners.linear import LogisticModel
from riskmill.learners.trees import BoostedModel, Trees
from riskmill.operators.calibration import Platt
from riskmill.operators.frames import parameter_table
from riskmill.operators.metrics import DEFAULT_THRESHOLD
from riskmill.operators.preparation import Preparation
from riskmill.operators.transforms import Imputer, Standardizer, Winsorizer
from riskmill.sources.model_state import deserialize_model, serialize_model
from riskmill.sources.tables import SCHEMAS, get_table_path

# For a copied row, ``origin`` is the path of the store that holds its attachments.
BUNDLE_SCHEMA = f"{SCHEMAS['model_bundles']}, model_state string, origin string"

# The leading underscore makes Parquet readers skip this subdirectory.
ATTACHMENTS_DIR = "_attachments"


class BundleNotFoundError(FileNotFoundError):
    """Raised when the store contains no matching model bundle."""


def resolve_store_path(data_dir: str, bundle_path: str | None = None) -> str:
    """Return ``bundle_path``, defaulting to the ``model_bundles`` table in ``data_dir``."""
    return str(bundle_path or get_table_path(data_dir, "model_bundles"))


def load_current_bundle(
    spark: SparkSession,
    data_dir: str,
    model_name: str | None = None,
    bundle_path: str | None = None,
) -> Bundle:
    """Load the latest matching bundle from the store given by ``resolve_store_path``."""
    return load_bundle(spark, resolve_store_path(data_dir, bundle_path), model_name)


def load_bundle(
    spark: SparkSession, path: str, model_name: str | None = None
) -> Bundle:
    """Load the latest bundle at ``path``, optionally filtered by model name."""
    bundles_df = _read_store(spark, path)
    if model_name:
        bundles_df = bundles_df.filter(bundles_df.model_name == model_name)
    latest_row = _sort_latest_first(bundles_df).first()
    if latest_row is None:
        raise _bundle_not_found_error(path, model_name)
    return _bundle_from_row(spark, path, latest_row)


def load_bundles(spark: SparkSession, path: str) -> Iterator[Bundle]:
    """Lazily load all bundles at ``path``, latest first."""
    if get_max_bundle_id(spark, path) is None:
        raise _bundle_not_found_error(path)
    rows = _sort_latest_first(_read_store(spark, path)).toLocalIterator()
    return (_bundle_from_row(spark, path, row) for row in rows)


def get_max_bundle_id(spark: SparkSession, path: str) -> int | None:
    """Return the highest ``bundle_id`` at ``path``, or None if the store is empty or missing."""
    return _read_store(spark, path).agg(F.max("bundle_id")).first()[0]


def copy_bundles(spark: SparkSession, source: str, target: str) -> None:
    """Append the bundles from ``source`` whose IDs are not already in ``target``."""
    new_df = _read_store(spark, source).join(
        _read_store(spark, target), "bundle_id", "left_anti"
    )
    origin = F.when(
        F.col("model_state").isNotNull(), F.coalesce("origin", F.lit(source))
    )
    new_df.withColumn("origin", origin).write.parquet(target, mode="append")


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Append a bundle as the store's current bundle, creating the store if needed."""
    preparation = bundle.preparation
    model = bundle.model
    is_linear = isinstance(model, LogisticModel)
    is_boosted = isinstance(model, BoostedModel) and len(model.trees.roots) > 0
    features = [
        {
            "feature": name,
            **dict(
                zip(("lower_fence", "upper_fence"), preparation.winsorizer.limits(name))
            ),
            **dict(zip(("center", "spread"), preparation.standardizer.scales[name])),
            "weight": model.weights[index] if is_linear else 0.0,
        }
        for index, name in enumerate(preparation.features)
    ]
    fill_values = preparation.imputer.fill_values.items()
    row = {
        "bundle_id": (
            time.time_ns() // 1000 if bundle.bundle_id is None else bundle.bundle_id
        ),
        "model_name": bundle.model_name,
        "threshold": bundle.threshold,
        "intercept": model.intercept if is_linear or is_boosted else 0.0,
        "fill_values": [
            {"field_name": name, "fill_value": value} for name, value in fill_values
        ],
        "features": features,
        "tree_nodes": (
            list(_serialize_trees(model.trees, preparation.features))
            if is_boosted
            else []
        ),
    }
    if bundle.platt:
        row |= {f"platt_{name}": value for name, value in asdict(bundle.platt).items()}
    if not (is_linear or is_boosted):
        state = serialize_model(model, spark, f"{path}/{ATTACHMENTS_DIR}")
        row["model_state"] = json.dumps(state)
    latest_micros = (
        _read_store(spark, path).agg(F.max(F.unix_micros("saved_at"))).first()[0] or 0
    )
    saved_at = F.greatest(
        F.current_timestamp(), F.timestamp_micros(F.lit(latest_micros + 1))
    )
    bundle_df = parameter_table(spark, [row], BUNDLE_SCHEMA).withColumn(
        "saved_at", saved_at
    )
    bundle_df.write.parquet(path, mode="append")


def _sort_latest_first(bundles_df: DataFrame) -> DataFrame:
    return bundles_df.orderBy(F.desc("saved_at"), F.desc("bundle_id"))


def _bundle_not_found_error(
    path: str, model_name: str | None = None
) -> BundleNotFoundError:
    display_name = model_name or "model"
    return BundleNotFoundError(
        f"No {display_name} bundle at {path}; train and save one first."
    )


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(BUNDLE_SCHEMA).parquet(str(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return parameter_table(spark, [], BUNDLE_SCHEMA)


def _bundle_from_row(spark: SparkSession, path: str, row: Row) -> Bundle:
    preparation = Preparation(
        Imputer(dict(row.fill_values)),
        Winsorizer({f.feature: (f.lower_fence, f.upper_fence) for f in row.features}),
        Standardizer({f.feature: (f.center, f.spread) for f in row.features}),
    )
    if row.model_state:
        attachments_dir = f"{row.origin or path}/{ATTACHMENTS_DIR}"
        model = deserialize_model(json.loads(row.model_state), spark, attachments_dir)
    elif row.tree_nodes:
        model = BoostedModel(
            row.intercept, _deserialize_trees(row.tree_nodes, preparation.features)
        )
    else:
        model = LogisticModel(np.array([f.weight for f in row.features]), row.intercept)
    return Bundle(
        model_name=row.model_name,
        preparation=preparation,
        model=model,
        platt=(
            None
            if row.platt_slope is None
            else Platt(row.platt_intercept, row.platt_slope)
        ),
        threshold=DEFAULT_THRESHOLD if row.threshold is None else row.threshold,
        bundle_id=row.bundle_id,
    )


def _serialize_trees(trees: Trees, features: list[str]) -> Iterator[dict]:
    """Yield each tree's nodes breadth-first, skipping no-op splits (infinite thresholds)."""
    for tree_no, root in enumerate(trees.roots, 1):
        queue = [root]
        for node_no, node in enumerate(queue, 1):
            while not trees.is_leaf(node) and np.isinf(trees.cut[node]):
                node = trees.children[node, 0]
            cover = int(np.clip(np.rint(trees.cover[node]), 1, np.iinfo(np.int32).max))
            node_row = {"tree_no": tree_no, "node_no": node_no, "cover": cover}
            if trees.is_leaf(node):
                yield node_row | {"leaf_value": float(trees.value[node])}
            else:
                queue += trees.children[node].tolist()
                split = {
                    "feature": features[trees.feature[node]],
                    "cut": float(trees.cut[node]),
                }
                yield node_row | split | {
                    "left_no": len(queue) - 1,
                    "right_no": len(queue),
                }


def _deserialize_trees(tree_nodes: list[Row], features: list[str]) -> Trees:
    nodes = sorted(
        tree_nodes, key=lambda node: (node.tree_no, node.node_no != 1, node.node_no)
    )
    node_indices = {
        (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
    }

    def get_child_indices(node: Row) -> list[int]:
        child_nos = (
            (node.left_no, node.right_no)
            if node.feature
            else (node.node_no, node.node_no)
        )
        return [node_indices[node.tree_no, node_no] for node_no in child_nos]

    return Trees(
        roots=np.flatnonzero([node.node_no == 1 for node in nodes]),
        feature=np.array(
            [features.index(node.feature) if node.feature else 0 for node in nodes]
        ),
        cut=np.array([node.cut or 0.0 for node in nodes]),
        children=np.array([get_child_indices(node) for node in nodes]),
        value=np.array([node.leaf_value or 0.0 for node in nodes]),
        cover=np.array([float(node.cover) for node in nodes]),
        gain=np.zeros(len(nodes)),
    )
