"""Serialization of fitted models to and from JSON-compatible values."""

import dataclasses
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskmill.learners.bayes import NaiveBayesModel
from riskmill.learners.forest import ForestModel
from riskmill.learners.knn import NearestNeighbours, NeighbourModel
from riskmill.learners.linear import LogisticModel
from riskmill.learners.spark_ml import SparkMlModel
from riskmill.learners.stacking import StackedModel
from riskmill.learners.svm import RadialMap, SupportVectorModel
from riskmill.learners.trees import BoostedModel, Trees
from riskmill.operators.calibration import Platt

# Allowlist of classes that the deserializer may instantiate from saved state.
_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        BoostedModel,
        ForestModel,
        LogisticModel,
        NaiveBayesModel,
        NearestNeighbours,
        NeighbourModel,
        Platt,
        RadialMap,
        SparkMlModel,
        StackedModel,
        SupportVectorModel,
    )
}
_NODE_COLUMNS = ("feature", "cut", "value", "cover", "gain")


def serialize_model(value: object, spark: SparkSession, base_dir: str) -> object:
    """Serialize a model to JSON-compatible values.

    DataFrames, trees and Spark ML models are written under ``base_dir`` and referenced by name.
    """

    def write_attachment(kind: str, write: Callable[[str], object]) -> dict[str, str]:
        name = f"{kind}_{uuid.uuid4().hex}"
        write(f"{base_dir}/{name}")
        return {kind: name}

    match value:
        case DataFrame():
            return write_attachment("table", value.write.parquet)
        case PipelineModel():
            return write_attachment("spark_ml", value.save)
        case Trees():
            nodes_df = spark.createDataFrame(_trees_to_arrow(value))
            return write_attachment("trees", nodes_df.write.parquet) | {
                "roots": value.roots.tolist()
            }
        case np.ndarray():
            return {"array": value.tolist()}
        case list():
            return [serialize_model(item, spark, base_dir) for item in value]
        case _ if dataclasses.is_dataclass(value):
            fields = {
                key: serialize_model(item, spark, base_dir)
                for key, item in vars(value).items()
            }
            return {"part": type(value).__name__, "fields": fields}
    return value


def deserialize_model(state: object, spark: SparkSession, base_dir: str) -> object:
    """Rebuild a model from ``serialize_model`` output, reading attachments from ``base_dir``."""
    match state:
        case {"table": name}:
            return spark.read.parquet(f"{base_dir}/{name}")
        case {"spark_ml": name}:
            return PipelineModel.load(f"{base_dir}/{name}")
        case {"trees": name, "roots": roots}:
            return _trees_from_arrow(
                spark.read.parquet(f"{base_dir}/{name}").toArrow(), roots
            )
        case {"array": values}:
            return np.array(values)
        case {"part": class_name, "fields": fields}:
            return _SERIALIZABLE_CLASSES[class_name](
                **{
                    key: deserialize_model(fields[key], spark, base_dir)
                    for key in fields
                }
            )
        case list():
            return [deserialize_model(item, spark, base_dir) for item in state]
    return state


def _trees_to_arrow(trees: Trees) -> pa.Table:
    left, right = trees.children.T
    index_cols = {"node": np.arange(len(left)), "left": left, "right": right}
    return pa.table(index_cols | {name: getattr(trees, name) for name in _NODE_COLUMNS})


def _trees_from_arrow(nodes: pa.Table, roots: list[int]) -> Trees:
    nodes = nodes.sort_by("node")
    return Trees(
        roots=np.array(roots, int),
        children=np.column_stack([nodes["left"].to_numpy(), nodes["right"].to_numpy()]),
        **{name: nodes[name].to_numpy() for name in _NODE_COLUMNS},
    )
