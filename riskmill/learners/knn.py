"""K-nearest-neighbours (k-NN) classification."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.arrays import to_matrix, to_vectors
from riskmill.functions.geometry import Tile
from riskmill.functions.scalar import has_null
from riskmill.learners.base import ScoringRequest, Learner, Model, Trial
from riskmill.learners.training_set import TrainingSet
from riskmill.operators.frames import with_columns, explode_rows, project, aggregate_by
from riskmill.operators.neighbours import (
    MINKOWSKI_POWERS,
    TilingConfig,
    find_nearest_neighbours,
    drop_excess_duplicates,
)
from riskmill.runtime import (
    concurrent_map,
    materialize,
    get_parallelism,
    distribute_package,
)

ROWS_PER_SHARD = 65_536


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """A k-NN classifier with ``uniform`` or inverse ``distance`` weighting."""

    k: int = 5
    weights: str = "uniform"
    metric: str = "euclidean"

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list["NeighbourModel"]:
        points_by_subset = {
            subset: project(
                training.rows.filter(subset.condition()),
                "label",
                "features",
                point_id="row_id",
            )
            for subset in {subset for _, subset in trials}
        }
        return [
            NeighbourModel(learner, points_by_subset[subset])
            for learner, subset in trials
        ]

    def vote(self) -> str:
        """Return a SQL aggregate for the positive-class probability of a query.

        The aggregate applies to the output of ``find_nearest_neighbours``. With distance weighting,
        if any neighbours are at distance 0, only those count and they are weighted equally.
        """
        in_top_k = f"neighbour_rank <= {self.k}"
        return {
            "uniform": f"avg(IF({in_top_k}, label, NULL))",
            "distance": f"""coalesce(
                avg(IF({in_top_k} AND distance = 0, label, NULL)),
                sum(IF({in_top_k}, try_divide(label, distance), NULL))
                    / sum(IF({in_top_k}, try_divide(1, distance), NULL)))""",
        }[self.weights]


@dataclass(frozen=True, eq=False)
class TileModel(Model):
    """An in-memory version of ``NeighbourModel`` for training data that fits in a single task."""

    settings: NearestNeighbours
    tile: Tile
    labels: np.ndarray

    @classmethod
    def of(cls, settings: NearestNeighbours, points: pa.Table) -> "TileModel":
        """Build a model from an Arrow table of ``NeighbourModel.points`` rows."""
        points = points.sort_by("point_id")
        tile = Tile(to_matrix(points["features"]), MINKOWSKI_POWERS[settings.metric])
        return cls(settings, tile, points["label"].to_numpy())

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, searching once per distinct feature vector."""
        features = np.ascontiguousarray(np.nan_to_num(features))
        row_bytes = features.view(f"V{features.itemsize * features.shape[1]}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        query_idx, point_idx, distance, rank = self.tile.nearest(
            features[unique_idx], self.settings.k
        )
        weights = np.ones(len(query_idx))
        if self.settings.weights == "distance":
            has_exact_match = distance[rank == 1][query_idx] == 0
            weights = np.divide(
                1, distance, out=1.0 * (distance == 0), where=~has_exact_match
            )
        scores = np.bincount(query_idx, weights * self.labels[point_idx]) / np.bincount(
            query_idx, weights
        )
        return scores[inverse_idx]


@dataclass(frozen=True, eq=False)
class NeighbourModel(Model):
    """A distributed k-NN model that scores rows by joining them to the training points."""

    settings: NearestNeighbours
    points: DataFrame

    def in_task(self) -> TileModel | None:
        if not 0 < self.points.count() <= TilingConfig().broadcast_points:
            return None
        points_df = drop_excess_duplicates(self.points, self.settings.k)
        return TileModel.of(self.settings, points_df.toArrow())

    def needs_lanes(self) -> bool:
        """Return whether the training points exceed the broadcast limit but fit in one tile."""
        return (
            TilingConfig().broadcast_points
            < self.points.count()
            <= TilingConfig().max_points
        )

    def derive_in_lanes(
        self,
        df: DataFrame,
        id_col: str,
        output_col: str,
        compute: Callable[[TileModel, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add an array column by applying ``compute`` to a ``TileModel`` and ``features``.

        Rows are hash-partitioned into shards, and a shuffle replicates the training points to each
        shard. This is worthwhile when a row needs many searches, as they all run within its task.
        """
        distribute_package(df.sparkSession)
        settings = self.settings
        num_shards = max(
            get_parallelism(df.sparkSession), math.ceil(df.count() / ROWS_PER_SHARD)
        )

        def process_shard(rows: pa.Table, points: pa.Table) -> pa.Table:
            values = np.empty((0, 0))
            if len(rows):
                values = compute(
                    TileModel.of(settings, points), to_matrix(rows["features"])
                )
            return rows.drop_columns("lane").append_column(
                output_col, [to_vectors(values)]
            )

        points_df = drop_excess_duplicates(self.points, settings.k)
        grouped_rows, grouped_points = (
            with_columns(side_df, lane=shard_expr)
            .repartitionById(num_shards, "lane")
            .groupBy("lane")
            for side_df, shard_expr in (
                (df.toDF(*df.columns), f"int(pmod(xxhash64({id_col}), {num_shards}))"),
                (
                    points_df.toDF(*points_df.columns),
                    f"explode(sequence(0, {num_shards - 1}))",
                ),
            )
        )
        schema = f"{df.schema.toNullable().toDDL()}, {output_col} array<double>"
        return grouped_rows.cogroup(grouped_points).applyInArrow(process_shard, schema)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        keyed_df = materialize(
            with_columns(df, query_id="monotonically_increasing_id()")
        )
        queries_df = keyed_df.filter(f"NOT {has_null('features')}")
        neighbours_df = find_nearest_neighbours(
            queries_df, self.points, self.settings.k, self.settings.metric
        )
        votes_df = aggregate_by(
            neighbours_df, ["query_id"], **{output_col: self.settings.vote()}
        )
        return keyed_df.join(votes_df, "query_id", "left").drop("query_id")

    @classmethod
    def score_many(
        cls, training: TrainingSet, requests: Sequence[ScoringRequest]
    ) -> DataFrame:
        """Score requests, sharing a search among those differing only in ``k`` and ``weights``."""
        request_groups = defaultdict(list)
        for request_id, (model, subset) in enumerate(requests):
            request_groups[id(model.points), model.settings.metric, subset].append(
                request_id
            )

        def score_group(request_ids: list[int]) -> DataFrame:
            model, subset = requests[request_ids[0]]
            settings_by_col = {
                f"vote_{i}": requests[i].model.settings for i in request_ids
            }
            queries_df = training.rows.filter(subset.condition()).withColumnRenamed(
                "row_id", "query_id"
            )
            max_k = max(settings.k for settings in settings_by_col.values())
            neighbours_df = find_nearest_neighbours(
                queries_df, model.points, max_k, model.settings.metric
            )
            votes_df = aggregate_by(
                neighbours_df,
                ["query_id"],
                **{name: s.vote() for name, s in settings_by_col.items()},
            )
            scores_df = explode_rows(
                votes_df.join(queries_df, "query_id"),
                ["query_id AS row_id", "label"],
                ({"exam_no": str(i), "score": f"vote_{i}"} for i in request_ids),
            )
            return materialize(scores_df)

        score_dfs = concurrent_map(training.spark, score_group, request_groups.values())
        return reduce(DataFrame.unionByName, score_dfs)
