"""A k-nearest-neighbour join that avoids a cross join and is exact by default.

The points are counted first. A small table is broadcast, so the queries are not shuffled.

Otherwise, the feature space is partitioned into cells with similar point counts. A query first
searches its home cell (the one containing it), which bounds the distance to its k-th neighbour, and
then only the other cells whose bounding box is within that radius. Each task processes one tile of
points and a bounded number of queries. To limit skew, a cell with too many points is
hash-partitioned by ``piece``, and one with too many queries is salted by ``lane``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.cohort import SEED
from riskmill.functions.arrays import to_list_array, to_matrix
from riskmill.functions.geometry import BoxTree, NeighbourMatches, Tile
from riskmill.operators.frames import (
    with_columns,
    with_column_from_features,
    explode_array,
    project,
    aggregate_by,
)
from riskmill.operators.ranking import over
from riskmill.runtime import (
    run_concurrently,
    materialize,
    get_parallelism,
    distribute_package,
    get_shuffle_partitions,
)

MINKOWSKI_POWERS = {"manhattan": 1, "euclidean": 2}

# Fraction of the search radius that each query probes in an approximate search.
APPROX_PROBE_SHARES = {"manhattan": 0.4, "euclidean": 0.7}


@dataclass(frozen=True)
class TilingConfig:
    """Per-task size limits. They affect speed and memory usage, never the result."""

    broadcast_points: int = 131_072
    min_points: int = 2048
    max_points: int = 1_048_576
    max_queries: int = 1_048_576
    max_cells: int = 65_536
    samples_per_cell: int = 32


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    metric: str = "euclidean",
    tiling: TilingConfig = TilingConfig(),
    probe_share: float = 1.0,
) -> DataFrame:
    """Return each query's k nearest points (all points if fewer), breaking ties by lowest id.

    ``queries`` has a unique ``query_id`` and ``features``. ``points`` has ``point_id``,
    ``features`` and any passthrough columns. The result has ``query_id``, ``distance``, the
    points' columns other than ``features``, and a 1-based ``neighbour_rank``.

    A ``probe_share`` below 1 makes the search approximate at any table size: a query probes only
    the cells within that fraction of its k-th distance. It still returns k points with exact
    distances, and any missed point is at least that fraction of the k-th distance away.
    """
    distribute_package(points.sparkSession)
    queries = queries.select("query_id", "features")
    candidates = drop_excess_duplicates(points, k)
    power = MINKOWSKI_POWERS[metric]
    if points.count() <= tiling.broadcast_points:
        return _broadcast_search(queries, candidates, k, power, probe_share)
    return _TiledSearch(materialize(candidates), k, power, probe_share, tiling).nearest(
        queries
    )


def knn_self_join(
    df: DataFrame,
    id_col: str,
    k: int,
    tiling: TilingConfig = TilingConfig(),
    probe_share: float = 1.0,
) -> DataFrame:
    """Run ``find_nearest_neighbours`` on a table against itself, excluding self-matches."""
    queries = project(df, "features", query_id=id_col)
    points = project(df, "features", point_id=id_col)
    neighbours = find_nearest_neighbours(
        queries, points, k + 1, tiling=tiling, probe_share=probe_share
    )
    return _top_k_per_key(
        neighbours.filter("point_id != query_id"), ["query_id"], "distance, point_id", k
    )


def drop_excess_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest-id points per feature vector, since the rest can never be in the top k.

    Duplicates are identified by two 64-bit hashes, which sort much faster than arrays.
    """
    hashes = {"hash_a": "xxhash64(1, features)", "hash_b": "xxhash64(2, features)"}
    return _top_k_per_key(
        with_columns(points, **hashes), list(hashes), "point_id", k
    ).select(points.columns)


def _broadcast_search(
    queries: DataFrame, points: DataFrame, k: int, power: int, probe_share: float
) -> DataFrame:
    broadcast_points = points.sparkSession.sparkContext.broadcast(
        points.toArrow().sort_by("point_id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = Tile(to_matrix(broadcast_points.value["features"]), power, probe_share)
        for batch in batches:
            matches = tile.nearest(to_matrix(batch["features"]), k)
            match_table = _build_match_table(broadcast_points.value, matches)
            match_table = match_table.add_column(
                0, "query_id", batch["query_id"].take(matches.query)
            )
            ranks = pa.array(matches.rank, pa.int32())
            yield from match_table.append_column("neighbour_rank", ranks).to_batches()

    query_id_field = queries.schema["query_id"].simpleString()
    schema = f"{query_id_field}, {_build_match_fields(points)}, neighbour_rank:int"
    return queries.mapInArrow(search_partition, schema)


class _TiledSearch:
    """A two-phase nearest-neighbour search over points partitioned into tiles."""

    def __init__(
        self,
        points: DataFrame,
        k: int,
        power: int,
        probe_share: float,
        tiling: TilingConfig,
    ):
        self.points = points
        self.k = k
        self.power = power
        self.tiling = tiling
        self.spark = points.sparkSession
        self.probe_share = probe_share
        num_points = points.count()
        target_tile_size = num_points // (2 * get_parallelism(self.spark))
        tile_size = min(max(target_tile_size, tiling.min_points), tiling.max_points)
        num_cells = min(math.ceil(num_points / tile_size), tiling.max_cells)
        self.pieces = math.ceil(num_points / num_cells / tile_size)
        # A cell's tiles are replicated per lane, so a lane should have about as many queries as points.
        self.lane_size = min(2 * tile_size, tiling.max_queries) * self.pieces
        sample = points.sample(
            min(1.0, num_cells * tiling.samples_per_cell / num_points), SEED
        )
        sample_features = to_matrix(sample.select("features").toArrow()["features"])
        self.tree = BoxTree.fit(sample_features, tiling.samples_per_cell)
        self.tiles = self._located(points, "point_id")

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return each query's top k matches across its home cell and the other probed cells."""
        home_matches = self._home_cells(queries)
        all_matches = home_matches.unionByName(
            self._other_cells(home_matches), allowMissingColumns=True
        )
        # Shuffle whole neighbour lists. Most queries have only their home cell's, which is already sorted.
        neighbour_lists = all_matches.filter("size(neighbours) > 0").repartition(
            "query_id"
        )
        merged_df = aggregate_by(
            neighbour_lists, ["query_id"], lists="collect_list(neighbours)"
        )
        key_a, key_b = (f"({arg}.distance, {arg}.point_id)" for arg in "ab")
        comparator = f"(a, b) -> int({key_a} > {key_b}) - int({key_a} < {key_b})"
        top_k_sql = f"slice(array_sort(flatten(lists), {comparator}), 1, {self.k})"
        pairs = explode_array(
            merged_df, f"IF(size(lists) = 1, lists[0], {top_k_sql})", ["query_id"]
        )
        return pairs.selectExpr("query_id", "value.*", "place + 1 AS neighbour_rank")

    def _home_cells(self, queries: DataFrame) -> DataFrame:
        """Search one tile of each query's home cell and list the ``cells`` in its search radius."""
        assigned_queries, tree = run_concurrently(
            self.spark, lambda: self._located(queries, "query_id"), self._measured_tree
        )
        power = self.power
        radius_scale = self.probe_share**self.power

        @F.arrow_udf("array<bigint>")
        def find_cells_in_radius(features: pa.Array, radius: pa.Array) -> pa.Array:
            rows, cells = tree.within(
                to_matrix(features), radius.to_numpy() * radius_scale, power
            )
            return to_list_array(
                cells[rows.argsort()], np.bincount(rows, minlength=len(features))
            )

        matches = self._visit(
            with_columns(assigned_queries, reach="double('inf')"),
            assigned_queries.columns,
        )
        radius_sql = (
            f"power(get(neighbours, {self.k - 1}).distance, {power}) * (1 + 1e-12)"
        )
        bounded_df = with_columns(
            matches, reach=f"coalesce({radius_sql}, double('inf'))"
        )
        return materialize(
            bounded_df.withColumn("cells", find_cells_in_radius("features", "reach"))
        )

    def _other_cells(self, home_matches: DataFrame) -> DataFrame:
        """Search the tiles within the search radius that ``_home_cells`` did not cover."""
        probes = (
            home_matches.selectExpr(
                "query_id",
                "features",
                "reach",
                "(cell, piece) AS home",
                "explode(cells) AS cell",
            )
            .selectExpr("*", f"explode(sequence(0L, {self.pieces - 1}L)) AS piece")
            .filter("(cell, piece) != home")
        )
        return self._visit(probes.drop("home"), ["query_id"])

    def _located(self, df: DataFrame, id_col: str) -> DataFrame:
        assigned_df = with_column_from_features(df, "cell", "bigint", self.tree.home)
        return materialize(
            with_columns(assigned_df, piece=f"pmod(xxhash64({id_col}), {self.pieces})")
        )

    def _measured_tree(self) -> BoxTree:
        """Return the tree with bounding boxes computed from all points instead of the sample."""
        axes = range(self.tree.low.shape[1])
        low, high = (
            ", ".join(f"{agg}(features[{i}])" for i in axes) for agg in ("min", "max")
        )
        boxes = aggregate_by(
            self.tiles, ["cell"], low=f"array({low})", high=f"array({high})"
        )
        return self.tree.with_leaf_boxes(boxes.collect())

    def _visit(self, probes: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return each probe's ``keep_cols`` and its tile's ``neighbours`` in the search radius."""
        k = self.k
        power = self.power
        point_cols = self.points.columns

        def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
            points = points.select(point_cols).sort_by("point_id")
            tile = Tile(to_matrix(points["features"]), power)
            matches = tile.nearest(
                to_matrix(queries["features"]), k, queries["reach"].to_numpy()
            )
            match_table = _build_match_table(points, matches)
            structs = pa.StructArray.from_arrays(
                [column.combine_chunks() for column in match_table.columns],
                match_table.column_names,
            )
            neighbours = to_list_array(
                structs, np.bincount(matches.query, minlength=len(queries))
            )
            return pa.table(
                [*queries.select(keep_cols).columns, neighbours],
                [*keep_cols, "neighbours"],
            )

        salt_counts = F.broadcast(
            aggregate_by(probes, ["cell"], lanes=f"ceil(count(*) / {self.lane_size})")
        )
        salt_sql = "pmod(xxhash64('lane', query_id), lanes)"
        queries = project(
            probes.join(salt_counts, "cell"), *probes.columns, lane=salt_sql
        )
        points = self.tiles.join(salt_counts, "cell").selectExpr(
            *self.tiles.columns, "explode(sequence(0L, lanes - 1)) AS lane"
        )
        group_keys = ["cell", "piece", "lane"]
        num_partitions = 4 * get_shuffle_partitions(self.spark)
        left, right = (
            side.toDF(*side.columns)
            .repartition(num_partitions, *group_keys)
            .groupBy(*group_keys)
            for side in (queries, points)
        )
        keep_ddl = probes.select(keep_cols).schema.toNullable().toDDL()
        schema = (
            f"{keep_ddl}, neighbours array<struct<{_build_match_fields(self.points)}>>"
        )
        return left.cogroup(right).applyInArrow(search_tile, schema)


def _build_match_table(points: pa.Table, matches: NeighbourMatches) -> pa.Table:
    matched_points = points.drop_columns("features").take(matches.point)
    return pa.table(
        [matches.distance, *matched_points.columns],
        ["distance", *matched_points.column_names],
    )


def _build_match_fields(points: DataFrame) -> str:
    passthrough_fields = (
        field.simpleString() for field in points.drop("features").schema
    )
    return ", ".join(["distance:double", *passthrough_fields])


def _top_k_per_key(df: DataFrame, keys: list[str], order_by: str, k: int) -> DataFrame:
    """Return the first k rows per key. Spark applies the limit before and after the shuffle."""
    ranked_df = with_columns(df, neighbour_rank=f"row_number() {over(keys, order_by)}")
    return ranked_df.filter(f"neighbour_rank <= {k}")
