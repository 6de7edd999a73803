"""Training rows packed into numpy blocks and cached in Spark for iterative training.

Every learner repeats the same step: tasks compute partial sums over their blocks, Spark aggregates
them, and the models are updated from the total. The rows stay on the executors.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from riskmill.runtime import materialize, distribute_package

Block = dict[str, np.ndarray]
Sums = list[np.ndarray]

FAN_IN = 16

_SERIALIZED_SCHEMA = StructType().add("source", LongType()).add("arrays", BinaryType())


class Blocks:
    """A cached DataFrame with one block per row, backed by a checkpoint on shared storage."""

    def __init__(
        self, packed_df: DataFrame, num_partitions: int, checkpoint: bool = True
    ):
        self.partitions = num_partitions
        self._packed = (materialize(packed_df) if checkpoint else packed_df).persist()
        if not checkpoint:
            self._packed.select("source").write.format("noop").mode("append").save()

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        num_partitions: int,
        to_block: Callable[[pa.RecordBatch], Block],
    ) -> "Blocks":
        """Create one block per Arrow batch of ``df``, which has ``num_partitions`` partitions."""
        distribute_package(df.sparkSession)
        packed_df = df.mapInArrow(
            lambda batches: _serialize(map(to_block, batches)), _SERIALIZED_SCHEMA
        )
        return cls(packed_df, num_partitions)

    def map(
        self,
        transform: Callable[[Block], Block],
        min_rows: int = 0,
        checkpoint: bool = True,
    ) -> "Blocks":
        """Transform each block, first coalescing consecutive blocks until they reach ``min_rows``.

        Without ``checkpoint``, the result is cached eagerly and recomputed from lineage if lost.
        """
        transformed_df = self._packed.mapInArrow(
            lambda batches: _serialize(
                map(transform, _coalesce_blocks(_deserialize(batches), min_rows))
            ),
            _SERIALIZED_SCHEMA,
        )
        return Blocks(transformed_df, self.partitions, checkpoint)

    def to_rows(
        self, to_batches: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Flat-map ``to_batches`` over the blocks and return the rows as a DataFrame."""
        return self._packed.mapInArrow(
            lambda batches: chain.from_iterable(map(to_batches, _deserialize(batches))),
            schema,
        )

    def total(
        self, map_fn: Callable[[Block], Sums], finalize_fn: Callable | None = None
    ) -> Any:
        """Sum ``map_fn`` over all blocks, then apply ``finalize_fn`` on an executor if given.

        Uses tree aggregation in a fixed order, so no process receives more than ``FAN_IN`` partial
        sums and floating-point rounding is deterministic.
        """
        sums_df, num_tasks = self._packed, self.partitions
        while True:
            sums_df = sums_df.mapInArrow(
                _make_partition_aggregator(
                    map_fn, finalize_fn if num_tasks == 1 else None
                ),
                _SERIALIZED_SCHEMA,
            )
            if num_tasks <= (1 if finalize_fn else FAN_IN):
                return reduce(
                    _merge_sums, (pickle.loads(row.arrays) for row in sums_df.collect())
                )
            num_tasks = math.ceil(num_tasks / FAN_IN)
            map_fn = list
            shuffled_df = sums_df.repartitionById(
                num_tasks, F.expr(f"int(source DIV {FAN_IN})")
            )
            sums_df = shuffled_df.sortWithinPartitions("source")

    def side_by_side(self, fit_fn: Callable[[Block, Any], Any], jobs: Sequence) -> list:
        """Run ``fit_fn`` in parallel, one task per job, passing all rows as a single block.

        The rows are collected and broadcast, so the caller must check that the dataset is small.
        """
        spark = self._packed.sparkSession
        blocks = [pickle.loads(row.arrays) for row in self._packed.collect()]
        broadcast_block = spark.sparkContext.broadcast(_concat_blocks(blocks))

        def run_jobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            job_ids = chain.from_iterable(batch["id"].to_pylist() for batch in batches)
            return _serialize(
                fit_fn(broadcast_block.value, jobs[job_id]) for job_id in job_ids
            )

        results_df = spark.range(len(jobs), numPartitions=len(jobs)).mapInArrow(
            run_jobs, _SERIALIZED_SCHEMA
        )
        return [pickle.loads(row.arrays) for row in results_df.collect()]

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._packed.unpersist()


def _concat_blocks(blocks: Sequence[Block]) -> Block:
    if len(blocks) == 1:
        return blocks[0]
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def _coalesce_blocks(blocks: Iterator[Block], min_rows: int) -> Iterator[Block]:
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(len(part["label"]) for part in buffer) >= min_rows:
            yield _concat_blocks(buffer)
            buffer = []
    if buffer:
        yield _concat_blocks(buffer)


def _make_partition_aggregator(
    map_fn: Callable, finalize_fn: Callable | None
) -> Callable:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_loaded_modules()
        partial_sums = map(map_fn, _deserialize(batches))
        if (first := next(partial_sums, None)) is not None:
            total = reduce(_merge_sums, partial_sums, first)
            yield from _serialize([finalize_fn(total) if finalize_fn else total])

    return aggregate_partition


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from garbage collection.

    Workers run GC after each task, and scanning the libraries would take longer than a data pass.
    """
    gc.freeze()


def _merge_sums(left: Sums, right: Sums) -> Sums:
    return [
        _add_arrays(*map(np.asarray, pair)) for pair in zip(left, right, strict=True)
    ]


def _add_arrays(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two arrays. Unsigned counts use the smallest dtype that fits, to reduce transfer size."""
    if a.dtype.kind == "u":
        return np.add(a, b, dtype=np.min_scalar_type(int(a.max()) + int(b.max())))
    return a + b


def _serialize(items: Iterable) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for item in items:
        yield pa.record_batch(
            {"source": [partition_id], "arrays": [pickle.dumps(item, protocol=5)]}
        )


def _deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["arrays"]
    )
