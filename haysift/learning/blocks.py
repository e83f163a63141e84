"""Block storage for training data and the distributed aggregation used by all learners.

Tuning fits around a hundred models, each needing dozens to hundreds of scans, so sequential training would be
dominated by rereading the same rows. Instead, models share each scan: every model submits a small request (its weights
or the nodes to split), each task computes partial aggregates over its blocks for all requests, and Spark merges them.
"""

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from haysift.cluster import core_count, materialize

COLLECT_BYTES = 96 << 20
FAN_IN = 64
CHECKPOINT_INTERVAL = 8

BLOCK_SCHEMA = StructType().add("block", BinaryType())

# A few thousand rows stored as named NumPy arrays, with rows along the last axis.
Block = dict[str, Any]
Batches = Iterator[pa.RecordBatch]

# ((request key, task number), partial aggregate)
_PartialResult = tuple[tuple[int, int], Any]


class Sample(NamedTuple):
    """One model's training set: a split's training rows plus ``n_synthetic`` SMOTE rows using ``smote_k`` neighbours.

    ``class_rows`` holds the row count per label.
    """

    split_no: int
    smote_k: int
    n_synthetic: int
    class_rows: tuple[int, int]


@dataclass(frozen=True)
class Blocks:
    """A checkpointed ``BLOCK_SCHEMA`` DataFrame with ``n_tasks`` partitions, cached until ``release`` is called.

    ``unfold(block, samples)`` extracts each sample's rows from a stored block. ``sources`` maps a sample to the number
    of consecutive partitions it spans (all by default). ``n_changes`` counts transformations since the last
    checkpoint; when it is nonzero, the blocks are stored only in the cached RDD ``changed``.
    """

    table: DataFrame
    n_tasks: int
    unfold: Callable[[Block, Collection[Sample]], Iterable[tuple[Sample, Block]]]
    sources: Mapping[Sample, int] = field(default_factory=dict)
    changed: RDD | None = None
    n_changes: int = 0

    def __post_init__(self):
        self.cached.persist(
            StorageLevel.MEMORY_AND_DISK if self.n_changes else StorageLevel.MEMORY_ONLY
        )

    @cached_property
    def cached(self) -> RDD:
        """The blocks as an RDD, which avoids query planning and format conversion on each of thousands of scans."""
        return (
            self.changed
            if self.n_changes
            else self.table.rdd.map(lambda row: pickle.loads(row.block))
        )

    def release(self) -> None:
        """Unpersist the cached RDD."""
        self.cached.unpersist()

    def derive(self, transform: Callable[[Block], Iterable[Block]]) -> "Blocks":
        """Flat-map ``transform`` over the blocks and cache the result separately.

        Caches are freed on release but checkpoint files accumulate, so a checkpoint is written only once every
        ``CHECKPOINT_INTERVAL`` transformations. Spark recomputes lost blocks from the last checkpoint.
        """
        rdd = self.cached.flatMap(transform)
        table = self.table.sparkSession.createDataFrame(
            rdd.map(lambda block: (_serialize_block(block),)), BLOCK_SCHEMA
        )
        if self.n_changes + 1 >= CHECKPOINT_INTERVAL:
            return replace(self, table=materialize(table), changed=None, n_changes=0)
        derived = replace(self, table=table, changed=rdd, n_changes=self.n_changes + 1)
        derived.cached.count()
        return derived

    def deal_out(
        self,
        jobs: Mapping[int, Any],
        run_job: Callable[[list[Block], Any], Any],
        costs: Mapping[int, float],
    ) -> dict[int, Any]:
        """Call ``run_job(blocks, job)`` for each job on the blocks of its ``sample``, which must fit in a single task.

        Jobs are load-balanced across cores by ``costs``. Each block is shuffled once to every task that needs it.
        """
        unfold = self.unfold
        n_tasks = min(len(jobs), core_count(self.table.sparkSession))
        assignments = [[] for _ in range(n_tasks)]
        loads = np.zeros(n_tasks)
        for key in sorted(jobs, key=costs.get, reverse=True):
            assignments[loads.argmin()].append(key)
            loads[loads.argmin()] += costs[key]

        def route_block(block: Block) -> Batches:
            for task_no, keys in enumerate(assignments):
                if any(unfold(block, {jobs[key].sample for key in keys})):
                    yield block_to_record_batch(block).append_column(
                        "task_no", pa.array([task_no], pa.int32())
                    )

        def run_assigned_jobs(group: pa.Table) -> pa.Table:
            blocks = list(_deserialize_blocks(group.to_batches()))
            task_no = group["task_no"][0].as_py()
            results = []
            for key in assignments[task_no]:
                data = [
                    rows
                    for block in blocks
                    for _, rows in unfold(block, [jobs[key].sample])
                ]
                results.append(
                    {
                        "key": key,
                        "result": pickle.dumps(
                            run_job(data, jobs[key]), pickle.HIGHEST_PROTOCOL
                        ),
                    }
                )
            return pa.Table.from_pylist(results)

        if not jobs:
            return {}
        routed_df = map_blocks(
            self.table, route_block, "block binary, task_no int"
        ).repartitionById(n_tasks, "task_no")
        results_df = routed_df.groupBy("task_no").applyInArrow(
            run_assigned_jobs, "key bigint, result binary"
        )
        return {key: pickle.loads(result) for key, result in results_df.collect()}

    def total(
        self,
        requests: Mapping[int, Any],
        compute_partial: Callable[[Block, Any], Any],
        merge: Callable[[list], Any],
        finalize: Callable[[Any, Any], Any] = lambda total, request: total,
        *,
        max_bytes: Callable[[Any], float],
        in_task: tuple[Callable[[list], Any], Callable[[Any, Any], Any]] | None = None,
    ) -> dict[int, Any]:
        """Compute ``finalize(merge([compute_partial(rows, request), ...]), request)`` for all requests in one scan.

        A request's ``sample`` attribute selects its rows, and ``max_bytes`` bounds the size of one partial aggregate.
        If the partials from all tasks fit in ``COLLECT_BYTES`` by that bound, they are merged on the driver. Otherwise
        executors merge and finalize them using tree aggregation, at most ``FAN_IN`` at a time.

        If partials use a different representation within a task, pass ``in_task`` as a pair of functions: one to merge
        them in that representation, and one to convert a task's total for a request to the format ``merge`` expects.
        """
        unfold, fan_in = self.unfold, FAN_IN
        accumulate, pack = in_task or (merge, lambda total, request: total)
        n_sources = {
            key: self.sources.get(request.sample, self.n_tasks)
            for key, request in requests.items()
        }
        keys_by_sample: dict[Sample, list[int]] = {}
        for key, request in requests.items():
            keys_by_sample.setdefault(request.sample, []).append(key)
        finalize_in_task = finalize if 1 in n_sources.values() else None

        def aggregate_partition(
            task_no: int, blocks: Iterable[Block]
        ) -> Iterator[_PartialResult]:
            totals = {}
            for block in blocks:
                for sample, rows in unfold(block, keys_by_sample):
                    for key in keys_by_sample[sample]:
                        partial = compute_partial(rows, requests[key])
                        totals[key] = (
                            accumulate([totals[key], partial])
                            if key in totals
                            else partial
                        )
            for key in list(totals):
                total = pack(totals.pop(key), requests[key])
                yield (key, task_no), (
                    finalize_in_task(total, requests[key])
                    if n_sources[key] == 1
                    else total
                )

        def merge_partials(
            partials: Iterable[_PartialResult],
        ) -> Iterator[_PartialResult]:
            for group_key, group in groupby(
                partials, lambda partial: (partial[0][0], partial[0][1] // fan_in)
            ):
                yield group_key, merge([value for _, value in group])

        def finalize_partials(
            partials: Iterable[_PartialResult],
        ) -> Iterator[tuple[int, Any]]:
            for key, group in groupby(partials, lambda partial: partial[0][0]):
                values = [value for _, value in group]
                yield key, (
                    values[0]
                    if n_sources[key] == 1
                    else finalize(merge(values), requests[key])
                )

        partials_rdd = self.cached.mapPartitionsWithIndex(aggregate_partition)
        if (
            sum(n * max_bytes(requests[key]) for key, n in n_sources.items() if n > 1)
            <= COLLECT_BYTES
        ):
            return dict(
                finalize_partials(sorted(partials_rdd.collect(), key=itemgetter(0)))
            )
        max_sources = max(n_sources.values())
        n_parts = max(self.n_tasks, core_count(self.table.sparkSession))
        index = {key: i for i, key in enumerate(requests)}
        while max_sources > fan_in:
            shuffled = partials_rdd.repartitionAndSortWithinPartitions(
                n_parts, lambda k: index[k[0]] + k[1] // fan_in
            )
            partials_rdd = shuffled.mapPartitions(merge_partials)
            max_sources = math.ceil(max_sources / fan_in)
        by_key = partials_rdd.repartitionAndSortWithinPartitions(
            min(n_parts, len(requests)), lambda k: index[k[0]]
        )
        results_rdd = by_key.mapPartitions(finalize_partials)
        results = dict(results_rdd.collect())
        results_rdd.cleanShuffleDependencies()
        return results


def block_to_record_batch(block: Block) -> pa.RecordBatch:
    """Serialize a block into a single-row record batch matching ``BLOCK_SCHEMA``."""
    return pa.record_batch({"block": [_serialize_block(block)]})


def map_blocks(
    table: DataFrame,
    transform: Callable[[Block], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each block of a ``BLOCK_SCHEMA`` table and return the output rows as a DataFrame."""

    def transform_batches(batches: Batches) -> Batches:
        for block in _deserialize_blocks(batches):
            yield from transform(block)

    return table.mapInArrow(transform_batches, schema)


def _serialize_block(block: Block) -> bytes:
    return pickle.dumps(block, pickle.HIGHEST_PROTOCOL)


def _deserialize_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for payload in batch["block"]:
            yield pickle.loads(payload.as_buffer())
