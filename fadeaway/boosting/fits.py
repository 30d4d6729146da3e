"""Training scheduler: assigns models to waves, examples to shards, and trees to passes and lanes."""

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.boosting.settings import BoostSettings, ModelSpec
from fadeaway.functions.numeric import stable_sum

SHARD_ROWS_SETTING = "spark.fadeaway.shardRows"
# About 200 MB per task with 26 features. Each additional shard of a model shuffles its histograms on every pass.
_DEFAULT_SHARD_ROWS = 4_000_000
# Pack small models into one task up to this fraction of a shard, leaving enough tasks to balance load across cores.
_PACKED_TASK_FRACTION = 0.25
# Once every core has a shard, add models to a wave only up to this fraction of a full shard per core.
_WAVE_CAPACITY_FRACTION = 0.5
# Split finding for one model costs about as much as aggregating this many of its rows.
_SPLIT_SEARCH_COST = 5_000
# Quantize a model's total weight into at most this many units. Doubles sum integers exactly up to four times this.
_WEIGHT_STEPS = 2**51
# Histograms are built and sent in batches of one node per this many shard rows, clamped to between 3 and 20 MB.
_ROWS_PER_NODE = 400
_FEWEST_NODES, _MOST_NODES = 32, 192


@dataclass(frozen=True)
class FitPlan:
    """Training plan for one model, including the dataset statistics that must be consistent across its tasks.

    Weights are quantized to multiples of ``weight_step`` and gradients to multiples of ``weight_step * label_scale``,
    which is as precise as summing doubles. Each of the ``shards`` is replicated across ``lanes`` tasks, numbered from
    ``first_task``, and each lane builds a subset of the trees. Shard and lane counts do not affect the fitted trees.
    """

    name: Hashable
    features: tuple[str, ...]
    settings: BoostSettings
    label_mean: float
    label_scale: float
    weight_step: float
    rows: int
    shards: int
    lanes: int
    first_task: int

    @property
    def _opening_passes(self) -> int:
        """Passes needed for tree 0, the base score leaf: one for a quantile, none for the precomputed mean."""
        return int(self.settings.quantile is not None)

    def _started(self, pass_no: int) -> int:
        """Return the number of trees started before the given pass, including tree 0."""
        elapsed_passes = max(pass_no - self._opening_passes, 0)
        num_started = math.ceil(
            elapsed_passes * self.settings.trees_at_once / self.settings.passes_per_tree
        )
        return 1 + min(num_started, self.settings.n_estimators)

    def finished(self, pass_no: int) -> int:
        """Return the number of trees completed before the given pass, including tree 0."""
        return (
            self._started(pass_no - self.settings.passes_per_tree + 1)
            if pass_no >= self._opening_passes
            else 0
        )

    def is_complete(self, pass_no: int) -> bool:
        return self.finished(pass_no) > self.settings.n_estimators

    def due(self, pass_no: int, lane: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield (current depth, tree ids) batches for which a lane builds histograms in the given pass."""
        if pass_no < self._opening_passes and lane == 0:
            yield 0, (0,)
        nodes_per_batch = min(
            max(self.rows // self.shards // _ROWS_PER_NODE, _FEWEST_NODES), _MOST_NODES
        )
        for depth in range(self.settings.passes_per_tree):
            tree_ids = range(
                self._started(pass_no - depth), self._started(pass_no - depth + 1)
            )[lane :: self.lanes]
            # A whole tree's per-leaf residual histograms use about as much memory as one node's split histograms.
            batch_size = (
                nodes_per_batch
                if depth == self.settings.max_depth
                else max(nodes_per_batch >> depth, 1)
            )
            yield from ((depth, batch) for batch in batched(tree_ids, batch_size))


def _power_of_two_above(value: float) -> float:
    return math.ldexp(1.0, math.frexp(value)[1])


def _get_cluster_capacity(spark: SparkSession) -> tuple[int, int]:
    """Return the number of cores and the maximum rows per shard."""
    return spark.sparkContext.defaultParallelism, int(
        spark.conf.get(SHARD_ROWS_SETTING, str(_DEFAULT_SHARD_ROWS))
    )


def _total_rows(fits: Sequence[FitPlan]) -> int:
    return sum(fit.rows for fit in fits)


def _estimate_cost(fits: Sequence[FitPlan]) -> int:
    return _total_rows(fits) + _SPLIT_SEARCH_COST * len(fits)


def _sort_by_size_desc(fits: Sequence[FitPlan]) -> list[FitPlan]:
    return sorted(fits, key=lambda fit: (-fit.rows, fit.name))


def _balance_task_loads(
    fits: Sequence[FitPlan], num_tasks: int, max_rows: float
) -> list[list[FitPlan]]:
    """Pack models into ``num_tasks`` groups of similar cost, or more to keep multi-model groups within ``max_rows``."""
    groups = [[] for _ in range(min(num_tasks, len(fits)))]
    for fit in _sort_by_size_desc(fits):
        least_loaded = min(groups, key=_estimate_cost)
        if least_loaded and fit.rows + _total_rows(least_loaded) > max_rows:
            groups.append([fit])
        else:
            least_loaded.append(fit)
    return groups


def _assign_tasks(
    fits: Sequence[FitPlan], cores: int, shard_rows: int
) -> list[FitPlan]:
    """Return the plans with tasks assigned. Small shards share a task, and idle cores are used for extra lanes."""
    assigned, num_tasks = [], 0
    for group in _balance_task_loads(fits, cores, shard_rows * _PACKED_TASK_FRACTION):
        lanes = max(
            cores * _estimate_cost(group) // (_estimate_cost(fits) * group[0].shards), 1
        )
        assigned += [
            replace(
                fit, lanes=min(lanes, fit.settings.trees_per_pass), first_task=num_tasks
            )
            for fit in group
        ]
        num_tasks = _task_count(assigned)
    return assigned


def plan_fits(
    examples: DataFrame, specs: Mapping[Hashable, ModelSpec]
) -> list[FitPlan]:
    """Compute per-model statistics and plan training so that each task holds at most about ``shardRows`` examples."""
    cores, shard_rows = _get_cluster_capacity(examples.sparkSession)
    model_stats = examples.groupBy("model").agg(
        F.expr("count(*) AS rows"),
        F.expr("stddev_pop(label) AS deviation"),
        stable_sum("weight").alias("weights"),
        stable_sum("weight * label").alias("weighted_labels"),
    )
    fits = [
        FitPlan(
            stats.model,
            specs[stats.model].features,
            specs[stats.model].settings,
            label_mean=stats.weighted_labels / stats.weights,
            label_scale=_power_of_two_above(math.pi * (stats.deviation or 1.0)),
            weight_step=_power_of_two_above(stats.weights) / _WEIGHT_STEPS,
            rows=stats.rows,
            shards=math.ceil(stats.rows / shard_rows),
            lanes=1,
            first_task=0,
        )
        for stats in model_stats.collect()
    ]
    return _assign_tasks(fits, cores, shard_rows)


def schedule_waves(spark: SparkSession, fits: Sequence[FitPlan]) -> list[list[FitPlan]]:
    """Group the plans into waves that are trained sequentially, each using all cores.

    Each model has its own binned copy of its examples. Only one wave's copies are materialized at a time, so their
    footprint does not grow with the number of models. Similar-sized models are grouped to balance load across cores.
    """
    cores, shard_rows = _get_cluster_capacity(spark)
    parallel_groups, waves = [], []
    for fit in _sort_by_size_desc(fits):
        if (
            not parallel_groups
            or fit.shards + sum(other.shards for other in parallel_groups[-1]) > cores
        ):
            parallel_groups.append([])
        parallel_groups[-1].append(fit)
    for group in parallel_groups:
        if (
            not waves
            or _total_rows(waves[-1] + group)
            > cores * shard_rows * _WAVE_CAPACITY_FRACTION
        ):
            waves.append([])
        waves[-1] += group
    return [_assign_tasks(wave, cores, shard_rows) for wave in waves]


def _task_count(fits: Sequence[FitPlan]) -> int:
    return max(fit.first_task + fit.shards * fit.lanes for fit in fits)


def partition_examples(examples: DataFrame, fits: Sequence[FitPlan]) -> DataFrame:
    """Repartition examples into one partition per task, adding ``fit``, ``shard`` and ``lane`` index columns.

    The shard is ``key`` modulo the shard count, so a row may also hold a batch of examples from a single shard.
    """
    assignments = [
        {
            "model": fit.name,
            "fit": index,
            "first_task": fit.first_task,
            "shards": fit.shards,
            "lanes": fit.lanes,
        }
        for index, fit in enumerate(fits)
    ]
    assignments_df = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    return (
        examples.join(F.broadcast(assignments_df), "model")
        .selectExpr(
            "*", "pmod(key, shards) AS shard", "explode(sequence(0, lanes - 1)) AS lane"
        )
        .repartitionById(
            _task_count(fits), F.expr("int(first_task + shard * lanes + lane)")
        )
        .select(
            "fit",
            "lane",
            "shard",
            *(name for name in examples.columns if name not in ("model", "key")),
        )
    )
