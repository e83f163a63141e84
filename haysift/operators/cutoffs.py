"""Evaluate binary predictions over a grid of cut-offs and select the best cut-off across folds.

Inputs have a finite ``score`` and a 0/1 ``label``; a row is predicted positive when ``score >= cutoff``. To avoid
exploding rows per cut-off, each row is counted at the highest cut-off it meets, and the confusion counts are derived
from cumulative sums over the grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from haysift.cluster import broadcast_if_small, materialize
from haysift.functions.rates import CONFUSION_CELLS, rate
from haysift.functions.values import partition_by, quoted
from haysift.operators.ordering import with_last_step

DEFAULT_STEPS = 100

_RANGE_ROW_BYTES = 256


def sweep_cutoffs(
    scored_df: DataFrame, group_cols: Sequence[str], n_steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Return confusion counts at ``n_steps`` evenly spaced cut-offs from each group's minimum to maximum score."""
    return _sweep_grids(
        scored_df, _compute_score_ranges(scored_df, group_cols), group_cols, n_steps
    ).drop("low", "high")


def find_best_cutoffs(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    fold_col: str = "fold",
    metric: str = "hard_ap",
    n_steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Return the cut-off with the highest mean ``metric`` across folds for each group; ties go to the lowest cut-off.

    Each fold is swept over its own score range. Its curve is then linearly interpolated onto a grid shared by the
    whole group, clamping to the end values. The result has ``step_no``, ``cutoff``, ``mean_<metric>`` and the confusion
    counts of all the group's rows at that cut-off.
    """
    fold_keys = [*group_cols, fold_col]
    group_window = f"OVER ({partition_by(group_cols)})"
    grids = (
        _compute_score_ranges(scored_df, fold_keys)
        .selectExpr(
            "*",
            f"min(low) {group_window} AS lowest",
            f"max(high) {group_window} AS highest",
        )
        .selectExpr(
            *map(quoted, fold_keys),
            "stack(2, false, low, high, true, lowest, highest) AS (is_shared, low, high)",
        )
    )
    sweeps = materialize(_sweep_grids(scored_df, grids, fold_keys, n_steps))
    fold_curves = (
        sweeps.where("NOT is_shared")
        .groupBy(*fold_keys)
        .agg(
            sort_array(
                collect_list(struct("step_no", "cutoff", rate(metric).alias("value")))
            ).alias("curve")
        )
    )
    interpolated = (
        sweeps.where("is_shared")
        .join(fold_curves, fold_keys)
        .selectExpr(
            "*", "size(filter(curve, point -> point.cutoff <= cutoff)) AS n_below"
        )
        .selectExpr(
            "*",
            "curve[greatest(n_below - 1, 0)] AS below",
            f"curve[least(n_below, {n_steps - 1})] AS above",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(cutoff - below.cutoff, above.cutoff - below.cutoff), 0D) AS along",
        )
    )
    mean_metrics = interpolated.groupBy(*group_cols, "step_no", "cutoff").agg(
        expr(
            f"avg(below.value + along * (above.value - below.value)) AS mean_{metric}"
        ),
        *(expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELLS),
    )
    # Round so that floating-point summation order across folds cannot break ties between cut-offs.
    rank = expr(
        f"row_number() OVER ({partition_by(group_cols)} ORDER BY round(mean_{metric}, 9) DESC, step_no)"
    )
    return mean_metrics.withColumn("place", rank).where("place = 1").drop("place")


def _compute_score_ranges(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    if not group_cols:
        raise ValueError(
            "name at least one grouping column; a constant column will do for a single model"
        )
    return scored_df.groupBy(*group_cols).agg(
        expr("min(score) AS low"), expr("max(score) AS high")
    )


def _sweep_grids(
    scored_df: DataFrame, grids: DataFrame, group_cols: Sequence[str], n_steps: int
) -> DataFrame:
    """Compute confusion counts at each step of each grid. A grid is a row with ``group_cols``, ``low`` and ``high``."""
    if n_steps < 2:
        raise ValueError(f"n_steps must be at least 2, not {n_steps}")
    last_step = n_steps - 1

    def cutoff_sql(step: str) -> str:
        return f"if({step} = {last_step}, high, low + {step} * ((high - low) / {last_step}))"

    grids = materialize(grids)
    grid_cols = [quoted(name) for name in grids.columns]
    rows = scored_df.select(*group_cols, "score", "label")
    rows = rows.join(
        broadcast_if_small(grids, grids.count(), _RANGE_ROW_BYTES), list(group_cols)
    )
    binned = with_last_step(
        rows, "step_no", n_steps, lambda step: f"{cutoff_sql(step)} <= score"
    )
    all_steps = grids.selectExpr("*", f"explode(sequence(0, {last_step})) AS step_no")
    counts = (
        binned.unionByName(all_steps, allowMissingColumns=True)
        .groupBy(*grid_cols, "step_no")
        .agg(
            expr("count_if(label = 1) AS frauds"), expr("count_if(label = 0) AS legits")
        )
    )
    grid_window = partition_by(grids.columns)
    cumulative_window = f"{grid_window} ORDER BY step_no DESC ROWS UNBOUNDED PRECEDING"
    return counts.selectExpr(
        *grid_cols,
        "step_no",
        f"{cutoff_sql('step_no')} AS cutoff",
        f"sum(frauds) OVER ({cumulative_window}) AS tp",
        f"sum(legits) OVER ({cumulative_window}) AS fp",
        f"sum(frauds) OVER ({grid_window}) - sum(frauds) OVER ({cumulative_window}) AS fn",
        f"sum(legits) OVER ({grid_window}) - sum(legits) OVER ({cumulative_window}) AS tn",
    )
