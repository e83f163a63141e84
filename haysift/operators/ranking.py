"""Ranking metrics for the minority class: ROC and precision-recall curves and the areas under them (AUC).

Every operator takes a table with a finite ``score`` and a 0/1 ``label``, and evaluates each combination of the
``groups`` columns independently, so one job covers every run, fold or merchant. Tied scores share one threshold.

Curves are cumulative counts over all distinct scores, computed using range buckets. AUC depends only on the number
of legitimate rows between consecutive fraud scores, so when the fraud scores are few enough to broadcast, the other
rows are aggregated map-side and never shuffled.

``similar`` is a table that approximates the score distribution of ``scored`` but is cheaper to scan. It is used to
estimate the bucket boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit, struct

from haysift.cluster import BROADCAST_BYTES, materialize
from haysift.functions.rates import CONFUSION_METRICS, rate
from haysift.functions.values import partition_by, quoted
from haysift.operators.ordering import (
    with_running_totals,
    estimate_bucket_boundaries,
    with_last_step,
)
from haysift.operators.tallies import tallied_areas

MAX_BROADCAST_FRAUDS = 1_000_000

_ESTIMATE_STEPS = 2048

_CLASS_COUNTS = {"frauds": "count_if(label = 1)", "legits": "count_if(label = 0)"}
_FLAG_COUNTS = {
    "tp": "count_if(label = 1 AND prediction = 1)",
    "fp": "count_if(label = 0 AND prediction = 1)",
}
_EXACT_PRECISION = "frauds_so_far / (frauds_so_far + legits_so_far)"
_ROC_AUC = "try_divide(sum(legits * (frauds_so_far - frauds / 2)), double(max(frauds_so_far)) * max(legits_so_far))"


def ranking_metrics(
    scored: DataFrame, groups: Sequence[str], similar: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_fraud``, ``n_legit`` and the exact ``roc_auc`` and ``avg_precision`` per group.

    ``roc_auc`` is null unless both classes are present, and ``avg_precision`` is 0 if there are no frauds.
    """
    return _compute_auc_metrics(
        _compute_auc_steps(scored, groups, _CLASS_COUNTS, similar),
        groups,
        _EXACT_PRECISION,
    )


def evaluate(
    scored: DataFrame, groups: Sequence[str], similar: DataFrame | None = None
) -> DataFrame:
    """Compute ``ranking_metrics`` per group, plus the confusion counts and ``CONFUSION_METRICS`` of ``prediction``."""
    steps = _compute_auc_steps(scored, groups, _CLASS_COUNTS | _FLAG_COUNTS, similar)
    flagged_counts = (
        expr(f"coalesce(max({name}_so_far), 0) AS {name}") for name in _FLAG_COUNTS
    )
    return _with_rates(
        _compute_auc_metrics(steps, groups, _EXACT_PRECISION, *flagged_counts)
    )


def evaluate_models(scored: DataFrame, model_col: str) -> DataFrame:
    """Compute the ``evaluate`` metrics for each numeric model ID in ``model_col``.

    Intended for scores that are expensive to compute and too numerous to store. They are read once and retained only
    as aggregated counts (see ``tallies``), regardless of the number of frauds.
    """
    return _with_rates(tallied_areas(scored, model_col))


def roc_curve(
    scored: DataFrame, groups: Sequence[str], similar: DataFrame | None = None
) -> DataFrame:
    """Return one ROC point per distinct score, numbered from 1 by descending score, plus the origin as point 0."""
    groups_sql = [quoted(name) for name in groups]
    point = "struct(points_so_far AS point_no, score AS cutoff, frauds_so_far AS tp, legits_so_far AS fp)"
    origin = "struct(0L AS point_no, double(NULL) AS cutoff, 0L AS tp, 0L AS fp)"
    points = _cumulative_counts_by_score(
        scored, groups, _CLASS_COUNTS | {"points": "max(1)"}, similar
    ).selectExpr(
        *groups_sql,
        "frauds_total",
        "legits_total",
        f"inline(if(points_so_far = 1, array({origin}, {point}), array({point})))",
    )
    rates = (
        "try_divide(tp, frauds_total) AS tpr",
        "try_divide(fp, legits_total) AS fpr",
    )
    return points.selectExpr(*groups_sql, "point_no", "cutoff", "tp", "fp", *rates)


def precision_recall_curve(
    scored: DataFrame, groups: Sequence[str], similar: DataFrame | None = None
) -> DataFrame:
    """Return one precision-recall point per distinct fraud score, numbered from 1 by descending score."""
    steps = _cumulative_counts_by_score(
        scored, groups, _CLASS_COUNTS | {"points": "max(label)"}, similar
    ).where("frauds > 0")
    return steps.selectExpr(
        *map(quoted, groups),
        "points_so_far AS point_no",
        "score AS cutoff",
        "frauds_so_far + legits_so_far AS n_flagged",
        "frauds_so_far AS tp",
        "frauds_so_far / (frauds_so_far + legits_so_far) AS fraud_precision",
        "frauds_so_far / frauds_total AS fraud_recall",
    )


def find_cutoffs_for_budgets(
    scored: DataFrame,
    groups: Sequence[str],
    per_thousand: Sequence[int],
    similar: DataFrame | None = None,
) -> DataFrame:
    """Find the lowest ``cutoff`` within each alert budget per group, along with its precision and recall.

    Each budget in ``per_thousand`` caps the number of flagged rows per 1,000. If the top-scoring rows alone exceed it,
    no rows are flagged and the cutoff and precision are null.
    """
    steps = _cumulative_counts_by_score(scored, groups, _CLASS_COUNTS, similar)
    budget_steps = steps.withColumn("per_thousand", explode(lit(list(per_thousand))))
    in_budget = "FILTER (WHERE 1000 * (frauds_so_far + legits_so_far) <= per_thousand * (frauds_total + legits_total))"
    cutoffs = budget_steps.groupBy(*groups, "per_thousand").agg(
        expr(f"min(score) {in_budget} AS cutoff"),
        expr(
            f"coalesce(max(frauds_so_far + legits_so_far) {in_budget}, 0) AS n_flagged"
        ),
        expr(f"coalesce(max(frauds_so_far) {in_budget}, 0) AS tp"),
        expr("max(frauds_total) AS n_fraud"),
    )
    rates = (
        "try_divide(tp, n_flagged) AS fraud_precision",
        "try_divide(tp, n_fraud) AS fraud_recall",
    )
    return cutoffs.selectExpr("*", *rates).drop("n_fraud")


def downsample_roc_curve(
    curve: DataFrame, groups: Sequence[str], max_points: int = 1000
) -> DataFrame:
    """Downsample each ``roc_curve`` to at most ``max_points`` points, including both endpoints.

    ``tpr + fpr`` increases from 0 to 2 along a curve. That range is split into equal-width segments and the last point
    of each is kept, so a dropped point is within ``2 / (max_points - 1)`` of a retained one in both rates. Groups that
    do not have both classes are excluded.
    """
    segment = expr(f"ceil((tpr + fpr) / 2 * {max_points - 1}) AS stretch")
    downsampled = (
        curve.where("tpr + fpr IS NOT NULL")
        .groupBy(*groups, segment)
        .agg(
            expr("min(cutoff) AS cutoff"),
            expr("max(tpr) AS tpr"),
            expr("max(fpr) AS fpr"),
        )
    )
    point_no = (
        f"row_number() OVER ({partition_by(groups)} ORDER BY stretch) - 1 AS point_no"
    )
    return downsampled.selectExpr(
        *map(quoted, groups), point_no, "cutoff", "tpr", "fpr"
    )


def estimate_ranking_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Approximate ``ranking_metrics`` from a histogram, shuffling only a few thousand counts per group and task.

    Bin edges are the quantiles of each group's fraud scores, and a score equal to an edge gets its own bin. Ordering
    is therefore lost only within bins that hold about 1/2048 of the frauds, regardless of the score scale. This keeps
    ``roc_auc`` within 0.0005 and ``avg_precision`` within 0.004 of the exact values. If there are too many groups to
    broadcast their bin edges, this falls back to the exact computation, which is not affected by group skew.
    """
    probs = ",".join(
        repr(step / _ESTIMATE_STEPS) for step in range(_ESTIMATE_STEPS + 1)
    )
    quantiles = f"percentile_approx(score, cast(split('{probs}', ',') AS array<double>), {8 * _ESTIMATE_STEPS})"
    edges = materialize(
        _compute_fraud_bin_edges(scored, groups, f"array_distinct({quantiles})")
    )
    if (
        edges.selectExpr("coalesce(sum(8L * size(edges) + 64), 0)").first()[0]
        > BROADCAST_BYTES
    ):
        return ranking_metrics(scored, groups)
    steps = _cumulative_counts_by_bin(
        scored, groups, _CLASS_COUNTS, broadcast(edges), _ESTIMATE_STEPS + 1
    )
    # Between two quantiles, assume the average fraud outranks half of the other rows in its bin.
    tp_expr = "frauds_so_far - bin_no % 2 * (frauds - 1) / 2"
    return _compute_auc_metrics(
        steps,
        groups,
        f"({tp_expr}) / ({tp_expr} + legits_so_far - bin_no % 2 * legits / 2)",
    )


def _with_rates(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr("*", "n_fraud - tp AS fn", "n_legit - fp AS tn").select(
        "*", *map(rate, CONFUSION_METRICS)
    )


def _compute_auc_steps(
    scored: DataFrame,
    groups: Sequence[str],
    counts: Mapping[str, str],
    similar: DataFrame | None,
) -> DataFrame:
    n_frauds = scored.where("label = 1").count()
    if n_frauds > MAX_BROADCAST_FRAUDS:
        return _cumulative_counts_by_score(scored, groups, counts, similar)
    edges = broadcast(
        _compute_fraud_bin_edges(scored, groups, "sort_array(collect_set(score + 0D))")
    )
    return _cumulative_counts_by_bin(scored, groups, counts, edges, n_frauds)


def _cumulative_counts_by_score(
    scored: DataFrame,
    groups: Sequence[str],
    counts: Mapping[str, str],
    similar: DataFrame | None,
) -> DataFrame:
    """Aggregate ``counts`` per distinct score and add running totals in descending score order."""
    steps = scored.groupBy(*groups, expr("score + 0D AS score")).agg(
        *_alias_aggregates(counts)
    )
    boundaries = estimate_bucket_boundaries(
        scored if similar is None else similar, "score"
    )
    return with_running_totals(
        steps, groups, "score", list(counts), boundaries, descending=True
    )


def _compute_fraud_bin_edges(
    scored: DataFrame, groups: Sequence[str], sorted_scores_expr: str
) -> DataFrame:
    edges = expr(f"array_prepend({sorted_scores_expr}, double('-inf')) AS edges")
    return scored.where("label = 1").groupBy(_group_key(groups)).agg(edges)


def _cumulative_counts_by_bin(
    scored: DataFrame,
    groups: Sequence[str],
    counts: Mapping[str, str],
    edges: DataFrame,
    max_edges: int,
) -> DataFrame:
    """Aggregate ``counts`` per bin and add running totals in descending bin order.

    Even bins hold scores equal to an edge; odd bins hold scores between that edge and the next.
    """
    joined = scored.select("*", _group_key(groups)).join(edges, "_group", "left")
    indexed = with_last_step(
        joined, "edge_no", max_edges + 1, lambda index: f"get(edges, {index}) <= score"
    )
    bin_no = expr("2 * edge_no + if(get(edges, edge_no) = score, 0, 1) AS bin_no")
    window = (
        f"OVER ({partition_by(groups)} ORDER BY bin_no DESC ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = (f"sum({name}) {window} AS {name}_so_far" for name in counts)
    return (
        indexed.groupBy(*groups, bin_no)
        .agg(*_alias_aggregates(counts))
        .selectExpr("*", *running_totals)
    )


def _group_key(groups: Sequence[str]) -> Column:
    """Build a null-safe struct join key that also works when ``groups`` is empty."""
    return struct(lit(0).alias("_all"), *groups).alias("_group")


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[Column]:
    return [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def _compute_auc_metrics(
    steps: DataFrame, groups: Sequence[str], precision: str, *extra_aggs: Column
) -> DataFrame:
    return steps.groupBy(*groups).agg(
        expr("coalesce(sum(frauds + legits), 0) AS n_rows"),
        expr("coalesce(sum(frauds), 0) AS n_fraud"),
        expr("coalesce(sum(legits), 0) AS n_legit"),
        expr(f"{_ROC_AUC} AS roc_auc"),
        expr(
            f"coalesce(try_divide(sum(frauds * ({precision})), sum(frauds)), 0D) AS avg_precision"
        ),
        *extra_aggs,
    )
