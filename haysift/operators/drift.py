"""Measure per-column data drift between a new batch and a model's training data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haysift.functions.values import array_of, finite_or_null, text


def magnitude_bin_sql(column: str, bins_per_decade: int = 4) -> str:
    """Return SQL that bins a long-tailed column on a signed log scale. Non-finite values map to null."""
    value = finite_or_null(column)
    return f"bigint(sign({value})) * (1 + floor({bins_per_decade} * log10(1 + abs({value}))))"


def compute_population_stability(
    baseline_df: DataFrame, batch_df: DataFrame, bin_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute the population stability index (PSI), returning one row per ``column_name`` in ``bin_exprs``.

    ``bin_exprs`` maps each column name to its SQL binning expression. Null is treated as a bin of its own.

    ``stability_index`` is the sum over bins of ``(p - q) * ln(p / q)``, where ``p`` and ``q`` are the bin's proportions
    in the two tables after smoothing each count by 0.5. By convention, a value above 0.25 indicates drift.
    ``unseen_share`` is the fraction of the batch in bins absent from the baseline. The index is null if one table is
    empty, and no rows are returned if both are. Each table is scanned once, and only per-bin counts are shuffled.
    """
    bin_structs = array_of(
        f"struct({text(name)} AS column_name, string({expr}) AS bin)"
        for name, expr in bin_exprs.items()
    )
    baseline_bins = baseline_df.selectExpr("false AS is_new", f"inline({bin_structs})")
    batch_bins = batch_df.selectExpr("true AS is_new", f"inline({bin_structs})")
    per_bin = baseline_bins.union(batch_bins).groupBy("column_name", "bin")
    counts = per_bin.agg(
        F.expr("count_if(NOT is_new) AS n_old"), F.expr("count_if(is_new) AS n_new")
    )

    def mean_log_ratio_sql(count_col: str) -> str:
        # Table sizes cancel out in the difference of these means, so the per-bin ratios need no normalisation.
        return f"sum(({count_col} + 0.5D) * ln((n_old + 0.5D) / (n_new + 0.5D))) / sum({count_col} + 0.5D)"

    psi_sql = (
        f"greatest({mean_log_ratio_sql('n_old')} - {mean_log_ratio_sql('n_new')}, 0)"
    )
    return counts.groupBy("column_name").agg(
        F.expr("sum(n_old) AS n_baseline"),
        F.expr("sum(n_new) AS n_batch"),
        F.expr(
            f"if(sum(n_old) > 0 AND sum(n_new) > 0, {psi_sql}, NULL) AS stability_index"
        ),
        F.expr("try_divide(sum(if(n_old = 0, n_new, 0)), sum(n_new)) AS unseen_share"),
    )
