"""Apply externally defined or trained linear models that are stored as table rows.

A model has ``model_id``, ``is_margin``, ``intercept``, ``cutoff`` and ``terms`` of (feature, center, spread, weight).
Models are compiled into column expressions, so scoring takes one scan with no join and supports streaming DataFrames.
"""

import json
import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from haysift.cluster import collect_bounded
from haysift.functions.values import array_of, double, quoted, text
from haysift.learning.features import FeatureSpec

MAX_TERMS = 100_000

_MODEL_TYPE = "array<struct<model_id: bigint, is_margin: boolean, cutoff: double, margin: double>>"


def score_with_models(
    df: DataFrame, spec: FeatureSpec, models_df: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return one row per scorable row and model, with ``model_id``, ``margin``, ``score`` and two predictions.

    ``prediction`` is 1 for a positive margin. ``tuned_prediction`` is 1 for a score at or above the model's cut-off,
    and falls back to ``prediction`` if there is no cut-off. Terms with an unknown feature or a non-finite field are
    ignored, and a spread of 0 is treated as 1. Raises an error if there are more than ``max_terms`` terms in total.
    """
    terms_df = models_df.selectExpr(
        "model_id", "is_margin", "intercept", "cutoff", "inline_outer(terms)"
    )
    terms_by_model: dict[int, list[Row]] = {}
    for term in collect_bounded(terms_df, max_terms, "terms in the stored models"):
        terms_by_model.setdefault(term.model_id, []).append(term)
    models_sql = array_of(
        _build_model_sql(terms_by_model[model_id], spec)
        for model_id in sorted(terms_by_model)
    )
    return (
        spec.scorable(df)
        .selectExpr("*", f"inline(cast({models_sql} AS {_MODEL_TYPE}))")
        .selectExpr(
            "*",
            "if(is_margin, margin, 1 / (1 + exp(-margin))) AS score",
            "int(margin > 0) AS prediction",
        )
        .withColumn(
            "tuned_prediction", expr("coalesce(int(score >= cutoff), prediction)")
        )
        .drop("is_margin", "cutoff")
    )


def _build_model_sql(terms: list[Row], spec: FeatureSpec) -> str:
    model = terms[0]
    # Sort the terms so the floating-point sum is deterministic regardless of storage order.
    valid_terms = sorted(filter(_is_valid_term, terms))
    summands = [double(model.intercept)]
    terms_by_column = {}
    for term in valid_terms:
        if term.feature in spec.numeric:
            scaled_sql = f"({quoted(term.feature)} - {double(term.center)}) / {double(term.spread or 1)}"
            summands.append(f"{double(term.weight)} * {scaled_sql}")
        elif column := next(
            (name for name in spec.categorical if term.feature.startswith(f"{name}_")),
            None,
        ):
            terms_by_column.setdefault(column, []).append(term)
    summands += (
        _build_category_sql(column, column_terms)
        for column, column_terms in terms_by_column.items()
    )
    cutoff_sql = "double(NULL)" if model.cutoff is None else double(model.cutoff)
    return f"struct({model.model_id}L, {model.is_margin}, {cutoff_sql}, {_build_balanced_sum(summands)})"


def _is_valid_term(term: Row) -> bool:
    numeric_fields = term.center, term.spread, term.weight
    return term.feature is not None and all(
        value is not None and math.isfinite(value) for value in numeric_fields
    )


def _build_category_sql(column: str, terms: list[Row]) -> str:
    """Build a map lookup for the sum of a column's one-hot terms: one constant per known level, plus a default."""
    baseline, deltas = Fraction(0), Counter()
    for term in terms:
        when_zero, when_one = (
            Fraction(term.weight * (value - term.center) / (term.spread or 1))
            for value in (0, 1)
        )
        baseline += when_zero
        deltas[term.feature.removeprefix(f"{column}_")] += when_one - when_zero
    lookup_json = text(
        json.dumps({level: float(baseline + delta) for level, delta in deltas.items()})
    )
    return f"coalesce(from_json({lookup_json}, 'map<string, double>')[string({quoted(column)})], {double(baseline)})"


def _build_balanced_sum(summands: list[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the nesting depth within Spark's parser limits."""
    mid = len(summands) // 2
    return (
        f"({_build_balanced_sum(summands[:mid])} + {_build_balanced_sum(summands[mid:])})"
        if mid
        else summands[0]
    )
