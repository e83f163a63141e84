"""SQL helpers for literals and for detecting missing values, finite values and valid labels.

These helpers return SQL strings rather than Columns: a wide table needs hundreds of expressions, and Spark parses a
single string much faster than it builds a Column one operator at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a SQL double literal for ``value`` with no loss of precision."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return a SQL string literal for ``value``, hex-encoded so no characters need escaping."""
    return f"string(X'{value.encode().hex()}')"


def array_of(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def partition_by(columns: Sequence[str]) -> str:
    """Return a window ``PARTITION BY`` clause, or an empty string if there are no columns."""
    return "PARTITION BY " + ", ".join(map(quoted, columns)) if columns else ""


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point and can therefore contain NaN and negative zero."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> str:
    """Return a predicate matching null and NaN. Infinities and empty strings are not considered missing."""
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if is_floating(field)
        else f"({name} IS NULL)"
    )


def is_finite(*columns: str) -> str:
    """Return a predicate that is true when no column is null, NaN or infinite.

    Spark orders NaN above infinity, so one comparison per column is enough.
    """
    checks = (f"abs(double({quoted(name)})) < double('inf')" for name in columns)
    return f"({' AND '.join(checks) or 'true'})"


def finite_or_null(name: str) -> str:
    """Cast the column to double, replacing NaN and infinities with null."""
    return f"if({is_finite(name)}, double({quoted(name)}), NULL)"


def normalize_floats(field: StructField) -> str:
    """Normalize a floating-point column by replacing NaN with null and -0.0 with 0.0."""
    name = quoted(field.name)
    return f"(nanvl({name}, NULL) + 0F)" if is_floating(field) else name


def is_labelled(label_col: str) -> str:
    """Return a predicate that is true when the label is 0 or 1."""
    return f"{quoted(label_col)} IN (0, 1)"


def class_name(label_col: str) -> str:
    """Map the label to its display name for reports."""
    return f"CASE {quoted(label_col)} WHEN 0 THEN 'Legit' WHEN 1 THEN 'Fraud' ELSE 'Other' END"
