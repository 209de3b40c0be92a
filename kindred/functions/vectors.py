"""SQL expressions over ``ARRAY<DOUBLE>`` columns.

Per-row expressions avoid lambdas where possible, because Spark interprets them instead of using codegen.
"""

from collections.abc import Iterable

# Document vector dimensions, number of clusters in a model, and decimal precision of centroids.
DIMS = 58
CLUSTERS = 10
DECIMALS = 5


def all_finite(vector: str) -> str:
    """Return SQL that checks a vector is non-empty with no null, NaN or infinite values. Never evaluates to null."""
    # array_contains returns null if the array contains a null and no match.
    return (
        f"coalesce(NOT array_contains({vector}, double('NaN'))"
        f" AND array_min({vector}) > double('-Infinity')"
        f" AND array_max({vector}) < double('Infinity'), false)"
    )


def first_non_finite(vector: str) -> str:
    """Return SQL for the zero-based index of the first null, NaN or infinite value, or -1 if there is none."""
    is_finite = (
        f"transform({vector}, x -> coalesce(abs(x) < double('Infinity'), false))"
    )
    return f"CAST(array_position({is_finite}, false) - 1 AS INT)"


def array_expr(values: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(values)})"


def vector_sum(vector: str, dims: int) -> str:
    """Return SQL for an element-wise sum aggregate, using scalar sums for partial aggregation before the shuffle."""
    return array_expr(f"sum({vector}[{dim}])" for dim in range(dims))


def vector_divide(vector: str, divisor: str) -> str:
    """Return SQL that divides a vector by a scalar."""
    return f"transform({vector}, x -> x / {divisor})"


def squared_distance(left: str, right: str, dims: int) -> str:
    """Return SQL for the squared Euclidean distance between two array columns, summed in dimension order."""
    diffs = (f"({left}[{dim}] - {right}[{dim}])" for dim in range(dims))
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def format_vector(vector: str) -> str:
    """Return SQL that formats a vector as space-separated values, independent of locale.

    Values are rounded half away from zero to five decimals.
    """
    formatted = f"format_string('%.{DECIMALS}f', round(x, {DECIMALS}))"
    return f"array_join(transform({vector}, x -> {formatted}), ' ')"
