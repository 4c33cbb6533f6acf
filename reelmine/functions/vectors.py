"""Arithmetic on array<double> columns of a known length.

The expressions are unrolled per dimension because Spark interprets its higher-order array
functions, whereas plain arithmetic stays inside whole-stage code generation. Arguments are column
names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _expand_template(template: str, dims: int) -> list[str]:
    return [template.format(i=i) for i in range(dims)]


def elementwise(template: str, dims: int) -> Column:
    """Build an array by expanding `{i}` in a SQL template. Aggregates work too: `avg(x[{i}])`."""
    return expr(f"array({', '.join(_expand_template(template, dims))})")


def sum_over_dims(template: str, dims: int) -> Column:
    """Expand `{i}` in a SQL template for each dimension and sum the terms."""
    return expr(" + ".join(_expand_template(template, dims)))


def dot(left: str, right: str, dims: int) -> Column:
    """Return the dot product of two vectors."""
    return sum_over_dims(f"{left}[{{i}}] * {right}[{{i}}]", dims)


def squared_distance(left: str, right: str, dims: int) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    diff = f"({left}[{{i}}] - {right}[{{i}}])"
    return sum_over_dims(f"{diff} * {diff}", dims)


def is_finite_vector(vector: str, dims: int) -> Column:
    """Return true if the array has exactly `dims` elements and none is null, NaN or infinite."""
    # Spark orders NaN above every other value, and array_contains never returns false for an array
    # with a null element, so these checks also reject NaN and null.
    return expr(
        f"size({vector}) = {dims} AND array_max({vector}) < float('inf') "
        f"AND NOT array_contains({vector}, float('-inf'))"
    )


def unpack_vector(vector: str, prefix: str, dims: int) -> list[Column]:
    """Return one column per element, named `prefix` followed by the element's index."""
    return [expr(f"{vector}[{i}] AS {prefix}{i}") for i in range(dims)]
