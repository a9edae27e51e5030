"""Column expressions for small numeric arrays."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, sqrt, zip_with


def array_literal(values: list, data_type: str = "array<double>") -> Column:
    """Create an array literal, sending it to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two arrays."""
    diffs = zip_with(left, right, lambda a, b: a - b)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
