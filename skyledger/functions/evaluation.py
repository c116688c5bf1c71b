"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through ``value`` so downstream filters don't recompute it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, which would parse a file several times. Generators are never inlined.
    """
    return explode(array(value))
