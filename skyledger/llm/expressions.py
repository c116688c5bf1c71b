"""Column helpers for operators implemented as Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions, but it does bind
    their arguments. Aggregating over an empty array binds the initial value without wrapping it in
    an array.
    """
    empty_array = array().cast("array<int>")
    return aggregate(empty_array, value, lambda acc, _: acc, lambda acc: body(acc))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size.

    The value is sent to the JVM as a single JSON string, which Spark constant-folds.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def hide_literal_from_plan(literal: Column, row_array: Column) -> Column:
    """Keep a large array ``literal`` out of query plan text. ``row_array`` is any array column.

    Spark logs and retains the text of every plan, including literals, but truncates argument lists
    after 24 entries. The padding arguments are always null, which the optimizer cannot infer.
    """
    return coalesce(*[when(size(row_array) < -1, array())] * 25, literal)


def uniform(*values: Column) -> Column:
    """Hash ``values`` to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def clean_text(column: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))
