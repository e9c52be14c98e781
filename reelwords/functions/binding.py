"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression each time a higher-order function's lambda references it, which makes
    a linear array scan quadratic. Binding it to a lambda variable reduces each reference to a lookup.
    """
    return transform(array(value), body)[0]
