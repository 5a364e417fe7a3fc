"""Generator expressions, which Spark evaluates in a separate plan node and which can yield multiple rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated only once per row.

    Predicate pushdown inlines regular expressions into every downstream filter that uses them, but not generators.
    """
    return F.explode(F.array(expr))
