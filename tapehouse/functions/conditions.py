"""Helpers for combining conditions and identifying which ones a row matches."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching conditions in order, or '' if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
