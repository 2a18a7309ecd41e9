"""Small helpers shared by the expression builders."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if no conditions are given."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, map(isnotnull, column_names))


def recode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map column values to the literals or expressions in ``mapping``. Unmapped values become null."""
    source = as_column(column)
    return coalesce(
        *(when(source.eqNullSafe(old), new) for old, new in mapping.items()), lit(None)
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Records map output column names to literals or expressions."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
