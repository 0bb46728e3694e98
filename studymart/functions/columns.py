"""Helpers for column references and predicates."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studymart.model.types import get_type_at_path

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_present(text: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty. Whitespace counts as present."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def get_nested_field(schema: StructType, path: str, default: Any = None) -> Column:
    """Return the nested field at a dotted path, or ``default`` if any segment is null or missing from ``schema``.

    False, 0 and the empty string are valid values and are never replaced by the default.
    """
    if get_type_at_path(schema, path) is None:
        return F.lit(None).cast("string") if default is None else F.lit(default)
    return F.col(path) if default is None else F.coalesce(F.col(path), F.lit(default))
