"""Deterministic hash keys, derived from a row's own values so that no key lookups between tables are needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studymart.functions.columns import ColumnOrName, as_column

# Key format: join the parts with this separator, then truncate the MD5 hash to this many hex digits.
SEPARATOR = "|"
KEY_HEX_LENGTH = 16


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Hash the non-null parts into a key. Parts are not trimmed, normalized or escaped, and empty strings are kept."""
    return F.substring(F.md5(F.concat_ws(SEPARATOR, *parts)), 1, KEY_HEX_LENGTH)


def snapshot_key(snapshot_date: ColumnOrName, study_key: ColumnOrName) -> Column:
    """Return the full MD5 hash of the ISO date and the study key, treating null parts as empty strings."""
    parts = (
        F.coalesce(as_column(part).cast("string"), F.lit(""))
        for part in (snapshot_date, study_key)
    )
    return F.md5(F.concat_ws(SEPARATOR, *parts))
