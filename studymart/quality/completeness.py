"""Column completeness metrics per load.

A field renamed at the source silently becomes null instead of failing the load. It shows here as a drop in fill rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.model.tables import ENTITIES, LOAD_TIMESTAMP, Table
from studymart.model.types import TEXT
from studymart.operators.rows import union_all
from studymart.sources.inputs import Staging


def compute_completeness(staging: Staging) -> DataFrame:
    """Return the fill rate (neither null nor empty) per entity table, load and column, and its load-over-load change.

    Rows are deduplicated first, so replaying part of a load does not affect the rates.
    """
    counts = union_all(
        _count_populated_values(staging.staged(table), table) for table in ENTITIES
    )
    fill_rate = F.col("filled_rows") / F.col("load_rows")
    previous_rate = F.lag(fill_rate).over(
        Window.partitionBy("table_name", "column_name").orderBy(LOAD_TIMESTAMP)
    )
    return counts.withColumns(
        {"filled_share": fill_rate, "share_change": fill_rate - previous_rate}
    )


def _count_populated_values(df: DataFrame, table: Table) -> DataFrame:
    fields = table.schema[1:-1]
    populated_flags = (
        (is_present if field.dataType == TEXT else F.isnotnull)(field.name).alias(
            field.name
        )
        for field in fields
    )
    return (
        df.select(table.key, LOAD_TIMESTAMP, *populated_flags)
        .distinct()
        .groupBy(LOAD_TIMESTAMP)
        .agg(
            F.count("*").alias("load_rows"),
            *(F.count_if(name).alias(name) for name in fields.names)
        )
        .unpivot(
            [LOAD_TIMESTAMP, "load_rows"], fields.names, "column_name", "filled_rows"
        )
        .select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            LOAD_TIMESTAMP,
            "load_rows",
            "filled_rows",
        )
    )
