"""Change detection between daily snapshots of the landed documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.columns import is_distinct_from, is_present
from studymart.model.documents import DOCUMENT_SCHEMA, ID_PATH, PROTOCOL_PATH
from studymart.operators.rows import distinct_days, first_per_key

_MODULES = sorted(DOCUMENT_SCHEMA.names)


def diff_daily_snapshots(shards_df: DataFrame) -> DataFrame:
    """Return the studies added, removed or changed on each ingest date relative to the previous ingest date.

    ``went_back`` flags a document whose last update date is earlier than in the previous snapshot.
    """
    ingest_dates = F.lit(distinct_days(shards_df, "ingest_date")).cast("array<date>")
    day_index = F.col("day")
    window = Window.partitionBy("nct_id").orderBy(day_index)
    documents_df = _compute_daily_digests(shards_df, ingest_dates).withColumns(
        {
            "before": F.when(
                F.lag(day_index).over(window) == day_index - 1,
                F.lag(F.struct("updated", "digests")).over(window),
            ),
            "gone_next_day": is_distinct_from(
                F.lead(day_index).over(window), day_index + 1
            )
            & (day_index < F.array_size(ingest_dates)),
        }
    )

    def build_change(
        change_day_index: Column,
        change_type: str,
        modules: Column,
        is_regression: Column,
    ) -> Column:
        return F.struct(
            F.element_at(ingest_dates, change_day_index).alias("ingest_date"),
            "nct_id",
            F.lit(change_type).alias("change_type"),
            modules.alias("changed_modules"),
            is_regression.alias("went_back"),
        )

    changed_modules = F.filter(
        F.lit(_MODULES),
        lambda _, index: F.col("digests")[index] != F.col("before.digests")[index],
    )
    is_older = (F.col("updated") < F.col("before.updated")).eqNullSafe(True)
    no_details = (F.lit(None).cast("string"), F.lit(False))
    changes = F.array(
        F.when(
            F.isnull("before") & (day_index > 1),
            build_change(day_index, "added", *no_details),
        ),
        F.when(
            F.expr("digests != before.digests"),
            build_change(
                day_index, "changed", F.array_join(changed_modules, ","), is_older
            ),
        ),
        F.when(
            F.col("gone_next_day"), build_change(day_index + 1, "removed", *no_details)
        ),
    )
    return documents_df.select(F.inline(F.array_compact(changes)))


def _compute_daily_digests(shards_df: DataFrame, ingest_dates: Column) -> DataFrame:
    """Hash each module and deduplicate to the first record per study and ``day``, a 1-based ingest date index.

    Digests are computed during the scan, so the full documents are never shuffled.
    """
    # Wrap the module in a struct so a null module and a module with all-null fields serialize to different JSON.
    digests = F.array(
        *(
            F.unhex(F.md5(F.to_json(F.struct(f"{PROTOCOL_PATH}.{name}"))))
            for name in _MODULES
        )
    )
    digests_df = shards_df.select(
        F.array_position(ingest_dates, F.col("ingest_date")).cast("int").alias("day"),
        "page_no",
        "row_in_page",
        F.col(f"{PROTOCOL_PATH}.{ID_PATH}").alias("nct_id"),
        F.col(f"{PROTOCOL_PATH}.statusModule.lastUpdatePostDateStruct.date").alias(
            "updated"
        ),
        digests.alias("digests"),
    )
    return first_per_key(
        digests_df.filter(is_present("nct_id")),
        ["day", "nct_id"],
        ["page_no", "row_in_page"],
    )
