"""Test helpers for building small inputs and inspecting results and query plans."""

import json
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studymart.model.documents import API_RESPONSE_SCHEMA, SHARD_SCHEMA
from studymart.model.tables import LOAD_TIMESTAMP, Table
from studymart.sources.inputs import SCHEMAS

DAY = date(2025, 10, 7)
NEXT_DAY = date(2025, 10, 8)
JUNE = datetime(2025, 6, 30, 0, 4, 11, 204518)
JULY = datetime(2025, 7, 1)
AUGUST = datetime(2025, 8, 18, 23, 59, 59, 999999)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def staged(spark: SparkSession, table: Table, *rows: dict | tuple) -> DataFrame:
    """Create a staging DataFrame from dictionaries or tuples of the table's leading columns. The load timestamp defaults to ``JUNE``."""
    records = (
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    )
    return create_df(
        spark, ({LOAD_TIMESTAMP: JUNE, **row} for row in records), table.schema
    )


def links(spark: SparkSession, table: Table, pairs: Iterable[tuple]) -> DataFrame:
    """Create a link table DataFrame, prepending a synthetic link key to each tuple."""
    return staged(
        spark, table, *((f"link{index}", *pair) for index, pair in enumerate(pairs))
    )


class StubStaging:
    """Staging stub that returns the given tables, and an empty DataFrame for any other table."""

    def __init__(self, spark: SparkSession, tables: dict[Table, DataFrame]):
        self.spark = spark
        self.tables = tables

    def staged(self, table: Table) -> DataFrame:
        return self.tables[table] if table in self.tables else staged(self.spark, table)


def make_document(
    nct_id: str | None, status: str | None = None, sites: Iterable[str] = (), **modules
) -> dict:
    return {
        "identificationModule": {"nctId": nct_id},
        "statusModule": {"overallStatus": status},
        "contactsLocationsModule": {
            "locations": [{"facility": name} for name in sites]
        },
        **modules,
    }


def make_page_body(*documents, token: str | None = None) -> str:
    return json.dumps(
        {
            "studies": [{"protocolSection": section} for section in documents],
            "nextPageToken": token,
        }
    )


def make_response(
    fetch_id: int, page_no: int, body: str | None, day: date = DAY, **fields
) -> dict:
    fetched_at = datetime(day.year, day.month, day.day)
    return {
        "fetch_id": fetch_id,
        "ingest_date": day,
        "page_no": page_no,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
        **fields,
    }


def replies(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, API_RESPONSE_SCHEMA)


def make_shard_rows(*documents, page_no: int = 1, day: date = DAY) -> list[dict]:
    return [
        {
            "ingest_date": day,
            "page_no": page_no,
            "row_in_page": row_index,
            "studies": {"protocolSection": section},
        }
        for row_index, section in enumerate(documents)
    ]


def shards(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, SHARD_SCHEMA)


def with_executor_failure(df: DataFrame) -> DataFrame:
    """Return a version of ``df`` that raises an error on the executors when evaluated."""
    return df.repartition(2).where(
        F.assert_true(F.rand() < 0, "made-up failure").isNull()
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of values if there is a single column."""
    rows = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final adaptive plan once ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the Spark listener events. ``log_dir`` must not already contain an event log."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as log_file:
        return list(map(json.loads, log_file))


def count_queries_scanning_table(events: list[dict], table_name: str) -> int:
    """Count the queries in ``events`` that scan the given Parquet table."""
    sql_start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    return sum(
        f"/{table_name}.parquet" in event["physicalPlanDescription"]
        for event in sql_start_events
    )


def measure_io_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return its total shuffle write, disk spill and output bytes. ``log_dir`` must not already contain an event log."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, log_dir, action)
        if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in task_metrics
    )


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to ignore floating-point noise."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{round(value, 6) + 0.0:.8g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in rows)


def assert_matches_sql(
    columns: list[str], rows: list[tuple], sql: str, data_dir: str
) -> None:
    expected = create_duckdb_connection(data_dir).sql(sql)
    assert columns == expected.columns
    assert to_multiset(rows) == to_multiset(expected.fetchall())
