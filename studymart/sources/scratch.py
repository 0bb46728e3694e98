"""Materialization of intermediate results so they survive executor failures."""

from pyspark.sql import DataFrame

from studymart.sources.folders import output_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage like a checkpoint. Downstream steps also get column pruning and accurate size
    statistics, which Spark uses to decide whether to use a broadcast join.
    """
    path = output_folder(df.sparkSession).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
