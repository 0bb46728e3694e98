"""Read a corpus folder: ``documents``, ``labels`` and ``conversations``, each a ``<name>.parquet`` file or folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from studymart.llm.frames import look_up
from studymart.llm.quality import filter_clean_documents
from studymart.sources.folders import Folder

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, or return an empty DataFrame if it does not exist."""
    if (Folder(spark, data_dir) / "labels.parquet").exists():
        return read_table(spark, data_dir, "labels")
    return spark.sql("SELECT 0L AS doc_id, 0 AS quality, 0 AS toxic LIMIT 0")


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one high-quality, non-toxic label. Labels containing nulls do not qualify."""
    trusted_ids = labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    return look_up(docs.select("doc_id", "text"), trusted_ids, "doc_id", "left_semi")


def select_reference_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the trusted documents as the quality reference, falling back to the clean documents if there are none.

    With an empty reference set every likelihood ratio would be 1, so the ratio would never reject a document.
    """
    trusted = filter_trusted_documents(docs, labels)
    if not trusted.isEmpty():
        return trusted
    log.warning(
        "No label vouches for any document, so those that pass the plain rules with few symbols are the target"
    )
    return filter_clean_documents(docs)
