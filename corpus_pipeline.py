"""From raw documents to token ids for pre-training: filter, deduplicate twice, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage's output is materialized in the shared folder, so losing an executor recomputes at most part of one
stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.llm.corpus import (
    DOCUMENT_COLUMNS,
    select_reference_documents,
    read_labels,
    read_table,
)
from studymart.llm.jobs import PIECE_MODEL, WEIGHT_PATTERN
from studymart.llm.mixing import mix_sources, explode_copies, repeating_weights
from studymart.llm.near_duplicates import drop_near_duplicates
from studymart.llm.pieces import encode_pieces
from studymart.llm.quality import fit_log_ratios, score_quality
from studymart.llm.repeats import remove_repeats, find_repeats
from studymart.llm.vocabularies import resolve_tokenizer_path
from studymart.session import build_session
from studymart.sources.scratch import materialize


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that fail the quality rules, including all those with null or empty text."""
    docs = docs.select(DOCUMENT_COLUMNS)
    log_ratios = fit_log_ratios(
        select_reference_documents(docs, read_labels(spark, sf_dir)), docs
    )
    return score_quality(docs, log_ratios).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, recompute ``n_chars``, and drop documents left empty."""
    deduplicated = remove_repeats(find_repeats(docs.select(DOCUMENT_COLUMNS))).filter(
        "text != ''"
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights of 5, 2, 1 (null last). Each document appears 0-3 times and keeps its id."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return explode_copies(
        mix_sources(docs, repeating_weights(docs, WEIGHT_PATTERN))
    ).select(DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into SentencePiece ``ids``. Null or empty text produces no tokens."""
    encoded = encode_pieces(
        docs.select("doc_id", "lang", "source", "text"),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    return encoded.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder. Input columns beyond the standard five are dropped."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
