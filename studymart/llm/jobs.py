"""Jobs that run the corpus operators on a corpus folder with production settings.

Each job returns one row per document. Where an operator's output is a text or a list of ids, the job reports its length
and digest, so that two runs can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.llm.corpus import select_reference_documents, read_labels, read_table
from studymart.llm.language_model import fit_language_model, score_documents
from studymart.llm.license_templates import BASE_MENTIONS
from studymart.llm.licenses import scan_licenses
from studymart.llm.mixing import mix_sources, repeating_weights
from studymart.llm.near_duplicates import find_near_duplicate_groups
from studymart.llm.pieces import encode_pieces
from studymart.llm.quality import QUALITY_COLUMNS, fit_log_ratios, score_quality
from studymart.llm.repeats import remove_repeats, find_repeats
from studymart.llm.token_files import read_token_files, write_token_files
from studymart.llm.vocabularies import resolve_tokenizer_path
from studymart.sources.folders import output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
FOLDS, HELD_OUT_FOLD = 7, 2
WEIGHT_PATTERN = (5, 2, 1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, and the word positions of the base mentions."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    base_spans = F.filter(
        "spans",
        lambda span: span["name"].isin([template.name for template in BASE_MENTIONS]),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and report each document's offset and checksum."""
    output_dir = output_folder(spark, output)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and report per-document deduplication stats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(find_repeats(docs)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds. ``held_out`` flags the remaining fold."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    scores = score_documents(docs, model).withColumn(
        "train_tokens", F.lit(model.token_count).cast("long")
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 90% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, repeating_weights(docs, WEIGHT_PATTERN))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep/drop decision per document. Labels, if any, select the reference set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    reference_docs = select_reference_documents(docs, read_labels(spark, data_dir))
    return score_quality(docs, fit_log_ratios(reference_docs, docs)).select(
        "doc_id", *QUALITY_COLUMNS
    )
