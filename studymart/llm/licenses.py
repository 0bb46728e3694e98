"""Detect license text in documents by n-gram matching and diagonal voting, using only built-in Spark functions.

Word n-grams are hashed and joined to the templates' n-grams. Hits from the same match share a diagonal, defined as
*document position minus template position*. An inserted or deleted word shifts later hits to an adjacent diagonal, so
nearby diagonals are merged into bands. A band with enough votes is then verified by the word-level edit distance
between its span and the template. Each text is tokenized once. Only hits and word counts are materialized and
shuffled, never full texts.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studymart.llm.frames import text_or_empty
from studymart.llm.license_templates import TEMPLATES, Template
from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually because Java's
# regex engine looks up single characters in a table, but tests ranges through a much slower chain of calls.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
NGRAM_SIZE = 3
# Each distinct template word is encoded as one character, starting at this code point. All other words become "?".
_FIRST_WORD_CODE_POINT = 0x100
# Sentinel appended to each text, so its position equals the word count. It never occurs in a template.
_END_TOKEN = ""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = NGRAM_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` matching a template, in text order, for each row of ``docs``.

    A span has zero-based ``first_word`` and ``last_word``, the template's ``name`` and ``label``, and a ``similarity``
    of 1 minus the edits per template word. Matching ignores ASCII case and punctuation.

    Null or empty text has no words and no spans. Rows with a null or duplicate id each get the result for their own
    text, and other columns are ignored. The templates are broadcast; each needs at least ``gram_words`` words.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, gram_words)
    words = F.array_append(_words(text_or_empty(), templates), _END_TOKEN)
    tokenized = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("document"), words.alias("words")
    )
    hits = materialize(_match_template_ngrams(tokenized, templates_df, gram_words))
    diagonals = _count_diagonal_votes(hits.filter("template IS NOT NULL"))
    spans = _verify_candidates(
        _merge_adjacent_diagonals(diagonals), templates_df, gram_words
    )
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    word_counts = hits.filter("template IS NULL").selectExpr(
        "doc_id", "document", "bigint(position) AS n_words"
    )
    scanned = skew_join(word_counts, spans_by_doc, "document", "left")
    return scanned.select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _words(text: Column, templates: Sequence[Template]) -> Column:
    """Tokenize ``text`` into words, lowercasing A-Z.

    If all templates are ASCII, the cheaper ``lower`` is safe to use, although it also lowercases non-ASCII letters.
    """
    if all(template.text.isascii() for template in templates):
        # Mask the Kelvin sign, the only non-ASCII character that lowercases to plain ASCII.
        # The collation makes the result independent of the system locale.
        masked = F.replace(
            text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
        )
        lowercased = F.collate(F.lower(F.collate(masked, "UNICODE")), "UTF8_BINARY")
    else:
        lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    def build_row(template_id: int, template: Template) -> Column:
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if len(words) < gram_words:
            raise ValueError(
                f"The template {template.name} has fewer than {gram_words} words"
            )
        word_to_char = {
            word: chr(_FIRST_WORD_CODE_POINT + index)
            for index, word in enumerate(dict.fromkeys(words))
        }
        return F.struct(
            F.lit(template_id).alias("template"),
            F.lit(template.name).alias("name"),
            F.lit(template.label).alias("label"),
            F.split(F.lit(" ".join(words)), " ").alias("words"),
            F.lit(int(template.tolerance * len(words))).alias("max_edits"),
            F.str_to_map(F.lit(",".join(map(":".join, word_to_char.items())))).alias(
                "letters"
            ),
            F.lit("".join(map(word_to_char.get, words))).alias("spelling"),
        )

    rows = F.array(
        *(
            build_row(template_id, template)
            for template_id, template in enumerate(templates)
        )
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _explode_ngrams(df: DataFrame, gram_words: int) -> DataFrame:
    """Return one row per word with its ``position``, n-gram hash (``gram``) and preceding word (``before``)."""
    # posexplode_outer keeps Spark from tokenizing each text a second time to filter out empty arrays.
    exploded = df.select("*", F.posexplode_outer("words").alias("position", "word"))
    next_words = (
        F.get("words", F.col("position") + offset) for offset in range(1, gram_words)
    )
    return exploded.withColumns(
        {
            "gram": F.xxhash64("word", *next_words),
            "before": F.expr("get(words, position - 1)"),
        }
    )


def _match_template_ngrams(
    docs: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Return the n-grams that match a template, plus one end-of-text row per document with a null ``template``.

    The first of each run of consecutive hits stores the words needed for verification in ``context``.
    """
    template_ngrams = _explode_ngrams(templates_df, gram_words).selectExpr(
        "gram",
        "template",
        "max_edits",
        "position AS offset",
        "before AS expected_before",
        "size(words) - position + max_edits AS reach",
    )
    template_ngrams = template_ngrams.filter(
        F.col("reach") - F.col("max_edits") >= gram_words
    )
    doc_ngrams = _explode_ngrams(docs, gram_words).join(
        F.broadcast(template_ngrams), "gram", "left"
    )
    return doc_ngrams.filter(
        F.isnotnull("template") | (F.col("word") == _END_TOKEN)
    ).selectExpr(
        "doc_id",
        "document",
        "template",
        "max_edits",
        "position",
        "position - offset AS diagonal",
        "if(before = expected_before, NULL, slice(words, position + 1, reach)) AS context",
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    return hits.groupBy("document", "template", "max_edits", "diagonal").agg(
        F.size(F.collect_set("position")).alias("votes"),
        F.min("position").alias("first_hit"),
        F.max("position").alias("last_hit"),
        F.min_by("context", "position").alias("context"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return banded.groupBy("document", "template", "band").agg(
        F.sum("votes").alias("votes"),
        F.min("first_hit").alias("first_hit"),
        F.max("last_hit").alias("last_hit"),
        F.min_by("context", "first_hit").alias("context"),
    )


def _verify_candidates(
    bands: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Filter bands by vote count, then verify them by word-level edit distance.

    An edit affects at most ``gram_words`` n-grams, so a band missing more votes than that per allowed edit is no match.
    """
    template_length = F.size("words")
    last_word = F.col("last_hit") + gram_words - 1
    has_enough_votes = F.col(
        "votes"
    ) >= template_length - gram_words + 1 - gram_words * F.col("max_edits")
    span_words = F.slice("context", 1, last_word - F.col("first_hit") + 1)
    encoded_span = F.array_join(
        F.transform(span_words, lambda word: F.try_element_at("letters", word)), "", "?"
    )
    candidates = bands.join(F.broadcast(templates_df), "template").filter(
        has_enough_votes
    )
    verified = candidates.withColumn(
        "edits", F.levenshtein(encoded_span, "spelling")
    ).filter("edits <= max_edits")
    span = F.struct(
        F.col("first_hit").cast("long").alias("first_word"),
        last_word.cast("long").alias("last_word"),
        "name",
        "label",
        (1 - F.col("edits") / template_length).alias("similarity"),
    )
    return verified.select("document", span.alias("span"))
