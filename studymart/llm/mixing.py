"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document. The remaining 0.4 is sampled
with unequal inclusion probabilities: documents whose probability reaches 1 are selected with certainty, and the rest
are ranked by their random odds divided by their inclusion odds. The sample size is the sum of the probabilities.

To avoid sorting an entire source, ranking values are bucketed into histogram cells. Only the cell containing the sample
cutoff is sorted, and the cutoff is then applied to each document. Per-source statistics stay in DataFrames, so this
scales to high-cardinality sources such as the hosts of a web crawl.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.llm.frames import (
    look_up,
    unpack_columns,
    text_or_empty,
    with_start_offsets,
    pack_columns,
)
from studymart.operators.rows import union_all
from studymart.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANKING_CELLS = 1 << 14

Weights = Mapping[str | None, float] | DataFrame
_JoinFn = Callable[..., DataFrame]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (``size``), ``source_size``, ``target`` and number of ``copies`` in the mix.

    The word budget, ``share`` of all words, is allocated by ``weights``, a mapping or a DataFrame of ``source`` and
    ``weight``; see ``compute_capped_targets``. Inclusion probabilities are proportional to ``size ** length_bias``:
    0 samples uniformly, and 1 samples proportionally to size.

    A fixed sample size can miss a small source's target widely. If the relative error exceeds ``tolerance``, the
    sample is extended or truncated in ranking order, to within half a document of that margin.

    The random draw depends only on ``seed``, ``doc_id`` and ``text``, so reruns are deterministic and duplicate rows
    get the same result. A null ``source`` is treated as a regular source. A source with no weight gets no copies, and
    one with multiple weights uses the maximum. Sources are compared by 64-bit hash. A null or empty text has size 0
    and gets only the full copies.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(1 << 52)
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    packed = pack_columns(docs, source=_source_key(), size=word_count, uniform=uniform)
    doc_stats = materialize(packed.drop("row"))
    sources = materialize(_join_source_weights(doc_stats, weights))
    join_fn = partial(look_up, key="source", entries=sources.count())

    quotas = _compute_quotas(compute_capped_targets(sources, share, max_copies))
    sampling_params = materialize(
        join_fn(
            quotas,
            _compute_probability_scales(doc_stats, quotas, length_bias, join_fn),
            how="left",
        )
    )
    ranked = _with_pareto_ranking(
        join_fn(doc_stats, sampling_params), length_bias
    ).filter("ranking IS NOT NULL")
    cutoffs = materialize(
        join_fn(
            sampling_params, _compute_cutoffs(ranked, tolerance, join_fn), how="left"
        )
    )

    ranked_docs = _with_pareto_ranking(join_fn(packed, cutoffs), length_bias)
    copies = F.expr(
        "whole_copies + if(cell < last_cell OR ranking <= last_ranking, 1, 0)"
    )
    return unpack_columns(
        ranked_docs.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    packed = pack_columns(mixed, copies=F.col("copies")).filter("copies > 0")
    return unpack_columns(
        packed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))),
        "copy",
    )


def repeating_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``weights``, in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = (
        docs.select(F.col("source").cast("string")).distinct().repartitionByRange(order)
    )
    indexed = with_start_offsets(
        materialize(sources.withColumn("part", F.spark_partition_id())), F.lit(1), order
    )
    weight_idx = (F.col("start") % len(weights)).cast("int")
    return indexed.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def compute_capped_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` to each source by allocating ``share`` of the total ``source_size`` according to ``weight``.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight until none
    exceeds its cap. Each iteration runs one aggregation and caps every source that has reached its limit.
    """
    cap = max_copies * F.col("source_size")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    allocation, prev_capped_count = F.lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        totals = sources.agg(
            F.count_if(weight < 0).alias("negative"),
            F.count_if(is_capped).alias("capped"),
            (
                share * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words_left"),
            # Sum as decimal for determinism: floating-point sums depend on row order.
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).alias(
                "weight_left"
            ),
        ).first()
        if totals.negative:
            raise ValueError("Weights must not be negative")
        if totals.capped <= prev_capped_count or not totals.weight_left:
            return sources.withColumn("target", F.least(allocation, cap.cast("double")))
        allocation = totals.words_left * weight / float(totals.weight_left)
        prev_capped_count = totals.capped


def _source_key() -> Column:
    """Hash ``source`` into a fixed-width, null-safe key for joins and grouping."""
    return F.xxhash64(F.col("source").cast("string"))


def _join_source_weights(doc_stats: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = doc_stats.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    combined = union_all(
        [
            doc_stats.select("source", "size"),
            weights.select(_source_key().alias("source"), "weight"),
        ]
    )
    totals = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )
    return totals.filter("source_size IS NOT NULL")


def _compute_quotas(targets: DataFrame) -> DataFrame:
    """Split each source's target into ``whole_copies`` and the remaining words to sample (``wanted``)."""
    size = F.greatest("source_size", F.lit(1))
    remainder = F.col("target") % size
    whole_copies = F.round((F.col("target") - remainder) / size).cast("int")
    return targets.select(
        "source",
        "source_size",
        "target",
        whole_copies.alias("whole_copies"),
        remainder.alias("wanted"),
    )


def _compute_probability_scales(
    doc_stats: DataFrame, quotas: DataFrame, length_bias: float, join_fn: _JoinFn
) -> DataFrame:
    """Find the ``scale`` at which probabilities ``min(1, scale * size ** length_bias)`` yield ``wanted`` words.

    Assuming that all documents above a given size have probability 1 gives a lower bound. The largest bound is exact.
    """
    by_size = (
        doc_stats.filter("size > 0")
        .groupBy("source", "size")
        .agg(F.sum("size").alias("words"))
    )
    size_window = Window.partitionBy("source").orderBy("size")
    larger_doc_words = F.col("source_size") - F.sum("words").over(size_window)
    bound = (F.col("wanted") - larger_doc_words) / F.sum(
        F.col("words") * F.pow("size", length_bias)
    ).over(size_window)
    bounds = join_fn(by_size, quotas.filter("wanted > 0")).withColumn("bound", bound)
    return bounds.groupBy("source").agg(F.max("bound").alias("scale"))


def _with_pareto_ranking(df: DataFrame, length_bias: float) -> DataFrame:
    """Add the Pareto ``ranking`` and its histogram ``cell``. Both are 0 at probability 1 and null at probability 0."""
    uncapped = F.col("scale") * F.pow("size", length_bias)
    probability = F.when(
        (F.col("size") > 0) & (uncapped > 0), F.least(uncapped, F.lit(1.0))
    )
    with_probability = df.withColumn("probability", probability)
    ranked = with_probability.withColumn(
        "ranking", F.expr("uniform / (1 - uniform) * (1 - probability) / probability")
    )
    return ranked.withColumn(
        "cell", F.floor((1 - 1 / (1 + F.col("ranking"))) * RANKING_CELLS)
    )


def _compute_cutoffs(
    ranked: DataFrame, tolerance: float, join_fn: _JoinFn
) -> DataFrame:
    """Return each source's sample cutoff: the ``last_cell`` reached and the ``last_ranking`` selected within it."""

    def in_sample(doc_count: Column, word_count: Column) -> Column:
        margin = tolerance * F.col("target")
        return word_count <= F.col("wanted") + F.when(
            doc_count <= F.col("sample_size"), margin
        ).otherwise(-margin)

    def exclusive_cumsum(value_col: str, order_col: str) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col(value_col)

    agg_exprs = (F.count("*").alias("documents"), F.sum("size").alias("words"))
    expected = F.sum(F.col("probability").cast("decimal(18, 15)")).alias("expected")
    histogram = ranked.groupBy("source", "target", "wanted", "cell").agg(
        *agg_exprs, expected
    )
    histogram = histogram.select(
        "source",
        "target",
        "wanted",
        "cell",
        F.round(F.sum("expected").over(Window.partitionBy("source")))
        .cast("long")
        .alias("sample_size"),
        exclusive_cumsum("documents", "cell").alias("documents_before"),
        exclusive_cumsum("words", "cell").alias("words_before"),
    )
    sampled_cells = histogram.filter(
        in_sample(F.col("documents_before"), F.col("words_before"))
    )
    cutoff_cells = (
        sampled_cells.groupBy("source")
        .agg(F.max_by(F.struct("*"), "cell").alias("last"))
        .select("last.*")
    )
    cutoff_cells = materialize(cutoff_cells)

    cutoff_cell_docs = join_fn(
        ranked, cutoff_cells, key=["source", "cell"], how="left_semi"
    )
    by_ranking = cutoff_cell_docs.groupBy("source", "ranking").agg(*agg_exprs)
    midpoints = (
        F.col(f"{name}_before") + exclusive_cumsum(name, "ranking") + F.col(name) / 2
        for name in ("documents", "words")
    )
    candidates = join_fn(by_ranking, cutoff_cells).withColumn(
        "taken", F.when(in_sample(*midpoints), F.col("ranking"))
    )
    return candidates.groupBy("source").agg(
        F.max("cell").alias("last_cell"), F.max("taken").alias("last_ranking")
    )
