"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered as one string, recording the span of each trainable turn, and tokenized once with offsets.
Turn spans and token spans are both sorted, so two binary searches find the tokens of each turn. The markers are special
tokens, so no token crosses the boundary of a turn's text and the mask covers exactly that text.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studymart.llm.arrays import mark_run_starts
from studymart.llm.frames import text_or_empty
from studymart.llm.tasks import CHUNK_BYTES, Columns, iter_chunks, map_batches
from studymart.operators.joins import semi_join_keys, anti_join_keys
from studymart.sources.scratch import materialize

PART_CHARS = 1 << 19
_TOKENS_PER_CHUNK = 1 << 18
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_EXAMPLES_SCHEMA = "conv_id long, part long, formatted string, input_ids array<int>, loss_mask array<boolean>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Control strings are these markers, the tokenizer's special tokens and the ``reserved`` markers of other common
    templates. Inside a role or text, each is escaped with a backslash after its first character, and literal
    backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        return [self.turn_start, self.text_start, self.turn_end]


def format_conversations(
    turns: DataFrame,
    tokenizer_path: Path,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build ``formatted``, ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    A conversation of up to ``part_chars`` characters yields one row with ``is_whole`` set and ``part`` 0. A longer one
    is split at turn boundaries and distributed across tasks; concatenating its rows by ``part`` gives the full encoding.

    A null role or text is treated as empty. Rows are sorted by turn (nulls last), role and text, and duplicates are
    retained. Rows with a null ``conv_id`` form one conversation. Other columns are ignored. Markers missing from the
    tokenizer are appended to its vocabulary.
    """
    codec = _broadcast_codec(turns, tokenizer_path, template)
    marker_chars = sum(map(len, template.markers))
    sort_keys = ("conv_id", F.col("turn").asc_nulls_last(), "role")

    def count_turn_chars(turn: dict) -> int:
        return len(turn["role"]) + len(turn["text"]) + marker_chars

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sorted_turns = (
            turn for chunk in iter_chunks(batches, "text") for turn in chunk.to_pylist()
        )
        for (conv_id, first_part), group in groupby(
            sorted_turns, key=itemgetter("conv_id", "first_part")
        ):
            for part, part_turns in enumerate(
                _batch_rows_by_chars(group, count_turn_chars, part_chars), first_part
            ):
                yield {
                    "conv_id": conv_id,
                    "part": part,
                    **codec.value.encode(part_turns),
                }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _iter_column_batches(
            iter_examples(batches), lambda example: len(example["formatted"])
        )

    def encode_partitions(
        df: DataFrame, first_part: Column, is_whole: bool
    ) -> DataFrame:
        ordered = df.sortWithinPartitions(*sort_keys, "text").withColumn(
            "first_part", first_part
        )
        return map_batches(
            ordered.drop("turn"), encode_batches, _EXAMPLES_SCHEMA
        ).withColumn("is_whole", F.lit(is_whole))

    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    rows = rows.withColumn("conversation", F.xxhash64("conv_id"))
    chars = F.sum(F.length("role") + F.length("text") + marker_chars).alias("chars")
    oversized_keys = materialize(
        rows.groupBy("conversation")
        .agg(chars)
        .filter(F.col("chars") > part_chars)
        .drop("chars")
    )
    whole_df = (
        anti_join_keys(rows, oversized_keys).drop("conversation").repartition("conv_id")
    )
    split_df = (
        semi_join_keys(rows, oversized_keys)
        .drop("conversation")
        .repartitionByRange(*sort_keys, F.left("text", F.lit(64)))
    )
    return encode_partitions(whole_df, F.lit(0), True).union(
        encode_partitions(split_df, F.spark_partition_id() * F.lit(1 << 32), False)
    )


def decode_and_summarize(
    examples: DataFrame, tokenizer_path: Path, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the output of ``format_conversations`` and summarize each conversation for comparison with its source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for every turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. The tokenizer must be lossless. Unsplit
    conversations need no shuffle. Hashing is sequential, so the parts of a split conversation stream through one task.
    """
    codec = _broadcast_codec(examples, tokenizer_path, template)

    def iter_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (
            part
            for chunk in iter_chunks(batches, "input_ids", _TOKENS_PER_CHUNK)
            for part in _iter_parts(chunk)
        )
        for conv_id, group in groupby(parts, key=itemgetter(0)):
            yield {
                "conv_id": conv_id,
                **codec.value.summarise(part[1:] for part in group),
            }

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _iter_column_batches(
            iter_summaries(batches), itemgetter("formatted_chars")
        )

    def summarize_partitions(df: DataFrame) -> DataFrame:
        return map_batches(
            df.select("conv_id", "input_ids", "loss_mask"),
            summarize_batches,
            _DIGESTS_SCHEMA,
        )

    colocated_parts = (
        examples.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return summarize_partitions(examples.filter("is_whole")).union(
        summarize_partitions(colocated_parts)
    )


def _batch_rows_by_chars(
    rows: Iterable[dict], count_chars: Callable[[dict], int], max_chars: int
) -> Iterator[list[dict]]:
    """Yield batches of consecutive rows, flushing after the row that takes a batch over ``max_chars``."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += count_chars(row)
        if batch_chars > max_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _iter_column_batches(
    rows: Iterable[dict], count_chars: Callable[[dict], int]
) -> Iterator[Columns]:
    for batch in _batch_rows_by_chars(rows, count_chars, CHUNK_BYTES):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _iter_parts(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    for conv_id, ids, mask in zip(*chunk.columns):
        yield conv_id.as_py(), ids.values.to_numpy(), mask.values.to_numpy(
            zero_copy_only=False
        )


def _broadcast_codec(
    df: DataFrame, tokenizer_path: Path, template: ChatTemplate
) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        _ChatCodec(Path(tokenizer_path).read_text("utf-8"), template)
    )


class _ChatCodec:
    def __init__(self, tokenizer_json: str, template: ChatTemplate):
        self._definition = tokenizer_json
        self._template = template
        if any(
            len(control) < 2 or "\\" in control
            for control in (*template.markers, *template.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.add_special_tokens(self._template.markers)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor may trim whitespace from the offsets, which would leave some tokens without a span.
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        special = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
            if token.special
        )
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in (*special, *self._template.reserved)
        )
        return re.compile("|".join([r"\\", *patterns]))

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile(
            "(.*?)".join(map(re.escape, self._template.markers)), re.DOTALL
        )

    def encode(self, turns: list[dict]) -> dict:
        formatted, spans = self._render(turns)
        encoding = self._tokenizer.encode(formatted, add_special_tokens=False)
        # Materializing all offsets would cost half as much as encoding, so the binary searches fetch them lazily.
        tokens = range(len(encoding))
        get_span = encoding.token_to_chars
        mask, end_token = np.zeros(len(tokens), bool), 0
        for start, end in spans:
            start_token = bisect_right(
                tokens, start, end_token, key=lambda token: get_span(token)[1]
            )
            end_token = bisect_left(
                tokens, end, start_token, key=lambda token: get_span(token)[0]
            )
            mask[start_token:end_token] = True
        return {"formatted": formatted, "input_ids": encoding.ids, "loss_mask": mask}

    def _render(self, turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the character span of each trainable turn's text."""
        template = self._template
        rendered_turns = []
        spans = []
        offset = 0
        for turn in turns:
            role, text = (
                self._needs_backslash.sub(r"\g<0>\\", turn[name])
                for name in ("role", "text")
            )
            header = template.turn_start + role + template.text_start
            if turn["role"] in template.learned_roles:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            rendered_turns.append(header + text + template.turn_end)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def summarise(self, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for ids, mask in parts:
            run_starts = np.flatnonzero(mark_run_starts(mask))
            segments = [
                self._tokenizer.decode(run.tolist(), False)
                for run in np.split(ids, run_starts[1:])
            ]
            formatted = "".join(segments)
            escaped_loss_text = "".join(compress(segments, mask[run_starts]))
            for role, text in self._turn.findall(formatted):
                turns_hash.update(_ESCAPED.sub(r"\1", f"{role}\n{text}\n").encode())
                counts["n_turns"] += 1
            loss_text = _ESCAPED.sub(r"\1", escaped_loss_text)
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(formatted)
        return {
            **counts,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
