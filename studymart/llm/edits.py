"""Exact, unbounded edit distance using a bit-parallel algorithm (Myers, 1999).

Adjacent cells of the dynamic programming matrix differ by at most one, so a whole column is stored as two bit vectors
that mark its positive and negative deltas. Spark's built-in ``levenshtein`` fills the matrix one cell at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from studymart.sources.executors import ship_library


def edit_distance_column(left: Column, right: Column) -> Column:
    """Return the ``edit_distance`` between two text columns, or null if either is null."""
    ship_library(SparkSession.active())

    @F.arrow_udf("int")
    def edit_distance_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [None if None in pair else edit_distance(*pair) for pair in pairs],
            pa.int32(),
        )

    return edit_distance_udf(left, right)


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    shorter, longer = sorted(
        _strip_common_affixes(to_code_points(left), to_code_points(right)), key=len
    )
    chars = shorter.tolist()
    masks = {
        char: int.from_bytes(np.packbits(longer == char, bitorder="little"), "little")
        for char in set(chars)
    }
    all_ones = (1 << len(longer)) - 1
    vert_pos, vert_neg = all_ones, 0
    for char in chars:
        matches = masks[char] | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ((diag_zero | vert_pos) ^ all_ones)) << 1 | 1
        vert_pos = (
            (diag_zero & vert_pos) << 1 | ((horiz_pos | diag_zero) ^ all_ones)
        ) & all_ones
        vert_neg = horiz_pos & diag_zero
    return len(shorter) + vert_pos.bit_count() - (vert_neg & all_ones).bit_count()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = np.append(
            left[:min_length] != right[:min_length], True
        ).argmax()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right
