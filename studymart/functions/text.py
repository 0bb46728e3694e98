"""Name normalization, so that different spellings of the same name compare as equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from studymart.functions.columns import ColumnOrName

# Map each accented letter in the Latin Unicode blocks to its base letter using NFD decomposition.
_LATIN_LETTERS = map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
_ACCENT_MAP = {
    letter: plain
    for letter in _LATIN_LETTERS
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only letters and decimal digits, in any script."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def normalize_text_unaccented(text: ColumnOrName) -> Column:
    """Apply :func:`normalize_text` and strip accents from Latin letters, whether precomposed or decomposed."""
    return F.translate(
        normalize_text(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
