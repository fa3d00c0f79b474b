"""Column expressions shared by the operators: Unicode strip, script tests and
character n-grams."""

from lexspark.functions.ngrams import char_wb_ngrams
from lexspark.functions.text import (
    KATAKANA_RANGE,
    is_katakana,
    is_katakana_line,
    is_script,
    split_ws,
    strip_ws,
)

__all__ = [
    "KATAKANA_RANGE",
    "char_wb_ngrams",
    "is_katakana",
    "is_katakana_line",
    "is_script",
    "split_ws",
    "strip_ws",
]
