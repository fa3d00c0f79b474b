"""Text predicates and cleaning as JVM-side column expressions.

White space follows Python's ``str.isspace``: Unicode white space plus the
separators U+001C to U+001F. Java's ``(?U)\\s`` covers the first part, so the
class ``[\\s\\x1c-\\x1f]`` under ``(?U)`` gives the same set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Katakana block, U+30A0 to U+30FF; it includes the middle dot U+30FB and
# the long-vowel mark U+30FC.
KATAKANA_RANGE = "゠-ヿ"

_WS = r"\s\x1c-\x1f"
_STRIP = rf"(?U)^[{_WS}]+|[{_WS}]+\z"
_SPLIT = rf"(?U)[{_WS}]+"
_TOKEN = rf"(?U)[^{_WS}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode sense, plus U+001C-U+001F)."""
    return F.regexp_replace(_col(c), _STRIP, "")


def split_ws(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(c), F.lit(_TOKEN), 0)


def is_script(c: str | Column, char_class: str = KATAKANA_RANGE) -> Column:
    """True when the string is non-empty and every character is in ``char_class``.

    ``char_class`` is the body of a regex character class, e.g. ``\\u30a0-\\u30ff``
    or ``\\p{L}``. Null input gives false.
    """
    return F.coalesce(_col(c).rlike(rf"^[{char_class}]+\z"), F.lit(False))


def is_katakana(c: str | Column) -> Column:
    """Non-empty and wholly in U+30A0-U+30FF, as written."""
    return is_script(c, KATAKANA_RANGE)


def is_katakana_line(c: str | Column, char_class: str = KATAKANA_RANGE) -> Column:
    """Like :func:`is_script`, but one trailing LF is allowed, as a line read
    from a prompt or file may keep it. A CR or any other character fails."""
    return F.coalesce(_col(c).rlike(rf"(?d)^[{char_class}]+$"), F.lit(False))
