"""Text expressions."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_part(name: str, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at zero-based ``index``, or null if out of range."""
    return F.get(F.split(name, rf"\Q{separator}\E"), index)


def fold_spelling(name: str) -> Column:
    """Normalise text for name matching: trim spaces, lowercase and strip accents."""
    accent_map = _build_accent_map()
    normalised = F.translate(
        F.lower(F.trim(name)), "".join(accent_map), "".join(accent_map.values())
    )
    return F.regexp_replace(normalised, r"\p{M}", "")


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each character whose NFD form is one base character plus combining marks to that base character."""
    accent_map = {}
    for character in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode))):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            accent_map[character] = base
    return accent_map
