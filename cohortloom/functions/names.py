"""Normalise display headers into column names."""

import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

SYMBOLS = str.maketrans({"#": " number ", "%": " percent ", "'": None, '"': None})
WORD_START = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
WORD = re.compile(r"[A-Za-z0-9]+")


@lru_cache(maxsize=4_096)
def snake_case(header: str) -> str:
    """Convert to snake_case: 'Visit #' -> visit_number, 'Prior CTs' -> prior_c_ts, '2nd Reader' -> x2nd_reader."""
    decomposed = unicodedata.normalize("NFKD", header)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    name = "_".join(
        WORD.findall(WORD_START.sub(" ", unaccented.translate(SYMBOLS)))
    ).lower()
    return name if name[:1].isalpha() else f"x{name}"


def clean_names(headers: Iterable[str]) -> list[str]:
    """Convert headers to unique snake_case names. Duplicates get the first unused suffix of _2, _3, ..."""
    last_suffix: dict[str, int] = {}
    for stem in map(snake_case, headers):
        name = stem
        while name in last_suffix:
            last_suffix[stem] += 1
            name = f"{stem}_{last_suffix[stem]}"
        last_suffix[name] = 1
    return list(last_suffix)
