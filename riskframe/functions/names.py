"""Helpers for sanitizing and deduplicating feature and column names."""

import re
from collections.abc import Iterable, Sequence
from itertools import count

# Characters that are not allowed in persisted column names.
_UNSAFE_CHARS = re.compile(r"[^A-Za-z0-9_]+")


def plain_name(name: str) -> str:
    """Strip all characters except ASCII letters, digits and underscores."""
    return _UNSAFE_CHARS.sub("", name)


def sanitize_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Sanitize names and make them distinct from each other and ``reserved``, ignoring case.

    The first occurrence keeps its name; duplicates get the lowest unused suffix ``_2``, ``_3``...
    """
    sanitized = [plain_name(name) or "_" for name in names]
    used = {name.lower() for name in reserved}
    base_names = {name.lower() for name in sanitized}
    unique_names = []
    for name in sanitized:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                n
                for n in candidates
                if n.lower() not in used and n.lower() not in base_names
            )
        used.add(name.lower())
        unique_names.append(name)
    return unique_names


def suffix_overlapping_names(
    left: Sequence[str], right: Sequence[str], suffixes: tuple[str, str]
) -> tuple[list[str], list[str]]:
    """Return both name lists, appending each side's suffix to the names they share."""
    overlap = set(left) & set(right)
    return (
        [name + suffixes[0] if name in overlap else name for name in left],
        [name + suffixes[1] if name in overlap else name for name in right],
    )
