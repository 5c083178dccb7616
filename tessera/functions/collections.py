"""Array and map Column helpers built on Spark's higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def filter_map_first_last(arr: Column | str) -> Column:
    """Whether the first and last elements are equal; NULL for an empty or NULL array."""
    a = _c(arr)
    return F.when(F.size(a) > 0, F.try_element_at(a, F.lit(1)) == F.try_element_at(a, F.lit(-1)))


def array_dedupe(arr: Column | str) -> Column:
    """Remove repeated elements, keeping the first occurrence of each in order."""
    return F.array_distinct(_c(arr))


def array_select(arr: Column | str, predicate, fn=None) -> Column:
    """Keep the elements matching ``predicate`` and optionally map them with ``fn``."""
    kept = F.filter(_c(arr), predicate)
    return F.transform(kept, fn) if fn is not None else kept


def map_merge(*maps: Column) -> Column:
    """Merge maps left to right, later values winning on shared keys (``map_concat`` alone would fail)."""
    out = maps[0]
    for m in maps[1:]:
        later = m
        kept = F.map_filter(out, lambda k, v: ~F.map_contains_key(later, k))
        out = F.map_concat(kept, later)
    return out


def map_get(m: Column | str, key: Column | str, lower_key: bool = False) -> Column:
    """The value under ``key`` (optionally lower-cased first), NULL when the key is absent."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(_c(m), F.lower(k) if lower_key else k)


def map_select(m: Column | str, predicate) -> Column:
    """Entries passing ``predicate(key, value)`` as an array of (key, value) structs sorted by key."""
    return F.array_sort(F.map_entries(F.map_filter(_c(m), predicate)))
