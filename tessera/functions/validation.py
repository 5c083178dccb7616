"""Validator Column functions: grid shape and permutation checks, ISBN-10, password policy.

All are higher-order array expressions evaluated per row inside the JVM; a grid is one row, so
checking it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_FIELD = r"[+-]?[0-9]++"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def grid_status(text: Column | str, rows: int = 9, cols: int = 9) -> Column:
    """'unparseable' if any field (text split on line feeds, then commas) is not an optionally
    signed integer, else 'wrong_size' unless the grid is exactly rows x cols, else 'ok'.

    Both tests are single linear regular-expression matches over the whole text, so no per-field
    arrays are built. Parse errors take priority.
    """
    c = _c(text)
    parseable = "^" + _FIELD + "(?:[,\n]" + _FIELD + ")*+\\z"
    line = "[^,\n]++(?:,[^,\n]++){" + str(cols - 1) + "}"
    sized = "^" + line + "(?:\n" + line + "){" + str(rows - 1) + "}\\z"
    return (F.when(~F.coalesce(c.rlike(parseable), F.lit(False)), F.lit("unparseable"))
            .when(~c.rlike(sized), F.lit("wrong_size"))
            .otherwise(F.lit("ok")))


def grid_values(text: Column | str) -> Column:
    """The values of a well-formed grid, row by row, as one ARRAY<BIGINT> (NULL if one overflows)."""
    return F.split(F.translate(_c(text), "\n", ","), ",").try_cast("array<bigint>")


def is_permutation_grid(values: Column, n: int = 9) -> Column:
    """Every row and every column of an n x n grid holds 1..n exactly once (boxes are not checked).

    Rows: each row slice, sorted, equals 1..n. Columns: once every row is a permutation of 1..n,
    the columns are too exactly when the n*n (column, value) pairs are all distinct. The row tests
    compile to generated code; the pair test is one array pass.
    """
    target = F.array(*[F.lit(v).cast("bigint") for v in range(1, n + 1)])
    rows_ok = None
    for r in range(n):
        term = F.sort_array(F.slice(values, r * n + 1, n)) == target
        rows_ok = term if rows_ok is None else rows_ok & term
    offsets = F.array(*[F.lit((i % n) * 1000).cast("bigint") for i in range(n * n)])
    pairs = F.zip_with(values, offsets, lambda v, o: v + o)
    cols_ok = F.size(F.array_distinct(pairs)) == n * n
    return F.coalesce((F.size(values) == n * n) & rows_ok & cols_ok, F.lit(False))


def isbn10_valid(col: Column | str) -> Column:
    """Hyphens removed: nine ASCII digits then a digit or X (10), with sum of d_i * (11 - i) divisible by 11."""
    s = F.regexp_replace(_c(col), "-", "")
    shape = F.coalesce(s.rlike(r"^[0-9]{9}[0-9X]\z"), F.lit(False))
    digits = F.transform(F.split(s, ""), lambda ch: F.when(ch == "X", F.lit(10)).otherwise(ch.try_cast("int")))
    total = F.aggregate(F.sequence(F.lit(1), F.lit(10)), F.lit(0),
                        lambda acc, i: acc + F.element_at(digits, i) * (F.lit(11) - i))
    return F.when(shape, total % 11 == 0).otherwise(F.lit(False))


def password_ok(col: Column | str, min_len: int = 6, max_len: int = 16, specials: str = "$#@") -> Column:
    """Length min..max with an ASCII digit, lower-case and upper-case letter and one special; NULL is false."""
    c = _c(col)
    special = "[" + "".join("\\" + ch for ch in specials) + "]"
    rule = (F.length(c).between(min_len, max_len) & c.rlike("[0-9]") & c.rlike("[a-z]") & c.rlike("[A-Z]")
            & c.rlike(special))
    return F.coalesce(rule, F.lit(False))
