"""Relational table operators: counting, top-k, lookups, membership, flags, unions, profiles.

Size rules for joins: only sides whose size is bounded by a parameter (a top-k result) or by a
fixed list are broadcast explicitly. Every other join is left to adaptive execution, which
broadcasts a side only after measuring it and splits skewed partitions of sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def value_counts(df: DataFrame, cols: str | Sequence[str], name: str = "n", drop_null: bool = True) -> DataFrame:
    """Rows per value of ``cols`` (map-side partial counts, then one shuffle of the partials)."""
    keys = _cols(cols)
    if drop_null:
        df = df.dropna(subset=keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, by: str, k: int, tiebreak: str | Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties to the smaller ``tiebreak`` values.

    Planned as TakeOrderedAndProject: each partition keeps its own k best rows and only those
    reach the final merge, so no full sort or shuffle of the input happens.
    """
    order = [F.col(by).desc()] + [F.col(c).asc_nulls_last() for c in _cols(tiebreak)]
    return df.orderBy(*order).limit(k)


def attach_bounded(small: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left-join a result of bounded size (a top-k) to a dimension of any size.

    An outer join can only broadcast its non-preserved side, so the dimension is first streamed
    through an inner join against the broadcast keys of the bounded side; the few matched rows
    are then broadcast into the left join that keeps every bounded row. The dimension is never
    shuffled or collected, whatever its size. Missing dimension rows give NULL attributes.
    """
    matched = dim.select(key, *cols).join(F.broadcast(small.select(key)), key, "inner")
    return small.join(F.broadcast(matched), key, "left")


def keep_members(df: DataFrame, members: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``members`` (a semi join; duplicates in members do not multiply)."""
    return df.join(members.select(*_cols(on)), _cols(on), "left_semi")


def keep_members_bounded(df: DataFrame, members: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi join against a member list whose size is bounded by a parameter, broadcast."""
    return df.join(F.broadcast(members.select(*_cols(on))), _cols(on), "left_semi")


def flag_totals(df: DataFrame, flags: Sequence[str], weight: Column | None = None,
                label: str = "label", name: str = "total") -> DataFrame:
    """One aggregate pass summing every 0/1 flag column (optionally weighted), unpivoted to rows."""
    w = weight if weight is not None else F.lit(1)
    sums = df.agg(*[
        F.coalesce(F.sum(F.when(F.col(f) == 1, w).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias(f)
        for f in flags
    ])
    return sums.unpivot([], list(flags), label, name)


def flag_names(flags: Sequence[str]) -> Column:
    """Array of the names of the flag columns equal to 1, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in flags]))


def rows_at_min(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the minimum of ``col`` (NULLs ignored); empty when all are NULL.

    The minimum is a one-row aggregate, broadcast into a join, so the input is scanned twice but
    never shuffled.
    """
    lowest = df.agg(F.min(col).alias("_lowest"))
    return df.join(F.broadcast(lowest), F.col(col) == F.col("_lowest"), "inner").drop("_lowest")


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column name with NULL matching NULL; shared keys appear once.

    Output columns are the left columns in order, then the right-only columns in order.
    """
    shared = [c for c in left.columns if c in right.columns]
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in shared else F.col(c) for c in right.columns])
    cond = None
    for c in shared:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    keys = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if how in ("full", "outer", "right")
            else F.col(c) for c in left.columns]
    return joined.select(*keys, *[F.col(c) for c in right.columns if c not in shared])


def labelled_union(frames: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Stack frames by column name, keeping duplicates and tagging each row with its origin."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(label, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str], strict: bool = False) -> Column:
    """Bands: labels[0] below edges[0], labels[i] in [edges[i-1], edges[i]), the last from the top edge.

    With ``strict`` every bound is exclusive, so values equal to an edge fall in no band (NULL).
    NULL values get a NULL band.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c < edges[0], F.lit(labels[0]))
    for lo, hi, lab in zip(edges, list(edges[1:]) + [None], labels[1:]):
        low = (c > lo) if strict else (c >= lo)
        expr = expr.when(low if hi is None else low & (c < hi), F.lit(lab))
    return expr


def ordered_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1.. in ``order``, for results whose size is bounded by a fixed list.

    A global window moves every row to one task, so this is only used after an aggregate whose
    row count is bounded (species, planets, a top-k).
    """
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
