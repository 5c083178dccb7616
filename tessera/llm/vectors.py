"""Reading embedding columns as fixed-length binary rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package


def vector_rows(table: DataFrame, key: str, vector: str, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Rows (tile, node, payload): number of components, key and the bytes of the changed vector.

    ``change`` gets a matrix of doubles and returns one of the same shape; its rows that hold NaN are
    left out, as are rows without key and vectors that are null, empty or hold null or non-finite
    components.
    """
    ship_package(table.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.values.to_numpy(zero_copy_only=False).astype(float)  # null components turn into NaN
            starts = lists.offsets.to_numpy()[:-1]
            nodes = batch.column("node").to_numpy()
            for size in np.unique(sizes[sizes > 0]).tolist():
                pick = np.flatnonzero(sizes == size)
                rows = values[starts[pick][:, None] + np.arange(size)]
                rows[~np.isfinite(rows).all(1)] = np.nan
                with np.errstate(invalid="ignore", divide="ignore"):
                    rows = change(rows)
                good = ~np.isnan(rows).any(1)
                data = np.ascontiguousarray(rows[good])
                payload = pa.array([r.tobytes() for r in data], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(data), size)), pa.array(nodes[pick][good]), payload], ["tile", "node", "payload"])

    return (table.select(F.col(key).cast("long").alias("node"), F.col(vector).cast("array<double>").alias("v"))
            .where("node IS NOT NULL AND v IS NOT NULL").mapInArrow(run, "tile long, node long, payload binary"))
