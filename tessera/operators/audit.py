"""Delivery audit over log lines: sliding-window counts per message and lone windows.

A log line at time t lies in the three 180 s windows that start on whole minutes in
(t - 180 s, t]. A window is lone for a message when it holds exactly one of the message's lines:
a message sent and received within one minute has none, one logged only once has exactly three.
Window starts are computed arithmetically and exploded (three rows per line), which is cheaper
than the generic sliding-window expansion, and every aggregate is keyed by message, so no key
holds more than a message's own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH_S = 180
SLIDE_S = 60


def window_starts(ts: Column, length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> Column:
    """Array of the window starts (as timestamps) of every window holding instant ``ts``."""
    sec = F.unix_seconds(ts)
    last = sec - F.pmod(sec, F.lit(slide_s))
    n = length_s // slide_s
    return F.array(*[F.timestamp_seconds(last - F.lit(i * slide_s)) for i in range(n - 1, -1, -1)])


def sliding_counts(logs: DataFrame, ts: str = "timestamp", key: str = "message",
                   length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """(window_start, window_end, key, n_lines) for every window and key with at least one line."""
    exploded = logs.select(key, F.explode(window_starts(F.col(ts), length_s, slide_s)).alias("window_start"))
    counts = exploded.groupBy("window_start", key).agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {length_s} SECONDS"))
                         .alias("window_end"), key, "n_lines")


def lone_window_counts(window_counts: DataFrame, key: str = "message", per_line: int = LENGTH_S // SLIDE_S) -> DataFrame:
    """Per key: its line count and the number of windows holding exactly one of its lines."""
    return window_counts.groupBy(key).agg(
        (F.sum("n_lines") / per_line).cast("bigint").alias("n_lines"),
        F.count_if(F.col("n_lines") == 1).alias("n_lone_windows"))


def unpaired(window_counts: DataFrame, key: str = "message", lone: int = 3) -> DataFrame:
    """Keys with exactly ``lone`` lone windows: logged once (sent but not received, or the reverse)."""
    per = window_counts.where(F.col("n_lines") == 1).groupBy(key).agg(F.count(F.lit(1)).alias("lone_windows"))
    return per.where(F.col("lone_windows") == lone)
