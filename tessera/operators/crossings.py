"""What a run of records does to a segment that is open before it.

Where a segment closes depends on where it began, so segments seem to need one pass over a key's
records. But whatever lies before a run of records can reach it in two ways only: no segment is open, or
one is, and waits for a capture time. A crossing maps each of these to what is open after the run. Two
neighbouring crossings make one, in any grouping, so runs are worked out side by side and then chained.

A longer wait closes at the same record or a later one, so a crossing is a step function: ``breaks``
are the capture times up to which a wait has the same outcome. A wait beyond the last break goes on.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

#: The wait of no segment.
NONE_OPEN = -(2**63)


class Crossing(NamedTuple):
    """Outcomes per break, and last the outcome if no segment is open: capture time waited for, first offset."""

    breaks: np.ndarray
    waits: np.ndarray
    anchors: np.ndarray


def closes(capture: np.ndarray, span_ms: int) -> np.ndarray:
    """Per record, the first later one captured at least ``span_ms`` after it; -1 if there is none."""
    target = capture + span_ms
    running = np.maximum.accumulate(capture)
    found = np.searchsorted(running, target, side="left")
    out = np.where(found < len(capture), found, -1)
    # An earlier record has reached the target already, so the running maximum cannot tell: these
    # records are late by more than a span.
    for p in np.flatnonzero(running >= target):
        out[p] = _scan(capture, int(p) + 1, target[p])
    return out


def _scan(capture: np.ndarray, start: int, target: int) -> int:
    step = 64
    while start < len(capture):
        hits = np.flatnonzero(capture[start : start + step] >= target)
        if hits.size:
            return start + int(hits[0])
        start, step = start + step, step * 2
    return -1


def crossing(capture: np.ndarray, offsets: np.ndarray, span_ms: int, latest_before: int | None) -> Crossing:
    """The crossing of records in offset order. No segment open before them waits for more than a span
    after ``latest_before``, the latest capture time so far (None at the start of a key)."""
    n = len(capture)
    close = closes(capture, span_ms)
    # From each record as the first of a segment, the first record of the segment open at the end.
    last = np.append(np.where(close >= 0, close + 1, np.arange(n)), n)
    while True:
        further = last[last]
        if np.array_equal(further, last):
            break
        last = further
    waits = np.append(capture + span_ms, NONE_OPEN)[last]
    anchors = np.append(offsets, -1)[last]
    if latest_before is None:
        return Crossing(np.zeros(0, np.int64), waits[:1], anchors[:1])
    running = np.maximum.accumulate(capture)
    rises = np.flatnonzero(np.append(True, running[1:] > running[:-1]))
    rises = rises[: np.searchsorted(capture[rises], latest_before + span_ms) + 1]
    return _shorter(capture[rises], np.append(waits[rises + 1], waits[0]), np.append(anchors[rises + 1], anchors[0]))


def _shorter(breaks: np.ndarray, waits: np.ndarray, anchors: np.ndarray) -> Crossing:
    """Neighbouring breaks with one outcome become one."""
    keep = np.ones(len(waits), bool)
    keep[: max(len(breaks) - 1, 0)] = (waits[1:-1] != waits[:-2]) | (anchors[1:-1] != anchors[:-2])
    return Crossing(breaks[keep[:-1]], waits[keep], anchors[keep])


def cross(over: Crossing, waits: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is open after a run, for each thing that may be open before it."""
    at = np.searchsorted(over.breaks, waits)
    at[waits == NONE_OPEN] = len(over.breaks)
    goes_on = (waits != NONE_OPEN) & (at == len(over.breaks))
    return np.where(goes_on, waits, over.waits[at]), np.where(goes_on, anchors, over.anchors[at])


def join(crossings: Iterable[Crossing]) -> Crossing:
    """The crossing of neighbouring runs together."""
    first, *others = crossings
    for over in others:
        waits, anchors = cross(over, first.waits, first.anchors)
        # At the start of a key there are no breaks: nothing can be open before it.
        beyond = np.searchsorted(over.breaks, first.breaks[-1], side="right") if len(first.breaks) else len(over.breaks)
        first = _shorter(np.concatenate([first.breaks, over.breaks[beyond:]]),
                         np.concatenate([waits[:-1], over.waits[beyond:-1], waits[-1:]]),
                         np.concatenate([anchors[:-1], over.anchors[beyond:-1], anchors[-1:]]))
    return first
