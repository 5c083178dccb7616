"""Recognises the words of recorded speech from the sound of captioned utterances.

Samples are signed 16-bit little-endian, mono, 8,000 per second. Pauses part the words. A word's sound is
its spectrum over time, stretched to a fixed length and levelled, so that pace and loudness do not count.
Each known word is the mean of its captioned sounds, and a heard sound is the word whose mean is nearest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.segments import distinct_chunks
from tessera.session import ship_package

STEP, WINDOW = 80, 256  # samples: 10 ms and 32 ms
MOMENTS, BANDS = 12, 17


def _bands() -> np.ndarray:
    """Weights that gather the spectrum into overlapping bands, each wider than the one below."""
    pitch = np.fft.rfftfreq(WINDOW, 1 / 8000)[:, None]
    edges = np.geomspace(150, 3900, BANDS + 2)
    low, mid, high = edges[:-2], edges[1:-1], edges[2:]
    weights = np.clip(np.minimum((pitch - low) / (mid - low), (high - pitch) / (high - mid)), 0, None)
    return weights / np.maximum(weights.sum(1, keepdims=True), 1e-9)


BAND_WEIGHTS = _bands()


def framed(value: Column) -> Column:
    """A record's bytes after their number, so that joined records can be told apart again."""
    value = F.coalesce(value, F.lit(b""))
    return F.concat(F.unhex(F.lpad(F.hex(F.length(value)), 8, "0")), value)


def sample_decoder() -> Callable[[bytes], np.ndarray]:
    """A decode step from framed records to samples; fails where a record has lost part of a sample."""

    def decode(payload: bytes) -> np.ndarray:
        at, parts = 0, []
        while at < len(payload):
            size = int.from_bytes(payload[at : at + 4], "big")
            if size % 2:
                raise ValueError(f"a record of {size} bytes ends within a sample")
            parts.append(payload[at + 4 : at + 4 + size])
            at += 4 + size
        return np.frombuffer(b"".join(parts), "<i2").astype(np.float64)

    return decode


def spoken_parts(samples: np.ndarray) -> list[np.ndarray]:
    """The stretches between pauses: louder than the quietest moments, and 50 ms long at least."""
    n = len(samples) // STEP
    if not n:
        return []
    level = np.sqrt((samples[: n * STEP].reshape(n, STEP) ** 2).mean(1))
    loud = level > 4 * max(np.percentile(level, 5), 10)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loud, [0]]).astype(int)))
    first, last = edges[::2], edges[1::2]
    new = np.append(True, first[1:] - last[:-1] > 3)[: len(first)]  # shorter gaps belong to a word
    first, last = first[new], last[np.append(new[1:], True)[: len(last)]]
    return [samples[a * STEP : b * STEP] for a, b in zip(first, last) if b - a >= 5]


def sound(samples: np.ndarray) -> np.ndarray:
    """The shape of a word's spectrum at evenly spaced moments."""
    samples = np.pad(samples, (0, max(0, WINDOW - len(samples))))
    frames = np.lib.stride_tricks.sliding_window_view(samples, WINDOW)[::STEP] * np.hanning(WINDOW)
    power = np.log(np.abs(np.fft.rfft(frames, axis=1)) ** 2 @ BAND_WEIGHTS + 1e3)
    at = np.linspace(0, len(power) - 1, MOMENTS)
    low = at.astype(int)
    part = (at - low)[:, None]
    shape = power[low] * (1 - part) + power[np.minimum(low + 1, len(power) - 1)] * part
    shape -= shape.mean()
    return (shape / max(np.linalg.norm(shape), 1e-9)).ravel()


def caption_words(caption: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    words = (w.strip(".,;:!?\"()") for w in (caption or "").lower().split())
    return [w for w in words if w]


def learn_words(chunks: DataFrame, captions: DataFrame) -> dict[str, np.ndarray]:
    """The mean sound of every captioned word.

    Utterances with as many sounds as caption words teach; others cannot be matched word by word. Tasks
    send one sum per word, and the driver receives one row per word of the vocabulary.
    """
    ship_package(chunks.sparkSession)
    wanted = captions.where("first_offset <= last_offset").select(
        "caption_id", "caption", "topic", "partition", F.explode(F.sequence("first_offset", "last_offset")).alias("offset"))
    records = distinct_chunks(chunks).select("topic", "partition", "offset", framed(F.col("value")).alias("value"))
    utterances = wanted.join(records, ["topic", "partition", "offset"]).groupBy("caption_id").agg(
        F.first("caption").alias("caption"), F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("records")
    ).select("caption", F.col("records.value").alias("records"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = sample_decoder()
        sums: dict[str, np.ndarray] = {}
        for pdf in batches:
            for caption, values in zip(pdf["caption"], pdf["records"]):
                try:
                    parts = spoken_parts(decode(b"".join(map(bytes, values))))
                except ValueError:
                    continue
                words = caption_words(caption)
                if len(words) == len(parts):
                    for word, part in zip(words, parts):
                        sums[word] = sums.get(word, 0) + sound(part)
        yield pd.DataFrame([(w, i, x) for w, total in sums.items() for i, x in enumerate(total.tolist())],
                           columns=["word", "at", "total"])

    totals = utterances.mapInPandas(run, "word string, at int, total double").groupBy("word", "at").agg(F.sum("total").alias("total"))
    rows = totals.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sound")).select(
        "word", F.col("sound.total").alias("sound")).collect()
    means = {r.word: np.array(r.sound) for r in sorted(rows)}
    return {w: m / max(np.linalg.norm(m), 1e-9) for w, m in means.items()}


def word_recogniser(known: dict[str, np.ndarray]) -> Callable[[], Callable[[np.ndarray], str]]:
    """A factory of the recognise step for the words in ``known``."""
    words = list(known)
    means = np.array(list(known.values())).reshape(len(words), MOMENTS * BANDS)

    def factory() -> Callable[[np.ndarray], str]:
        def recognise(samples: np.ndarray) -> str:
            parts = spoken_parts(samples)
            if parts and not words:
                raise RuntimeError("no captioned speech to learn words from")
            return " ".join(words[int(np.argmax(means @ sound(part)))] for part in parts)

        return recognise

    return factory
