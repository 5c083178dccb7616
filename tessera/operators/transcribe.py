"""Speech-to-text over audio segments with pluggable decode and recognise steps.

The caller supplies factories for the two steps; each factory is called once per partition, so a
model is loaded once per task, never per segment. A failure is recorded with the stage where it
happened and the job carries on; the rows are split into transcripts and rejects by that column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import ship_package

TRANSCRIPTION_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()), T.StructField("start_ms", T.LongType()),
    T.StructField("transcript", T.StringType()), T.StructField("error_stage", T.StringType()),
    T.StructField("error", T.StringType()),
])

Decoder = Callable[[bytes], Any]
Recogniser = Callable[[Any], str]


def transcribe_segments(segments: DataFrame, decoder_factory: Callable[[], Decoder],
                        recogniser_factory: Callable[[], Recogniser]) -> DataFrame:
    """(topic, partition, first_offset, start_ms, transcript, error_stage, error) per segment."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode, recognise = decoder_factory(), recogniser_factory()
        for pdf in batches:
            out = []
            for topic, part, first, start, payload in zip(pdf["topic"], pdf["partition"], pdf["first_offset"],
                                                          pdf["start_ms"], pdf["payload"]):
                base = (topic, int(part), int(first), int(start))
                try:
                    audio = decode(bytes(payload))
                except Exception as exc:
                    out.append(base + (None, "decode", f"{type(exc).__name__}: {exc}"))
                    continue
                try:
                    out.append(base + (str(recognise(audio)), None, None))
                except Exception as exc:
                    out.append(base + (None, "recognise", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=TRANSCRIPTION_SCHEMA.fieldNames())

    ship_package(segments.sparkSession)
    cols = segments.select("topic", "partition", "first_offset", "start_ms", "payload")
    return cols.mapInPandas(run, TRANSCRIPTION_SCHEMA)


def mpeg_frame_decoder() -> Decoder:
    """A decode step that accepts payloads holding MPEG audio frame sync words.

    Returns the byte positions of the frame headers; raises when there is none. It stands in for
    a full audio codec, which this package does not bundle.
    """

    def decode(payload: bytes) -> list[int]:
        data = np.frombuffer(payload, dtype=np.uint8)
        frames = np.flatnonzero((data[:-1] == 0xFF) & ((data[1:] & 0xE0) == 0xE0))
        if not frames.size:
            raise ValueError("no MPEG audio frame header")
        return frames.tolist()

    return decode


def unavailable_recogniser() -> Recogniser:
    """The recognise step used when no speech model is configured: every segment fails here."""

    def recognise(audio: Any) -> str:
        raise RuntimeError("no speech model configured")

    return recognise
