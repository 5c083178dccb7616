"""Speech-to-text as a stream, with a made-up recogniser: each transcript is published once, over restarts."""

from __future__ import annotations

import datetime as dt
import json

from tessera.sources.tables import AUDIO_CHUNKS
from tessera.streaming.speech import read_published, run_speech_job

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)


def recogniser():
    def recognise(samples):
        if samples[0] == 6:
            raise RuntimeError("made-up failure")
        return f"{len(samples)} samples"

    return recognise


def test_transcripts_are_published_once(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    # made-up sound: one record each 20 s, so a segment has three; one key is broken, one value has an odd length
    recs = [("s_pcm", 0, i, "NaN" if i == 4 else str(20_000 * i), bytes([i, 0] * 3), T0) for i in range(16)]
    recs[9] = (*recs[9][:4], b"odd", T0)
    for half in (recs[:8], recs[6:]):
        spark.createDataFrame(half, AUDIO_CHUNKS).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a run without new records adds nothing
            run_speech_job(spark, source, recogniser, root)
    got = {r.first_offset: (r.key, json.loads(r.value)) for r in read_published(spark, root).collect()}
    assert read_published(spark, root).count() == len(got)
    done = spark.read.parquet(f"{root}/transcription").collect()
    assert {r.first_offset: r.error_stage for r in done} == {0: None, 3: None, 6: "recognise", 9: "decode", 12: None}
    assert set(got) == {0, 3, 12} and got[0] == ("s", {"timestamp": "0", "transcript": "9 samples"})
    assert spark.read.text(f"{root}/published").count() == len(got)
    assert spark.read.text(f"{root}/received").count() == 18
    assert [r.first_offset for r in spark.read.parquet(f"{root}/segments").where("kind = 'quarantine'").collect()] == [4]
