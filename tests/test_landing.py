"""Landing of topics: one row per record, for any split into batches, order of partitions and restart."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.session import latest_run, work_dir
from tessera.sources.tables import AUDIO_CHUNKS, TRANSCRIPTS
from tessera.sources.topics import broker_records, read_topic
from tessera.streaming.landing import RADIO_TOPICS_LANDING_SQL, labelled, landing, radio_topics_landing_job, read_landed, start_landing
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)


def drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_whole_topics(spark, sf001, duck_sf001, odd, duck_odd):
    for data, con in ((sf001, duck_sf001), (odd, duck_odd)):
        assert_same(radio_topics_landing_job(spark, data), con, RADIO_TOPICS_LANDING_SQL)


def test_any_order_split_and_restart_gives_the_same_table(spark):
    # made-up records, some without a key or with a broken one, and an hour between neighbours
    audio = [("a_mp3", p, o, None if o == 3 else f"k{o}", bytes([p, o]), T0 + dt.timedelta(hours=o % 5)) for p in range(3) for o in range(9)]
    texts = [("transcripts", 0, o, "s", "été" if o else None, T0) for o in range(6)]
    want = {("audio", *r) for r in audio} | {("transcript", *r[:4], r[4].encode() if r[4] else None, r[5]) for r in texts}
    rng = random.Random(4)
    for turn in range(2):
        root = work_dir(spark, "landing_test")
        sent = audio + audio[::4]
        rng.shuffle(sent)
        for half in (sent[:13], sent[13:]):
            for at in range(0, len(half), 5):
                drop(spark, half[at : at + 5], AUDIO_CHUNKS, f"{root}/audio")
            drop(spark, texts[2 * turn :] + texts, TRANSCRIPTS, f"{root}/texts")
            streams = {"audio": read_topic(spark, f"{root}/audio", AUDIO_CHUNKS, files_per_batch=1 + turn),
                       "transcript": read_topic(spark, f"{root}/texts", TRANSCRIPTS, files_per_batch=1)}
            start_landing(streams, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        rows = [(*r[:5], bytes(r[5]) if r[5] is not None else None, r[6]) for r in read_landed(spark, f"{root}/table").collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_a_retried_batch_adds_what_is_missing(spark):
    table = work_dir(spark, "landing_test")
    batch = labelled(spark.createDataFrame([("t", 0, o, "k", "v", T0) for o in range(8)], TRANSCRIPTS), "transcript")
    landing(table)(batch.where("offset < 3"), 0)  # as if the first attempt had stopped half way
    landing(table)(batch, 0)
    landing(table)(batch, 0)
    assert sorted(r.offset for r in read_landed(spark, table).collect()) == list(range(8))


def test_latest_start_skips_what_was_there_and_keeps_its_place(spark):
    root = work_dir(spark, "landing_test")
    record = lambda p, o: ("t", p, o, "k", f"{p} {o}", T0)

    def run():
        stream = read_topic(spark, f"{root}/topic", TRANSCRIPTS, "latest", f"{root}/start")
        start_landing({"transcript": stream}, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        return sorted((r.partition, r.offset) for r in read_landed(spark, f"{root}/table").collect())

    drop(spark, [record(0, 0), record(0, 1), record(1, 5)], TRANSCRIPTS, f"{root}/topic")
    read_topic(spark, f"{root}/topic", TRANSCRIPTS, "latest", f"{root}/start")  # the first start sets the position
    drop(spark, [record(0, 2), record(0, 1), record(1, 6)], TRANSCRIPTS, f"{root}/topic")
    assert run() == [(0, 2), (1, 6)]
    drop(spark, [record(0, 3), record(2, 0)], TRANSCRIPTS, f"{root}/topic")
    assert run() == [(0, 2), (0, 3), (1, 6), (2, 0)]
    assert latest_run(spark, f"{root}/start").endswith("v1")


def test_starting_position_is_checked(spark):
    with pytest.raises(ValueError):
        read_topic(spark, "anywhere", TRANSCRIPTS, "middle")
    with pytest.raises(ValueError):
        read_topic(spark, work_dir(spark, "landing_test"), TRANSCRIPTS, "latest")


def test_broker_messages_take_the_records_columns(spark):
    messages = spark.createDataFrame([(bytearray(b"k"), bytearray(b"v"), "t", 1, 7, T0, 0)],
                                     "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    assert tuple(broker_records(messages, AUDIO_CHUNKS).first()) == ("t", 1, 7, "k", bytearray(b"v"), T0)
    assert tuple(broker_records(messages, TRANSCRIPTS).first()) == ("t", 1, 7, "k", "v", T0)
