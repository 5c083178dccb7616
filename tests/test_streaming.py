"""Streaming jobs over small files dropped into a folder, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt

from tessera.operators.audit import sliding_counts, unpaired
from tessera.operators.documents import station_documents
from tessera.operators.segments import anchored_segments
from tessera.plans.transcripts import decode, valid
from tessera.streaming.audit import read_report, report_total, start_audit_stream, start_report_stream
from tessera.streaming.documents import read_documents, read_rejects, start_document_job, storing
from tessera.streaming.receipts import read_receipts, start_receipt_stream
from tessera.streaming.segments import read_quarantine, read_segments, start_segment_stream
from tessera.sources.tables import AUDIO_CHUNKS, RECEIPT_LOGS, TRANSCRIPTS

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)


def _drop(spark, rows, schema, folder, fmt="parquet"):
    df = spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
    df.csv(folder, header=False) if fmt == "csv" else df.parquet(folder)


def _rows(df):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def test_segments_resume_mid_segment(spark, tmp_path):
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    recs = [("a_mp3", 0, i, "bad" if i == 3 else str(1000 + 7000 * i), bytes([i]), T0) for i in range(12)]
    recs += [("b_mp3", 1, i, str(500 + 16000 * i), bytes([100 + i]), T0) for i in range(6)]
    first, second = recs[:7], recs[7:] + [recs[2]]  # the repeat of an applied offset is skipped
    _drop(spark, first, AUDIO_CHUNKS, src)
    start_segment_stream(spark, src, sink, ck).awaitTermination()
    _drop(spark, second, AUDIO_CHUNKS, src)
    start_segment_stream(spark, src, sink, ck).awaitTermination()
    batch = anchored_segments(spark.createDataFrame(recs, AUDIO_CHUNKS))
    assert _rows(read_segments(spark, sink)) == _rows(batch)
    assert [(r.topic, r.offset) for r in read_quarantine(spark, sink).collect()] == [("a_mp3", 3)]


def test_audit_stream_matches_batch(spark, tmp_path):
    logs, table, ck, report, report_ck = (str(tmp_path / n) for n in ("logs", "table", "ck", "report", "report_ck"))
    s = dt.timedelta(seconds=1)
    lines = [("m1", T0, "INFO"), ("m1", T0 + s, "INFO"), ("m2", T0 + 5 * s, "INFO"),
             ("m3", T0 + 10 * s, "INFO"), ("m3", T0 + 900 * s, "INFO"), ("m4", T0 + 1300 * s, "INFO")]

    def run(rows):
        _drop(spark, rows, RECEIPT_LOGS, logs, "csv")
        start_audit_stream(spark, logs, table, ck).awaitTermination()
        start_report_stream(spark, table, report, report_ck).awaitTermination()
        return _rows(read_report(spark, report))

    assert run(lines[:4]) == []
    assert run(lines[4:]) == []  # m3 was received a quarter of an hour late, which is no loss
    # made-up lines far after the others, so that every window above closes
    run([("clock", T0 + dt.timedelta(hours=2), "INFO")])
    want = _rows(unpaired(sliding_counts(spark.createDataFrame(lines, RECEIPT_LOGS))))
    assert [m for m, _ in want] == ["m2", "m4"]
    assert run([("clock", T0 + dt.timedelta(hours=4), "INFO")]) == want
    # each message is reported once; by now that holds for the first of the made-up lines, too
    assert run([("clock", T0 + dt.timedelta(hours=4.1), "INFO")]) == [("clock", 3), *want]
    assert report_total(spark, report).first().unpaired_messages == 3


def test_documents_and_receipts(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    ms = dt.timedelta(milliseconds=700)
    recs = [("transcripts", 0, i, "s1", f'{{"timestamp": "{100 - i}", "transcript": "w{i % 2} it\'s"}}', T0 + i * ms)
            for i in range(10)]
    recs.append(("transcripts", 0, 3, "s1", recs[3][4], recs[3][5]))
    recs.append(("transcripts", 0, 50, None, "oops", T0 + 2 * ms))  # made-up malformed record
    _drop(spark, recs[:6], TRANSCRIPTS, src)
    for q in start_document_job(spark, src, root):
        q.awaitTermination()
    # made-up keyless record, delivered twice and rejected once
    _drop(spark, recs[6:] + 2 * [("transcripts", 0, 99, None, "{}", T0 + dt.timedelta(hours=1))], TRANSCRIPTS, src)
    for q in start_document_job(spark, src, root):
        q.awaitTermination()
    docs = {(r.window_start, tuple(r.timestamps)): (r.raw_text, dict(r.tokenized_text))
            for r in read_documents(spark, root).collect()}
    assert docs == {
        (T0, (96, 97, 98, 99, 100)): ("w0 its w1 its w0 its w1 its w0 its", {"w0": 3, "w1": 2, "its": 5}),
        (T0 + dt.timedelta(seconds=3), (92, 93, 94, 95)): ("w0 its w1 its w0 its w1 its", {"w0": 2, "w1": 2, "its": 4}),
        (T0 + dt.timedelta(seconds=6), (91,)): ("w1 its", {"w1": 1, "its": 1}),
    }
    assert sorted(r.offset for r in read_rejects(spark, root).collect()) == [50, 99]
    assert spark.read.text(f"{root}/receipts").count() == len(recs) + 2


def test_receipt_stream_lines(spark, tmp_path):
    src, log, ck = (str(tmp_path / n) for n in ("src", "log", "ck"))
    recs = [("transcripts", 2, 500012 + i, "s", "{}", T0) for i in range(3)]
    _drop(spark, recs[:1], TRANSCRIPTS, src)
    start_receipt_stream(spark, src, log, ck).awaitTermination()
    _drop(spark, recs[1:], TRANSCRIPTS, src)
    start_receipt_stream(spark, src, log, ck).awaitTermination()
    got = read_receipts(spark, log).collect()
    assert sorted(r.message for r in got) == ["transcripts 2 500012", "transcripts 2 500013", "transcripts 2 500014"]
    assert {r.level for r in got} == {"INFO"} and all(r.logged_at is not None for r in got)


def test_partitions_read_one_after_another_lose_nothing(spark, tmp_path):
    """Every partition but the first is far behind the records already read."""
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    recs = [("transcripts", p, i, f"s{i % 3}", f'{{"timestamp": "{i}", "transcript": "p{p} n{i}"}}', T0 + dt.timedelta(seconds=20 * i))
            for p in range(5) for i in range(12)]
    for p in range(5):
        _drop(spark, [r for r in recs if r[1] == p], TRANSCRIPTS, src)
        for q in start_document_job(spark, src, root):
            q.awaitTermination()
    want = station_documents(valid(decode(spark.createDataFrame(recs, TRANSCRIPTS))))

    def plain(df):
        return sorted((r.station, r.window_start, r.timestamps, r.raw_text, sorted(r.tokenized_text.items())) for r in df.collect())

    assert plain(read_documents(spark, root)) == plain(want)
    assert sum(len(r.timestamps) for r in want.collect()) == len(recs)


def test_a_retried_document_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "job")
    recs = [("transcripts", 0, i, "s1" if i % 4 else None, f'{{"timestamp": "{i}", "transcript": "n{i}"}}', T0 + dt.timedelta(seconds=i))
            for i in range(12)]
    first, second = (spark.createDataFrame(r, TRANSCRIPTS) for r in (recs[:7], recs[5:]))
    storing(root)(first, 0)
    storing(root)(second, 1)
    before = [spark.read.parquet(f"{root}/{t}").count() for t in ("documents", "records", "rejects")]
    storing(root)(second, 1)
    assert [spark.read.parquet(f"{root}/{t}").count() for t in ("documents", "records", "rejects")] == before
    # the second batch has nothing of the first window, so its document keeps its first version
    versions = {r.window_start: r.batch for r in spark.read.parquet(f"{root}/documents").groupBy("window_start").agg({"batch": "max"})
                .toDF("window_start", "batch").collect()}
    assert versions[T0] == 0 and versions[T0 + dt.timedelta(seconds=6)] == 1
    assert sum(len(r.timestamps) for r in read_documents(spark, root).collect()) == 9
