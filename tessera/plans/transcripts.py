"""Transcript jobs: decode broker records, encode them back, text statistics, vocabularies, documents.

A transcript record is ``(topic, partition, offset, key = station, value = JSON, broker_ts)``. The
broker may deliver a record more than once; copies share (topic, partition, offset) and are
collapsed before any counting. Decoding is a built-in JSON variant parse, so no Python runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.functions.text import (
    case_counts,
    count_chars,
    count_digit_words,
    count_line_feeds,
    count_vowels,
    count_words,
    decode_transcript_value,
    encode_transcript_value,
    space_tokens,
)
from tessera.operators.documents import mean_class, sentence_class_parts, station_documents
from tessera.operators.sentiment import word_scores
from tessera.session import commit_run, latest_run, run_dir
from tessera.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(transcripts: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); re-delivered copies are identical, so any one is kept."""
    return transcripts.dropDuplicates(RECORD_KEY)


def decode(transcripts: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Decoded records: topic, partition, offset, station, ts_ms, text, reject_reason, broker_ts and
    the uncleaned transcript.

    Lets the session's JSON reader accept objects that repeat a key: the last value counts.
    """
    transcripts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    src = transcripts if keep_copies else distinct_records(transcripts)
    fields = decode_transcript_value("key", "value")
    return src.select(*RECORD_KEY, F.col("key").alias("station"), fields["ts_ms"].alias("ts_ms"),
                      fields["text"].alias("text"), fields["reject_reason"].alias("reject_reason"),
                      "broker_ts", fields["transcript"].alias("transcript"))


def valid(decoded: DataFrame) -> DataFrame:
    """Decoded records without a reject reason."""
    return decoded.where(F.col("reject_reason").isNull())


def encode(decoded_valid: DataFrame) -> DataFrame:
    """Broker records for decoded transcripts: UTF-8 station key and compact JSON value."""
    return decoded_valid.select(*RECORD_KEY, F.encode(F.col("station"), "UTF-8").alias("key"),
                                encode_transcript_value("ts_ms", "text").alias("value"))


def text_stats(decoded_valid: DataFrame) -> DataFrame:
    """Per station: records (lines), words, non-white-space characters, vowels, digit words."""
    return decoded_valid.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(count_words("text")).cast("bigint").alias("n_words"),
        F.sum(count_chars("text")).cast("bigint").alias("n_chars"),
        F.sum(count_vowels("text")).cast("bigint").alias("n_vowels"),
        F.sum(count_digit_words("text")).cast("bigint").alias("n_digit_words"),
    )


def corpus_metrics(texts: DataFrame, text: str = "text") -> DataFrame:
    """Totals over all non-NULL texts as (name, value) rows: lines, words, characters, vowels, digit_words."""
    t = F.col(text)
    sums = texts.where(t.isNotNull()).agg(
        F.coalesce(F.sum(count_line_feeds(t) + 1), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(count_words(t)), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(count_chars(t)), F.lit(0)).cast("bigint").alias("characters"),
        F.coalesce(F.sum(count_vowels(t)), F.lit(0)).cast("bigint").alias("vowels"),
        F.coalesce(F.sum(count_digit_words(t)), F.lit(0)).cast("bigint").alias("digit_words"),
    )
    return sums.unpivot([], ["lines", "words", "characters", "vowels", "digit_words"], "name", "value")


def term_frequencies(decoded_valid: DataFrame) -> DataFrame:
    """(station, word, n): space-split, case-sensitive tokens, counted with map-side partial sums."""
    words = decoded_valid.select("station", F.explode(space_tokens("text")).alias("word"))
    return words.groupBy("station", "word").agg(F.count(F.lit(1)).alias("n"))


def record_case_counts(decoded_valid: DataFrame) -> DataFrame:
    """ASCII upper- and lower-case letter counts of each valid record's text."""
    upper, lower = case_counts("text")
    return decoded_valid.select(*RECORD_KEY, "station", upper.alias("n_upper"), lower.alias("n_lower"))


def word_lookup(decoded_valid: DataFrame, word: str = "traffic") -> DataFrame:
    """Per station: whether any lower-cased token equals ``word``, and how many (NULL when none)."""
    target = word.lower()
    hits = F.size(F.filter(space_tokens("text"), lambda t: F.lower(t) == F.lit(target)))
    per = decoded_valid.groupBy("station").agg(F.sum(hits).cast("bigint").alias("_n"))
    return per.select("station", (F.col("_n") > 0).alias("has_word"),
                      F.when(F.col("_n") > 0, F.col("_n")).alias("n"))


def rare_words(decoded_valid: DataFrame, below: int = 3) -> DataFrame:
    """Per station, its words counted fewer than ``below`` times, upper-cased, in original-word order."""
    counts = term_frequencies(decoded_valid).where(F.col("n") < below)
    per = counts.groupBy("station").agg(
        F.sort_array(F.collect_list(F.struct("word", F.upper("word").alias("up")))).alias("_w"))
    stations = decoded_valid.select("station").distinct()
    return stations.join(per, "station", "left").select(
        "station", F.coalesce(F.transform("_w", lambda x: x["up"]), F.array().cast("array<string>")).alias("words"))


def merged_vocab(decoded_valid: DataFrame, split: dt.datetime) -> DataFrame:
    """Merge earlier and later word counts per station (split by broker time); later counts win.

    Both maps come out of one aggregate over (station, word), so no map is ever materialised.
    """
    later = F.col("broker_ts") >= F.lit(split)
    words = decoded_valid.select("station", later.alias("_later"), F.explode(space_tokens("text")).alias("word"))
    agg = words.groupBy("station", "word").agg(
        F.count_if(F.col("_later")).alias("_nl"), F.count_if(~F.col("_later")).alias("_ne"))
    from_later = F.col("_nl") > 0
    return agg.select("station", "word", F.when(from_later, F.col("_nl")).otherwise(F.col("_ne")).alias("n"),
                      from_later.alias("from_later"))


def timestamp_dedupe(decoded_valid: DataFrame) -> DataFrame:
    """Per station, its ts_ms values in (partition, offset) order with repeats removed, first seen kept.

    Values are first reduced to one row per (station, ts_ms) holding the first position and the
    number of entries, so only distinct values are gathered into the per-station array.
    """
    first = decoded_valid.groupBy("station", "ts_ms").agg(
        F.min(F.struct("partition", "offset")).alias("_pos"), F.count(F.lit(1)).alias("_k"))
    per = first.groupBy("station").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "ts_ms"))).alias("_v"),
        (F.sum("_k") - F.count(F.lit(1))).cast("int").alias("n_dropped"))
    return per.select("station", F.transform("_v", lambda x: x["ts_ms"]).alias("timestamps"), "n_dropped")


def station_daily_summary(decoded_valid: DataFrame) -> DataFrame:
    """Per station and UTC day of broker time: records, words and distinct words (space tokens)."""
    keyed = decoded_valid.select("station", utc_day("broker_ts").alias("day"), "text")
    totals = keyed.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(F.size(space_tokens("text"))).cast("bigint").alias("n_words"))
    words = keyed.select("station", "day", F.explode(space_tokens("text")).alias("word")).distinct() \
        .groupBy("station", "day").agg(F.count(F.lit(1)).alias("n_distinct_words"))
    return totals.join(words, ["station", "day"], "left").select(
        "station", "day", "n_records", "n_words", F.coalesce("n_distinct_words", F.lit(0)).alias("n_distinct_words"))


# ---------------------------------------------------------------------------------------------
# Entry points over a data folder


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(decode(read_table(spark, data_dir, "transcripts")))


def transcript_decode_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every distinct record; valid rows go to one table and rejects with reasons to another."""
    out = run_dir(spark, out_dir, "transcript_decode")
    decoded = decode(read_table(spark, data_dir, "transcripts")).drop("broker_ts", "transcript")
    decoded.withColumn("rejected", F.col("reject_reason").isNotNull()) \
        .write.partitionBy("rejected").parquet(out)
    back = spark.read.parquet(out)
    commit_run(spark, out)
    return back.select("topic", "partition", "offset", "station", "ts_ms", "text", "reject_reason")


def transcript_rejects(spark: SparkSession, decoded_dir: str) -> DataFrame:
    """The reject table of the latest run of :func:`transcript_decode_job` into ``decoded_dir``."""
    return spark.read.parquet(latest_run(spark, decoded_dir)).where("rejected").drop("rejected")


def transcript_encode_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode valid transcripts as broker records and publish them to an offline topic folder."""
    out = run_dir(spark, out_dir, "transcript_topic")
    encode(_valid(spark, data_dir)).write.parquet(out)
    commit_run(spark, out)
    return spark.read.parquet(out)


def transcript_text_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words, characters, vowels and digit words per station."""
    return text_stats(_valid(spark, data_dir))


def document_corpus_metrics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus totals of the documents table, also written as one ``name,value`` CSV file."""
    out = run_dir(spark, out_dir, "corpus_metrics")
    metrics = corpus_metrics(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    metrics.coalesce(1).write.csv(out)
    commit_run(spark, out)
    return spark.read.schema("name string, value bigint").csv(out)


def station_term_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per station over all its valid transcripts."""
    return term_frequencies(_valid(spark, data_dir))


def transcript_case_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper- and lower-case letter counts of each valid transcript."""
    return record_case_counts(_valid(spark, data_dir))


def station_word_lookup_job(spark: SparkSession, data_dir: str, word: str = "traffic") -> DataFrame:
    """Whether and how often each station said ``word``, ignoring case."""
    return word_lookup(_valid(spark, data_dir), word)


def rare_station_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, its words used fewer than three times, upper-cased and sorted."""
    return rare_words(_valid(spark, data_dir))


VOCAB_SPLIT = dt.datetime(2026, 3, 2, 7, 0, 0, tzinfo=dt.timezone.utc)


def merged_station_vocab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, word counts of two broker-time periods merged, later counts winning."""
    return merged_vocab(_valid(spark, data_dir), VOCAB_SPLIT)


def station_timestamp_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered copies are kept in the per-station lists, so they show up as dropped repeats."""
    return timestamp_dedupe(valid(decode(read_table(spark, data_dir, "transcripts"), keep_copies=True)))


def sentiment_word_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every word heard on air, spread from the listed words to those they occur with."""
    return word_scores(_valid(spark, data_dir), "transcript", read_table(spark, data_dir, "sentiment_words"))


def station_documents_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-station documents over 3-second broker-time windows, written as nested records."""
    out = run_dir(spark, out_dir, "station_documents")
    docs = station_documents(_valid(spark, data_dir))
    docs.write.parquet(out)
    commit_run(spark, out)
    return spark.read.parquet(out)


def sentiment_documents(decoded_valid: DataFrame) -> DataFrame:
    """Sentiment per station document (3-second broker-time window) from its sentences.

    Each record's transcript is split into sentences before full stops are removed and scored
    where it is read; the document sums classes and sentence counts.
    """
    total, count = sentence_class_parts(F.col("transcript"))
    keyed = decoded_valid.select("station", F.window("broker_ts", "3 seconds")["start"].alias("window_start"),
                                 total.alias("_total"), count.alias("_count"))
    per = keyed.groupBy("station", "window_start").agg(F.sum("_total").alias("_total"), F.sum("_count").alias("_count"))
    return per.select("station", "window_start", F.col("_count").alias("n_sentences"),
                      mean_class(F.col("_total"), F.col("_count")).alias("sentiment"))


def hourly_sentiment(decoded_valid: DataFrame, weights: DataFrame) -> DataFrame:
    """Per station and UTC hour: documents, sentences and the mean class of the sentences.

    A document joins a station's transcripts of one 3-second window, so a sentence may run over
    several records. Its class is 2 plus the weights of its words, kept within 0 to 4; pieces
    without a letter are no sentences.
    """
    document = ["station", "window_start"]
    record = F.struct("ts_ms", "partition", "offset", "topic", "transcript")
    texts = (decoded_valid.withColumn("window_start", F.window("broker_ts", "3 seconds")["start"])
             .groupBy(*document).agg(F.sort_array(F.collect_list(record)).alias("records"))
             .select(*document, F.array_join(F.col("records.transcript"), " ").alias("text")))
    pieces = F.filter(F.split("text", "[.!?]"), lambda s: s.rlike(r"\p{L}"))
    words = (texts.select(*document, F.posexplode_outer(pieces).alias("position", "sentence"))
             .select(*document, "position",
                     F.explode_outer(F.regexp_extract_all("sentence", F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
             .withColumn("word", F.lower("word")))
    known = weights.groupBy(F.lower("word").alias("word")).agg(F.sum("weight").alias("weight"))
    total = F.lit(2) + F.coalesce(F.sum("weight"), F.lit(0))
    classes = words.join(known, "word", "left").groupBy(*document, "position").agg(
        F.greatest(F.lit(0), F.least(F.lit(4), total)).alias("class"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 3600) * 3600)
    # A document without sentences has one row without a position.
    first = F.coalesce("position", F.lit(0)) == 0
    return classes.groupBy("station", hour.alias("hour_start")).agg(
        F.count_if(first).alias("n_documents"), F.count("position").alias("n_sentences"),
        F.avg(F.when(F.col("position").isNotNull(), F.col("class"))).alias("mean_class"))


def station_hourly_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, sentences and mean sentence class per station and UTC hour."""
    return hourly_sentiment(_valid(spark, data_dir), read_table(spark, data_dir, "sentiment_words"))


def station_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per station document from its transcripts' sentences."""
    return sentiment_documents(_valid(spark, data_dir))


def station_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, words and distinct words per station and UTC day."""
    return station_daily_summary(_valid(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating each result.

WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

DECODED_SQL = r"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM transcripts),
j AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM d),
t AS (SELECT *, js IS NOT NULL AND json_type(js) = 'OBJECT' AS is_obj,
             json_type(js, '$.timestamp') = 'VARCHAR' AS ts_ok, json_type(js, '$.transcript') = 'VARCHAR' AS tx_ok
      FROM j),
r AS (SELECT *, CASE WHEN key IS NULL THEN 'null_key' WHEN NOT coalesce(is_obj, false) THEN 'bad_json'
                     WHEN NOT (coalesce(ts_ok, false) AND coalesce(tx_ok, false)) THEN 'missing_field'
                     WHEN NOT regexp_full_match(js ->> '$.timestamp', '[0-9]{1,18}') THEN 'bad_timestamp' END
                AS reject_reason FROM t)
SELECT topic, "partition", "offset", key AS station,
       CASE WHEN reject_reason IS NULL THEN CAST(js ->> '$.timestamp' AS BIGINT) END AS ts_ms,
       CASE WHEN reject_reason IS NULL THEN regexp_replace(js ->> '$.transcript', '[''.]', '', 'g') END AS text,
       reject_reason, broker_ts, js ->> '$.transcript' AS transcript
FROM r
"""

TRANSCRIPT_DECODE_SQL = ("WITH x AS (" + DECODED_SQL + ") SELECT topic, \"partition\", \"offset\", station, "
                         "ts_ms, text, reject_reason FROM x")

_VALID = "WITH x AS (" + DECODED_SQL + "), v AS (SELECT * FROM x WHERE reject_reason IS NULL) "

TRANSCRIPT_TEXT_STATS_SQL = _VALID + f"""
SELECT station, count(*) AS n_lines,
  sum(length(regexp_replace(text, '[^{WS}]+', 'w', 'g')) - length(regexp_replace(text, '[^{WS}]+', '', 'g')))::BIGINT AS n_words,
  sum(length(regexp_replace(text, '[{WS}]', '', 'g')))::BIGINT AS n_chars,
  sum(length(regexp_replace(text, '[^aeiouAEIOU]', '', 'g')))::BIGINT AS n_vowels,
  sum(len(list_filter(regexp_extract_all(text, '[^{WS}]+'), lambda w: regexp_matches(w, '[0-9]'))))::BIGINT AS n_digit_words
FROM v GROUP BY station
"""

_TOKENS = "WITH x AS (" + DECODED_SQL + "), v AS (SELECT * FROM x WHERE reject_reason IS NULL), " + \
    "tok AS (SELECT station, broker_ts, unnest(string_split(text, ' ')) AS word FROM v), " + \
    "w AS (SELECT * FROM tok WHERE word <> '') "

STATION_TERM_FREQUENCIES_SQL = _TOKENS + "SELECT station, word, count(*) AS n FROM w GROUP BY ALL"

TRANSCRIPT_CASE_COUNTS_SQL = _VALID + """
SELECT topic, "partition", "offset", station,
  CAST(length(regexp_replace(text, '[^A-Z]', '', 'g')) AS INTEGER) AS n_upper,
  CAST(length(regexp_replace(text, '[^a-z]', '', 'g')) AS INTEGER) AS n_lower
FROM v
"""

STATION_WORD_LOOKUP_SQL = _TOKENS + """
, c AS (SELECT station, count(*) FILTER (WHERE lower(word) = 'traffic') AS n FROM w GROUP BY station)
SELECT s.station, coalesce(c.n, 0) > 0 AS has_word, CASE WHEN c.n > 0 THEN c.n END AS n
FROM (SELECT DISTINCT station FROM v) s LEFT JOIN c USING (station)
"""

MERGED_STATION_VOCAB_SQL = _TOKENS + """
, a AS (SELECT station, word,
          count(*) FILTER (WHERE broker_ts >= TIMESTAMPTZ '2026-03-02 07:00:00+00') AS nl,
          count(*) FILTER (WHERE broker_ts < TIMESTAMPTZ '2026-03-02 07:00:00+00') AS ne
        FROM w GROUP BY ALL)
SELECT station, word, CASE WHEN nl > 0 THEN nl ELSE ne END AS n, nl > 0 AS from_later FROM a
"""

RARE_STATION_WORDS_SQL = _TOKENS + """
, c AS (SELECT station, word, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT station, list(upper(word) ORDER BY word COLLATE "binary") AS words FROM c WHERE n < 3 GROUP BY station)
SELECT s.station, coalesce(r.words, []) AS words FROM (SELECT DISTINCT station FROM v) s LEFT JOIN r USING (station)
"""

STATION_TIMESTAMP_DEDUPE_SQL = DECODED_SQL.replace(
    'SELECT DISTINCT ON (topic, "partition", "offset") * FROM transcripts', "SELECT * FROM transcripts"
).join(["WITH x AS (", """), v AS (SELECT * FROM x WHERE reject_reason IS NULL),
f AS (SELECT station, ts_ms, min(("partition", "offset")) AS pos, count(*) AS k FROM v GROUP BY ALL)
SELECT station, list(ts_ms ORDER BY pos) AS timestamps, CAST(sum(k) - count(*) AS INTEGER) AS n_dropped
FROM f GROUP BY station
"""])

DOCUMENT_CORPUS_METRICS_SQL = f"""
WITH d AS (SELECT text FROM documents WHERE text IS NOT NULL),
s AS (SELECT
  coalesce(sum(length(text) - length(replace(text, chr(10), '')) + 1), 0)::BIGINT AS lines,
  coalesce(sum(length(regexp_replace(text, '[^{WS}]+', 'w', 'g')) - length(regexp_replace(text, '[^{WS}]+', '', 'g'))), 0)::BIGINT AS words,
  coalesce(sum(length(regexp_replace(text, '[{WS}]', '', 'g'))), 0)::BIGINT AS characters,
  coalesce(sum(length(regexp_replace(text, '[^aeiouAEIOU]', '', 'g'))), 0)::BIGINT AS vowels,
  coalesce(sum(len(list_filter(regexp_extract_all(text, '[^{WS}]+'), lambda w: regexp_matches(w, '[0-9]')))), 0)::BIGINT AS digit_words
FROM d)
SELECT * FROM (UNPIVOT s ON lines, words, characters, vowels, digit_words INTO NAME name VALUE value)
"""

STATION_DAILY_SUMMARY_SQL = "WITH x AS (" + DECODED_SQL + """), v AS (SELECT * FROM x WHERE reject_reason IS NULL),
d AS (SELECT station, CAST(timezone('UTC', broker_ts) AS DATE) AS day, text FROM v),
t AS (SELECT station, day, count(*) AS n_records,
             sum(len(list_filter(string_split(text, ' '), lambda w: w <> '')))::BIGINT AS n_words FROM d GROUP BY ALL),
w AS (SELECT station, day, count(DISTINCT word) AS n FROM (SELECT station, day, unnest(string_split(text, ' ')) AS word FROM d)
      WHERE word <> '' GROUP BY ALL)
SELECT t.station, t.day, t.n_records, t.n_words, coalesce(w.n, 0) AS n_distinct_words
FROM t LEFT JOIN w USING (station, day)
"""

STATION_HOURLY_SENTIMENT_SQL = _VALID + r"""
, d AS (SELECT station, epoch_us(broker_ts) // 3000000 AS w,
               string_agg(transcript, ' ' ORDER BY ts_ms, "partition", "offset", topic) AS text FROM v GROUP BY ALL),
s AS (SELECT station, w, unnest(list_filter(regexp_split_to_array(text, '[.!?]'), lambda p: regexp_matches(p, '\p{L}'))) AS sentence
      FROM d),
n AS (SELECT row_number() OVER () AS id, * FROM s),
t AS (SELECT id, sum(weight) AS total FROM (SELECT id, lower(unnest(regexp_extract_all(sentence, '\p{L}+'))) AS word FROM n)
      JOIN sentiment_words USING (word) GROUP BY id),
c AS (SELECT station, w // 1200 AS h, count(*) AS n_sentences, avg(greatest(0, least(4, 2 + coalesce(total, 0)))) AS mean_class
      FROM n LEFT JOIN t USING (id) GROUP BY ALL),
a AS (SELECT station, w // 1200 AS h, count(*) AS n_documents FROM d GROUP BY ALL)
SELECT station, make_timestamp(h * 3600000000) AS hour_start, n_documents, coalesce(n_sentences, 0) AS n_sentences, mean_class
FROM a LEFT JOIN c USING (station, h)
"""
