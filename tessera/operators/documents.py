"""Per-station documents over short broker-time windows, and a lexicon sentiment score.

A document gathers the records of one station in one 3-second window: their capture times in
order, their texts joined by spaces, and a word-count map. Collection is bounded by the window,
not by the station, so a busy station only produces more documents, never a larger one. Word
counts are computed by a separate (station, window, word) aggregate with map-side partial sums
and then turned into a map, rather than by growing maps row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens

WINDOW = "3 seconds"

# Sentiment lexicon: words that lift a sentence's class (positive) and words that lower it.
POSITIVE_WORDS = (
    "good", "great", "win", "wins", "won", "happy", "love", "best", "nice", "excellent", "bright",
    "clear", "calm", "celebrate", "fun", "beautiful", "perfect", "hope", "strong", "success", "safe",
    "welcome", "enjoy", "sun", "sunny", "thanks", "wonderful", "better",
)
NEGATIVE_WORDS = (
    "bad", "loss", "lost", "lose", "delay", "delays", "storm", "crash", "accident", "worst", "sad",
    "hate", "poor", "angry", "danger", "fire", "injury", "fail", "failed", "problem", "closed", "jam",
    "cold", "worse", "warning", "broken",
)


def station_documents(decoded_valid: DataFrame, window: str = WINDOW) -> DataFrame:
    """station, window_start, timestamps, raw_text, tokenized_text, sentiment per station window.

    Sentiment is the mean class of the document's sentences, each record's transcript split into
    sentences before apostrophes and full stops are removed; records are scored where they are
    read and only (class total, sentence count) pairs are summed per document.
    """
    total, count = sentence_class_parts(F.col("transcript"))
    keyed = decoded_valid.select("station", F.window("broker_ts", window)["start"].alias("window_start"),
                                 "ts_ms", "offset", "text", total.alias("_total"), count.alias("_count"))
    docs = keyed.groupBy("station", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("ts_ms", "offset", "text"))).alias("_recs"),
        F.sum("_total").alias("_total"), F.sum("_count").alias("_count"))
    docs = docs.select(
        "station", "window_start",
        F.transform("_recs", lambda r: r["ts_ms"]).alias("timestamps"),
        F.array_join(F.transform("_recs", lambda r: r["text"]), " ").alias("raw_text"),
        mean_class(F.col("_total"), F.col("_count")).alias("sentiment"),
    )
    words = keyed.select("station", "window_start", F.explode(space_tokens("text")).alias("word"))
    counts = words.groupBy("station", "window_start", "word").agg(F.count(F.lit(1)).cast("int").alias("n"))
    maps = counts.groupBy("station", "window_start").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("tokenized_text"))
    out = docs.join(maps, ["station", "window_start"], "left")
    return out.select(
        "station", "window_start", "timestamps", "raw_text",
        F.coalesce("tokenized_text", F.create_map().cast("map<string,int>")).alias("tokenized_text"),
        "sentiment",
    )


def sentences(text: Column) -> Column:
    """Non-blank pieces of text between full stops, question marks and exclamation marks."""
    return F.filter(F.split(text, r"[.!?]+"), lambda s: F.trim(s) != F.lit(""))


def _sentence_class(sentence: Column) -> Column:
    words = F.split(F.lower(sentence), r"[^\p{L}']+")
    pos = F.size(F.filter(words, lambda w: F.array_contains(F.array(*map(F.lit, POSITIVE_WORDS)), w)))
    neg = F.size(F.filter(words, lambda w: F.array_contains(F.array(*map(F.lit, NEGATIVE_WORDS)), w)))
    balance = (pos - neg) / F.greatest(pos + neg, F.lit(1))
    return F.least(F.lit(4), F.greatest(F.lit(0), F.round(F.lit(2) + F.lit(2) * balance))).cast("int")


def sentence_class_parts(text: Column) -> tuple[Column, Column]:
    """Sum of sentence classes and number of sentences of a text (0 and 0 for blank text)."""
    classes = F.transform(sentences(text), _sentence_class)
    return (F.coalesce(F.aggregate(classes, F.lit(0), lambda acc, c: acc + c), F.lit(0)).cast("bigint"),
            F.coalesce(F.size(classes), F.lit(0)).cast("bigint"))


def mean_class(total: Column, count: Column) -> Column:
    """Mean class rounded half up; NULL when there is no sentence."""
    return F.when(count > 0, F.floor(total / count + F.lit(0.5)).cast("int"))


def sentiment_score(text: Column) -> Column:
    """Mean sentence class from 0 (negative) to 4 (positive), rounded half up; NULL for blank text.

    A sentence's class is 2 plus twice its balance of positive over negative lexicon words.
    """
    total, count = sentence_class_parts(text)
    return mean_class(total, count)
