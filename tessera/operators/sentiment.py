"""Spreads the sentiment of listed words over the texts they occur in to words that no list has.

A text scores the mean of its words, and an unlisted word lies between neutral and the mean of its texts.
These two rules together fix every score. They are found by repeating them, each step sped up by the
last (Chebyshev's method), which needs a quarter of the steps that plain repetition takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_root

NEUTRAL = 2.0
#: How much of an unlisted word's score comes from its texts; the rest is neutral.
SPREAD = 0.8
STEPS = 16  # each leaves 0.39 of the error


def letter_words(text: Column | str) -> Column:
    """The distinct lower-case words of a text, in order; a word is a run of letters."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower)))


def word_scores(texts: DataFrame, text: str, listed: DataFrame) -> DataFrame:
    """Scores from 0 (very negative) to 4 (very positive) of all words in ``texts``.

    ``listed`` has the columns word and weight (-2 to 2); case is ignored, and of several weights the mean
    counts. Returns word, score, is_listed and n_texts. Texts without words do not count.
    """
    shared_root(texts.sparkSession)
    # Texts with the same words score the same, so they are handled as one.
    alike = texts.select(letter_words(text).alias("words")).where("size(words) > 0").groupBy("words").agg(F.count(F.lit(1)).alias("copies"))
    numbered = alike.withColumn("text", F.monotonically_increasing_id())
    uses = numbered.select("text", "copies", F.explode("words").alias("word")).checkpoint()
    known = listed.groupBy(F.lower("word").alias("word")).agg((F.avg("weight") + NEUTRAL).alias("known"))
    scores = (uses.groupBy("word").agg(F.sum("copies").alias("n_texts")).join(known, "word", "left")
              .select("word", "n_texts", "known", F.coalesce("known", F.lit(NEUTRAL)).alias("score"), F.lit(0.0).alias("last")).checkpoint())
    reach = SPREAD / (2 - SPREAD)
    push = 1.0
    for step in range(1, STEPS + 1):
        found = uses.join(scores.select("word", "score"), "word").groupBy("text", "copies").agg(
            F.avg("score").alias("of_text"), F.collect_list("word").alias("words"))
        means = found.select("copies", "of_text", F.explode("words").alias("word")).groupBy("word").agg((F.sum(F.col("of_text") * F.col("copies")) / F.sum("copies")).alias("of_texts"))
        moved = NEUTRAL * (1 - SPREAD) + SPREAD * F.col("of_texts") - F.col("score")
        new = push * (2 / (2 - SPREAD) * moved + F.col("score") - F.col("last")) + F.col("last")
        scores = scores.join(means, "word").select("word", "n_texts", "known", F.coalesce("known", new).alias("score"), F.col("score").alias("last"))
        push = 1 / (1 - reach**2 * push / (2 if step == 1 else 4))
        if step % 4 == 0:
            scores = scores.checkpoint()
    return scores.select("word", "score", F.col("known").isNotNull().alias("is_listed"), "n_texts")
