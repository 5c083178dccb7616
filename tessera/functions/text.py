"""Text Column functions: corpus statistics, tokens, case counts, transcript records.

All of these are built-in JVM expressions (regular expressions, JSON variant access), so they run
inside whole-stage code generation with no Python in the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# With the UNICODE_CHARACTER_CLASS flag, Java's \s is exactly the Unicode White_Space property
# (tab .. carriage return, space, next line, no-break space, ogham space mark, en quad .. hair
# space, line and paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space). The built-in property is several times faster than a listed class.
WHITE_SPACE = r"(?U)\s"
WORD = r"(?U)\S++"
# Characters that are neither ASCII digits nor white space; deleting them leaves each word as its
# digits only, so the digit runs that remain are exactly the words holding a digit.
NOT_DIGIT_OR_SPACE = r"(?U)[^0-9\s]++"
VOWELS = "aeiouAEIOU"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _runs(col: Column, pattern: str) -> Column:
    """Number of matches of ``pattern``, as the length lost when each match shrinks to one character."""
    return F.length(F.regexp_replace(col, pattern, "x")) - F.length(F.regexp_replace(col, pattern, ""))


def count_words(col: Column | str) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    return F.regexp_count(_c(col), F.lit(WORD))


def count_chars(col: Column | str) -> Column:
    """Code points that are not Unicode white space."""
    return F.length(F.regexp_replace(_c(col), WHITE_SPACE + "++", ""))


def count_vowels(col: Column | str) -> Column:
    """ASCII vowels in either case (one linear pass deleting them)."""
    c = _c(col)
    return F.length(c) - F.length(F.translate(c, VOWELS, ""))


def count_digit_words(col: Column | str) -> Column:
    """Words holding at least one ASCII digit: delete non-digit word characters, count digit runs."""
    return _runs(F.regexp_replace(_c(col), NOT_DIGIT_OR_SPACE, ""), "[0-9]++")


def count_line_feeds(col: Column | str) -> Column:
    """Number of line feeds (U+000A) in the text."""
    c = _c(col)
    return F.length(c) - F.length(F.translate(c, "\n", ""))


def text_metrics(col: Column | str) -> dict[str, Column]:
    """Per-text words, characters, vowels and digit words, ready to be summed."""
    return {
        "words": count_words(col),
        "characters": count_chars(col),
        "vowels": count_vowels(col),
        "digit_words": count_digit_words(col),
    }


def case_counts(col: Column | str) -> tuple[Column, Column]:
    """ASCII upper-case and lower-case letter counts."""
    c = _c(col)
    return (F.regexp_count(c, F.lit("[A-Z]")).cast("int"), F.regexp_count(c, F.lit("[a-z]")).cast("int"))


def space_tokens(col: Column | str) -> Column:
    """Tokens split on the space character U+0020 only, empty tokens dropped; case kept."""
    return F.filter(F.split(_c(col), " "), lambda t: t != F.lit(""))


def strip_apostrophes_and_stops(col: Column | str) -> Column:
    """Remove every apostrophe (U+0027) and full stop, nothing else."""
    return F.regexp_replace(_c(col), "['.]", "")


TIMESTAMP_TEXT = r"^[0-9]{1,18}\z"


def decode_transcript_value(key: Column | str, value: Column | str) -> dict[str, Column]:
    """Decode a transcript record ``{"timestamp": "<ms>", "transcript": "<text>"}``.

    Returns ``ts_ms``, ``text``, ``reject_reason`` and the uncleaned ``transcript`` (kept for
    sentence-level scoring): the first failure among null_key, bad_json
    (not one JSON object with nothing around it; one that repeats a key needs
    ``spark.sql.variant.allowDuplicateKeys``), missing_field (timestamp or transcript absent, NULL or not a string) and
    bad_timestamp. ts_ms and text are NULL for rejected records. Escapes are decoded by the JSON
    reader; apostrophes and full stops are then removed from the text.
    """
    k, v = _c(key), _c(value)
    # The reader ignores what follows a value. Text that is one value, and no more, is also valid as
    # a member of an object and as the only item of a list.
    member = F.try_parse_json(F.concat(F.lit('{"v":'), v, F.lit("}")))
    item = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    alone = item.isNotNull() & F.try_variant_get(item, "$[1]", "variant").isNull()
    parsed = F.when(alone, F.try_variant_get(member, "$.v", "variant"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    ts_field = F.try_variant_get(parsed, "$.timestamp", "variant")
    tx_field = F.try_variant_get(parsed, "$.transcript", "variant")
    ts_is_text = F.coalesce(F.schema_of_variant(ts_field) == "STRING", F.lit(False))
    tx_is_text = F.coalesce(F.schema_of_variant(tx_field) == "STRING", F.lit(False))
    ts_text = F.try_variant_get(parsed, "$.timestamp", "string")
    transcript = F.try_variant_get(parsed, "$.transcript", "string")
    reason = (
        F.when(k.isNull(), F.lit("null_key"))
        .when(~is_object, F.lit("bad_json"))
        .when(~(ts_is_text & tx_is_text), F.lit("missing_field"))
        .when(~ts_text.rlike(TIMESTAMP_TEXT), F.lit("bad_timestamp"))
    )
    ok = reason.isNull()
    return {
        "ts_ms": F.when(ok, ts_text.cast("bigint")),
        "text": F.when(ok, strip_apostrophes_and_stops(transcript)),
        "reject_reason": reason,
        "transcript": F.when(ok, transcript),
    }


def encode_transcript_value(ts_ms: Column | str, text: Column | str) -> Column:
    """Compact JSON ``{"timestamp": "<ms>", "transcript": "<text>"}`` with non-ASCII left unescaped."""
    return F.to_json(F.struct(_c(ts_ms).cast("string").alias("timestamp"), _c(text).alias("transcript")))


def title_year(col: Column | str) -> tuple[Column, Column]:
    """The ``(YYYY)`` ending a title after a space, and its year; NULL when the title has none."""
    pattern = r" (\([0-9]{4}\))\z"
    c = _c(col)
    matched = F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))
    return matched, F.substring(matched, 2, 4).cast("int")


def match_pattern(col: Column | str, pattern: str) -> tuple[Column, Column]:
    """Whether the text contains a match of ``pattern``, and the first matched text (NULL if none)."""
    c = _c(col)
    hit = c.rlike(pattern)
    return hit, F.when(hit, F.regexp_extract(c, pattern, 0))


def parse_number(col: Column | str, comma: str = "decimal") -> Column:
    """Digits with an optional comma or full stop, trimmed, as DOUBLE; other text is NULL.

    ``comma='decimal'`` reads ``27,85`` as 27.85 (and ``1,600`` as 1.6); ``comma='thousands'``
    drops commas that separate groups of three digits, so ``1,600`` is 1600.
    """
    text = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    if comma == "thousands":
        ok = text.rlike(r"^[0-9]{1,3}(,[0-9]{3})*(\.[0-9]+)?\z|^[0-9]+(\.[0-9]+)?\z")
        return F.when(ok, F.regexp_replace(text, ",", "").cast("double"))
    if comma != "decimal":
        raise ValueError("comma must be 'decimal' or 'thousands'")
    return F.when(text.rlike(r"^[0-9]+([,.][0-9]+)?\z"), F.translate(text, ",", ".").cast("double"))
