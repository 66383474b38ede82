"""Rule-based quality filter: one projection over every text, compiled from a threshold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.common import WHITE_SPACE

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is it that was for on with as be at by this from are "
    "der die und das von zu den mit ist ein eine nicht auf für im des sich "
    "le la les de des et un une est que qui dans en du pour pas sur au avec "
    "el los las y del que en un una es se no por con para su lo"
).split()

SYMBOLS = "#*$%&|<>"

# metric, least allowed value, largest allowed value (None: no bound)
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 50, None),
    ("mean_word_length", 2.5, 14),
    ("symbols_per_word", None, 0.1),
    ("n_stop_words", 3, None),
    ("dup_line_share", None, 0.3),
)


def _replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of the ``characters`` replaced; one plain search each is faster than a pattern."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, grams: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")
        )
        return F.aggregate(places, start, step, lambda acc: acc["n"])

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
        hits = F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
        return covered(F.sort_array(F.transform(hits, lambda x: x["at"])))

    ordered = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(_bound(ordered, repeated))


def _verdict(thresholds) -> Column:
    checks = [F.lit(True)]
    for metric, low, high in thresholds:
        checks += [F.col(metric) >= low] if low is not None else []
        checks += [F.col(metric) <= high] if high is not None else []
    verdict = checks[0]
    for check in checks[1:]:
        verdict = verdict & check
    return verdict


def apply_quality_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Measure every text and judge it by a table of thresholds.

    Returns ``doc_id`` with the measures ``n_words``, ``word_chars``,
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words inside three-word windows that occur
    twice or more), ``n_stop_words`` (different function words present), the ratios named in the table, ``base_failed`` (under 50
    words, or over half of them repeated) and ``kept``.

    Everything is built-in SQL evaluated row by row, without a shuffle.  Windows
    are compared by a 64-bit hash.  A null or empty text has no words and fails.
    Rows are judged one by one, so repeated rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("body"),
        F.array_remove(F.split(_replaced(text, WHITE_SPACE[1:], " "), " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    gram = lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))
    grams = split.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "grams", F.slice(F.transform("words", gram), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    )
    without = lambda characters: F.length(_replaced(F.col("body"), characters, ""))
    measured = grams.select(
        "doc_id",
        "n_words",
        without(WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length("body") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("grams")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_text_lines"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
    )
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    rated = measured.select(
        "*",
        per_word("word_chars").alias("mean_word_length"),
        per_word("n_symbols").alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_text_lines"), F.lit(1))).alias("dup_line_share"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )
    return rated.withColumn("kept", ~F.col("base_failed") & _verdict(thresholds)).drop("n_text_lines")
