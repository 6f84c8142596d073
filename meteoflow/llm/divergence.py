"""Quality rules: plain counts of a text, and its distance from its language.

A text that passes the base rules is compared with every language reference:
the Jensen-Shannon distances between their histograms of character classes
and of common words. It is kept if one language is near enough. References
are the mean histograms of the corpus's own documents in that language.
Everything here is a Spark column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.sources.tables import materialize

#: The most common words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
}
#: Character classes as patterns; what is left of the words is the last class.
CHARACTER_CLASSES = {"capitals": "[A-Z]+", "digits": "[0-9]+", "marks": "[.,;:!?'\"()-]+", "symbols": "[#*$%&|<>]+"}
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Largest distances at which a text still counts as its language.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.2, 0.25

_BLANKS = " \t\n\x0b\x0c\r"
_VOCABULARY = sorted({word for own in COMMON_WORDS.values() for word in own})


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows that occur twice or more."""
    rest = F.greatest(F.size(words) - (window - 1), F.lit(0))
    windows = F.arrays_zip(*[F.slice(words, i + 1, rest).alias(str(i)) for i in range(window)])
    keys = F.transform(windows, lambda w: F.xxhash64(w))

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        places = _let(placed, lambda p: F.filter(
            F.arrays_zip(p.alias("a"), F.slice(p, 2, F.size(p)).alias("b")), lambda x: x["a"]["key"] == x["b"]["key"]))
        spans = F.transform(places, lambda x: F.concat(*[F.sequence(x[s]["at"], x[s]["at"] + (window - 1)) for s in "ab"]))
        return F.size(F.array_distinct(F.flatten(spans)))

    return _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))


def text_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, the base counts, classes, common) of every row; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        F.col("doc_id"), F.col("lang"), text.alias("text"),
        F.split(F.btrim(text, F.lit(_BLANKS)), "[ \\t-\\r]+").alias("words"), F.split(text, "\n").alias("lines"))
    some = F.col("words")[0] != ""
    lines = F.filter("lines", lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    length = F.length("text")
    return split.select(
        "doc_id", "lang", F.when(some, F.size("words")).otherwise(0).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*[length - F.length(F.regexp_replace("text", p, "")) for p in CHARACTER_CLASSES.values()]).alias("classes"),
        _let(F.filter("words", lambda w: w.isin(_VOCABULARY)), lambda common: F.array(
            *[F.size(common) - F.size(F.array_remove(common, w)) for w in _VOCABULARY])).alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the counted kinds and, last, of all others."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    sum_of = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    return F.concat(F.transform(counts, lambda x: x / whole), F.array((total - sum_of) / whole))


def jensen_shannon(p: Column, q: list[float]) -> Column:
    """Distance, from 0 to 1, of two histograms of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    reference = F.array(*map(F.lit, q))
    parts = F.zip_with(p, reference, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def judge_texts(documents: DataFrame) -> DataFrame:
    """Counts and verdicts of every row of `documents` (doc_id, text, lang).

    base_failed: fewer than 50 words, or more than half of them in repeated
    windows of three. kept: passed, and near a language. Languages without a
    word list add no reference; if no language has one, what passes the base
    rules is kept. Repeated rows are judged each.
    """
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = materialize(text_counts(documents).select(
        "*", F.col("classes")[len(CHARACTER_CLASSES) - 1].cast("long").alias("n_symbols"), base_failed.alias("base_failed"),
        _shares(F.col("classes"), F.col("word_chars")).alias("class_shares"),
        _shares(F.col("common"), F.col("n_words")).alias("word_shares")))
    sizes = {"class_shares": len(CHARACTER_CLASSES) + 1, "word_shares": len(_VOCABULARY) + 1}
    means = [F.avg(F.col(name)[i]).alias(f"{name}{i}") for name, n in sizes.items() for i in range(n)]
    references = counts.where(~F.col("base_failed") & F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(*means).collect()
    near = F.lit(not references)
    for row in references:
        by_class, by_word = (jensen_shannon(F.col(name), [row[f"{name}{i}"] for i in range(n)]) for name, n in sizes.items())
        near |= (by_class <= MOST_CLASS_DISTANCE) & (by_word <= MOST_WORD_DISTANCE)
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & near).alias("kept"), "class_shares", "word_shares", "lang")
