"""Rank-order profiles against a plain version of the distance, and on held-out texts made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from meteoflow.llm import languages

SCHEMA = "doc_id long, text string, lang string, score double, rank int"
SYLLABLES = {"xx": ["ka", "lo", "mi", "ren", "tu"], "yy": ["sch", "ung", "ber", "ö", "heit"], "zz": ["日本", "語", "の", "です", "ます"]}


def made_up(n=40):
    pick = random.Random(5)
    rows = []
    for lang, parts in SYLLABLES.items():
        for _ in range(n):
            words = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 4))) for _ in range(pick.randrange(5, 60))]
            rows.append((" ".join(words).capitalize() + ".", lang))
    return rows


def runs_of(text):
    """Counts of all runs of one to three characters of each word with its edges."""
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        word = f"\1{word}\1"
        counts.update(word[i:i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1) if word[i:i + n] != "\1")
    return counts


def as_number(run):
    value = 0
    for char in run:
        value = value << 21 | ord(char)
    return value


def test_runs_are_counted_in_whole_texts(monkeypatch):
    text = "Der Fluß, l'été 2024!\n日本語 … a"
    expected = {as_number(run): n for run, n in runs_of(text).items()}
    for block in (1 << 20, 3):
        monkeypatch.setattr(languages, "_BLOCK", block)
        assert dict(zip(*(part.tolist() for part in languages.run_counts(text)))) == expected


def test_held_out_texts_get_their_language_and_the_least_distance(spark):
    rows = made_up()
    frame = spark.createDataFrame([(i, text, lang, 0.5, 1) for i, (text, lang) in enumerate(rows)], SCHEMA)
    profiles = languages.fit_profiles(frame, F.col("doc_id") % 2 == 0)
    found = {r["doc_id"]: r for r in languages.detect_languages(frame, profiles).collect()}
    order = {}
    for lang in SYLLABLES:
        counts = Counter()
        for i, (text, own) in enumerate(rows):
            if own == lang and i % 2 == 0:
                counts += runs_of(text)
        order[lang] = {run: rank for rank, (run, _) in enumerate(
            sorted(counts.items(), key=lambda c: (-c[1], as_number(c[0])))[:languages.PROFILE])}
    for i, (text, lang) in enumerate(rows):
        own = [run for run, _ in sorted(runs_of(text).items(), key=lambda c: (-c[1], as_number(c[0])))[:languages.PROFILE]]
        away = {name: sum(abs(rank - ranks[run]) if run in ranks else languages.PROFILE for rank, run in enumerate(own))
                for name, ranks in order.items()}
        best = min(away, key=lambda name: (away[name], name))
        assert (found[i]["lang_pred"], round(found[i]["score"], 9)) == (best, round(1 - away[best] / len(own) / languages.PROFILE, 9))
        assert best == lang


def test_texts_without_letters_and_empty_tables(spark):
    odd = [(1, None, "xx", 0.1, 1), (2, "", None, 0.1, 1), (3, "12 !? \n", "xx", 0.1, 1), (None, "ka lo", "xx", 0.1, 1),
           (4, "kalo " * 100_000, "xx", 0.1, 1), (4, "kalo " * 100_000, "xx", 0.1, 1), (5, "日本", "zz", 0.1, 1)]
    frame = spark.createDataFrame(odd, SCHEMA)
    profiles = languages.fit_profiles(frame, F.lit(True))
    found = sorted(((r[0] or 0, r[1]) for r in languages.detect_languages(frame, profiles).collect()))
    assert found == [(0, "xx"), (1, "und"), (2, "und"), (3, "und"), (4, "xx"), (4, "xx"), (5, "zz")]
    nothing = languages.fit_profiles(frame.where("false"), F.lit(True))
    assert {r["lang_pred"] for r in languages.detect_languages(frame, nothing).collect()} == {"und"}
    assert languages.detect_languages(frame.where("false"), profiles).count() == 0
