"""Phrase mining against a plain version; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sensorflow.llm.phrases import mine_phrases, phrases_report
from tests.conftest import sf_dir


def plain_phrases(rows, top, min_count, covered_percent=80):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, times in counts.items():
        holders = Counter()
        for phrase, a in times.items():
            words = phrase.split(" ")
            if a >= min_count and len(words) > 2:
                for size in range(2, len(words)):
                    for i in range(len(words) - size + 1):
                        part = " ".join(words[i:i + size])
                        holders[part] = max(holders[part], a)
        kept = []
        for phrase, a in times.items():
            words = phrase.split(" ")
            if len(words) > 1 and a >= min_count and 100 * holders[phrase] < covered_percent * a:
                cuts = [(times[" ".join(words[:k])], times[" ".join(words[k:])]) for k in range(1, len(words))]
                score, k = min((2000000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
                kept.append((-score, -a, phrase.encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


def rows_of(df):
    return sorted(tuple(r[c] for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")) for r in df.collect())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["New", "york", "city", "hall", "über", "ice", "a", "b", "the", "of", "\x0bcold", "x\x1cy", "日本"]
    fixed = ["new york city hall", "the ice, of the ice", "a b a b a b", "über the top\nof", "the of the of the"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choice(words + fixed) for _ in range(rng.randrange(60)))) for _ in range(120)]
    return rows + [("en", None), ("en", ""), (None, " \t "), ("de", "one"), ("fr", "new york " * 3000), ("en", rows[0][1])]


@pytest.mark.parametrize("width", [2, 20_000])
@pytest.mark.parametrize("top", [3, 25, 10_000])
def test_same_as_counting_everything(spark, texts, top, width):
    docs = spark.createDataFrame([(*r, 1, 2) for r in texts], "lang string, text string, score int, size int").repartition(4)
    assert rows_of(mine_phrases(docs, top=top, min_count=5, width=width)) == plain_phrases(texts, top, 5)


def test_stored_documents(spark):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{sf_dir('0.01')}/documents.parquet").select("lang", "text").collect()]
    assert rows_of(phrases_report(spark, sf_dir("0.01"))) == plain_phrases(docs, 2000, 30)


def test_no_rows(spark):
    assert rows_of(mine_phrases(spark.createDataFrame([], "lang string, text string"))) == []
