"""Spelling variants against a plain version; all words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from sensorflow.llm.spelling import count_words, group_variants, near_words, pivots_and_prefix


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(times, factor=5):
    near = {w: [v for v in times if one_apart(w, v)] for w in times}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-times[v], v), default=None)
        form[word] = best if best and times[best] >= factor * times[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), times[w], len(near[w]), times.get(form[w])) for w in times)


@pytest.fixture(scope="module")
def words():
    rng, found = random.Random(5), {"aaaaaa", "aaaaaaa", "aaaaab", "ababab", "bababa", "abababa", "×÷éàüß", "×÷éàüÿ"}
    for letters in ("ab", "abcdeé", "abcdefghijklmnop"):
        for _ in range(60):
            word = "".join(rng.choice(letters) for _ in range(rng.randrange(6, 12)))
            for _ in range(6):
                found.add(word)
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", word[at] + "a", "b"]) + word[at + 1:]
    return {w: rng.choice([5, 6, 30, 31, 200, 5000]) for w in sorted(found) if len(w) >= 6}


def test_all_near_words(spark, words):
    found = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_forms_and_roots(spark, words):
    rows = group_variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, root string")).collect()
    assert sorted(map(tuple, rows)) == plain_variants(words)


def test_pivots_do_not_overlap(words):
    for word in words:
        pivots, prefix, _ = pivots_and_prefix(word, {"ab": 3, "ba": 2, "aa": 1})
        assert len(pivots) == 2 and pivots[1] - pivots[0] > 1 and set(pivots) <= set(prefix)


def test_counts(spark):
    texts = [None, "", "Straße İstanbul ABCDEFÀ abcdefÀ abcdefà", "abcdef1abcdef 日本abcdef", "abcdef " * 5000, "short", "short"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert dict(map(tuple, count_words(docs, min_count=1).collect())) == {w: n for w, n in want.items() if len(w) >= 6}


def test_no_rows(spark):
    assert group_variants(count_words(spark.createDataFrame([], "text string"))).collect() == []
