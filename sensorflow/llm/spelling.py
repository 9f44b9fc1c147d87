"""Groups spelling variants: words that differ in one letter from a far more frequent one.

Two words are near if one inserted, deleted or replaced letter tells them apart.  Near
words are found through pairs of neighbouring letters, their grams:

1. Grams are ordered from rare to frequent.  A word's prefix holds its first three grams in
   this order; further places of its third gram belong to it too.
2. Of the prefix, the two grams that don't overlap and are rarest together are the word's
   pivots.  One changed letter leaves at least one of them whole.
3. So of two near words, the one whose prefix ends earlier in the order has a pivot that lies
   in the other's prefix.  The changed letter is before or behind it, so the words agree from
   the pivot to their end, or from their beginning to the pivot.  This limits the places of
   the gram and is what pivots and prefixes are joined on.  Of a word's two pivots, the one
   farther from the changed letter is only needed where the other isn't whole; then the words
   also agree beyond that other one.
4. Pairs found this way are verified by their edit distance.

Each pair is compared letter by letter as code points; only A-Z are lower-cased.  A null or
empty text has no words, repeated rows count each time, and an empty table has no words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage

#: So many of the most frequent grams have a rank; all others count as rarer than these.
RANKED_GRAMS = 10_000

_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0xC0, 0x100))
_FOLD = bytes(b if b in _LETTERS else 0x20 for b in range(256)).lower()


def only_letters(text: str | None) -> bytes:
    """One byte for each code point: the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z
    lower-cased, and a space for all others."""
    return text.encode("latin-1", "replace").translate(_FOLD) if text else b""


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = Counter()
            for body in batch.column(0):
                times.update(only_letters(body.as_py()).split())
            found = [(word.decode("latin-1"), n) for word, n in times.items() if len(word) >= min_letters]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

    return docs.select(text).mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """The most frequent grams, numbered from rare to frequent."""
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring(F.col("word"), at, F.lit(2))))
    times = words.select(grams.alias("gram")).groupBy("gram").count()
    top = times.orderBy(F.desc("count"), "gram").limit(RANKED_GRAMS).collect()
    return {row.gram: len(top) - nth for nth, row in enumerate(top)}


def pivots_and_prefix(word: str, ranks: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Places of the pivots and of the prefix, and where in the order the prefix ends."""
    order = [ranks.get(word[at:at + 2], 0) << 42 | ord(word[at]) << 21 | ord(word[at + 1]) for at in range(len(word) - 1)]
    last = sorted(order)[:3][-1]
    prefix = [at for at, gram in enumerate(order) if gram <= last]
    # best[k]: the lowest sum of ranks, and the places, of k grams without overlap among those so far; before: without the latest place.
    nothing = (0, [])
    best, before, latest = [nothing, None, None], [nothing, None, None], -2
    for at in prefix:
        free = best if latest < at - 1 else before
        now = [nothing] + [min((x for x in (best[k], free[k - 1] and (free[k - 1][0] + (order[at] >> 42), [*free[k - 1][1], at])) if x), default=None)
                           for k in (1, 2)]
        best, before, latest = now, best, at
    return best[2][1], prefix, last


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of near words in both directions, each once.

    Words of fewer than four letters have no two grams apart, so they are near to none."""
    words = words.where("length(word) > 3")
    ranks = words.sparkSession.sparkContext.broadcast(gram_ranks(words))  # of RANKED_GRAMS at most

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                (left, right), prefix, last = pivots_and_prefix(word, ranks.value)
                rows += [(word, last, True, word[:left + 2], word[right + 2:]), (word, last, True, word[:right + 2], ""),
                         (word, last, False, word[right:], word[:left]), (word, last, False, word[left:], "")]
                for at in prefix:
                    rows += [(word, last, True, word[:at + 2], None), (word, last, False, word[at:], None)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string()))],
                                             names=["word", "last", "begins", "same", "beyond"])

    entries = cut_lineage(words.select("word").mapInArrow(index, "word string, last long, begins boolean, same string, beyond string"))
    pivots = entries.where("beyond is not null")
    others = entries.where("beyond is null").select("begins", "same", F.col("word").alias("near"), F.col("last").alias("end"))
    beyond = F.when(F.col("begins"), F.endswith("near", "beyond")).otherwise(F.startswith("near", "beyond"))
    close = (F.col("last") <= F.col("end")) & (F.abs(F.length("word") - F.length("near")) <= 1) & beyond
    found = pivots.join(others, ["begins", "same"]).where(close & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def group_variants(words: DataFrame, times_as_frequent: int = 5) -> DataFrame:
    """``words`` (``word`` and ``n``) with ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's form is its most frequent near word (of equally frequent ones the first), if
    that is ``times_as_frequent`` times as frequent as the word.  Its root is the last of the
    forms that follow from each other, or the word itself.  Repeated words are one, with
    their counts added up; null is no word.
    """
    words = cut_lineage(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    far = -F.col("best.less") >= times_as_frequent * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far, F.col("best.near")).alias("form"),
        F.when(far, -F.col("best.less")).alias("form_n")))

    # A form is several times as frequent as its word, so few steps lead to the root; each round doubles them.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = cut_lineage(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
