"""Mines fixed phrases: words that occur together far more often than apart.

A phrase of two to four words scores ``2,000,000 * a / (l + r)``, where ``a`` counts the
phrase and ``l`` and ``r`` the two parts of a cut; its lowest-scoring cut counts.  The best
phrases of each language are found by growing phrases from their beginnings, best first:

1. All words are counted, then all pairs of frequent words.
2. No phrase that begins with ``p`` occurs more often than ``p``.  So none scores more than
   ``2,000,000 * a(p) / (l + a(p))``, where ``l`` counts the first word of ``p``.
3. In each round the beginnings with the highest bounds are extended: one pass over all texts
   counts the phrases that are one word longer, at either end.
4. A language is settled once no beginning that is still to be extended could lead to a
   score as high as that of its last phrase to report.

A phrase is dropped if a longer one that holds it is nearly as frequent.  The longest such
phrase is never more frequent than one with a single further word, so these are enough to tell.

Tasks know what to count from bit tables of one fixed size.  A bit may stand for several
phrases; then more is counted, but every count is of an exact phrase.

A null or empty text has no words, rows without a language form one of their own, repeated
rows count each time, and an empty table has no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage

LONGEST = 4
#: 64-bit numbers in a bit table: 8 MB.
TABLE_LONGS = 1 << 20
#: Bytes of text that a task gathers before it passes on its counts.
BYTES_AT_ONCE = 8_000_000

#: Stands for punctuation marks and line ends, which end a piece; no UTF-8 text has this byte.
_END = b"\xff"
_ENDS = bytes(_END[0] if chr(b) in ".,;:!?\n\v\f\r" else b for b in bytes(range(256)).lower())
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def marked_text(text: str) -> bytes:
    """The text with A-Z lower-cased, and each end of a piece as a word of its own."""
    return text.encode().translate(_ENDS).replace(_END, b" \xff ") + b" \xff"


def word_numbers(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))


def joined(numbers: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Numbers of phrases that are one word longer."""
    mixed = (numbers * _STEP + following) * _MIX
    return mixed ^ (mixed >> np.uint64(31))


def is_set(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    bits = numbers >> np.uint64(38)
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of the rows' ``lang`` and ``phrase``; of the same size for any number of rows."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for row, (lang, phrase) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                words = word_numbers(lang, phrase.encode().split(b" "))
                number = words[:1]
                for at in range(1, len(words)):
                    number = joined(number, words[at:at + 1])
                found[row] = number[0]
            bits = found >> np.uint64(38)
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], names=["place", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(number, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits"))
    rows, table = found.toArrow(), np.zeros(TABLE_LONGS, np.uint64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def count_in_texts(lang: str, texts: list[bytes], sizes: tuple[int, ...], frequent: np.ndarray | None,
                   open_: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase``, ``size`` and ``a`` of the phrases in marked texts that may matter.

    ``frequent`` holds the frequent words (or pairs, for phrases of three and more), ``open_``
    the phrases to be extended by a word at either end.
    """
    coded = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string())).flatten()
    coded = coded.filter(pc.greater(pc.binary_length(coded), 0)).dictionary_encode()
    ids, names = coded.indices.to_numpy(), coded.dictionary.view(pa.binary()).to_pylist()
    ends = np.flatnonzero(ids == names.index(_END))
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(ids))  # words up to the end of the piece
    if sizes != (1,):
        one = word_numbers(lang, names)[ids]
        common = is_set(frequent, one) if sizes == (2,) else is_set(frequent, joined(one[:-1], one[1:]))
    for size in sizes:
        n = max(len(ids) - size + 1, 0)
        fits = left[:n] >= size
        if size > 1:
            for k in range(len(common) - n + 1):
                fits &= common[k:k + n]
        if open_ is not None:
            shorter = one
            for k in range(1, size - 1):
                shorter = joined(shorter[:-1], one[k:])
            extended = is_set(open_, shorter)
            fits &= extended[:n] | extended[1:n + 1]
        at = np.flatnonzero(fits)
        firsts, times = _distinct([ids[at + k] for k in range(size)])
        parts = [coded.dictionary.take(pa.array(ids[at[firsts] + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(firsts), pa.string()), phrase, pa.array(np.full(len(firsts), size, np.int32)),
                                          pa.array(times.astype(np.int64))], names=["lang", "phrase", "size", "a"])


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct row and how often it occurs."""
    group = columns[0].astype(np.int64)
    for column in columns[1:]:
        _, group = np.unique(group, return_inverse=True)
        group = group * (int(column.max(initial=0)) + 1) + column
    _, firsts, times = np.unique(group, return_index=True, return_counts=True)
    return firsts, times


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], min_count: int, frequent: np.ndarray | None = None,
                  open_: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``a`` (its occurrences in all of ``docs``, ``min_count`` at least)."""
    tables = docs.sparkSession.sparkContext.broadcast((frequent, open_))  # two bit tables at most

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                yield from count_in_texts(lang, texts, sizes, *tables.value)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if text:
                    waiting[lang].append(marked_text(text))
                    held += len(text)
                if held >= BYTES_AT_ONCE:
                    yield from counted()
                    waiting, held = defaultdict(list), 0
        yield from counted()

    counted = docs.mapInArrow(read, "lang string, phrase string, size int, a long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def _begin(phrase: str, words: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def score(a: str, parts: str) -> Column:
    """Exact for any counts."""
    return F.expr(f"2000000 * cast({a} as decimal(20, 0)) div ({parts})")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``bound`` and, for the lowest-scoring cut, ``score``, ``l`` and ``r``.

    ``score`` is null as long as a part has not been counted."""
    part = lambda name, value: counts.select("lang", F.col("phrase").alias(name), F.col("a").cast("decimal(20,0)").alias(value))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", _begin("phrase", F.col("k")).alias("first"), _begin("phrase", F.col("k") - F.col("size")).alias("rest"))
    cuts = cuts.join(part("first", "l"), ["lang", "first"], "left").join(part("rest", "r"), ["lang", "rest"], "left")
    cuts = cuts.withColumn("score", score("a", "l + r"))
    lowest = F.min(F.struct("score", "k", "l", "r"))
    return cuts.groupBy("lang", "phrase", "size", "a").agg(
        F.when(F.count("score") == F.max("size") - 1, lowest).alias("cut"), F.max(F.when(F.col("k") == 1, score("a", "l + a"))).alias("bound")).select(
        "lang", "phrase", "size", "a", "bound", "cut.score", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", no_lang: str = "und", top: int = 2000, min_count: int = 30,
                 covered_percent: int = 80, width: int = 20_000) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score`` of
    the ``top`` phrases of each language.

    The first round extends the ``width`` best beginnings of a language, each further one four
    times as many; this changes the number of passes, not the result.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(no_lang)).alias("lang"), F.col(text).alias("text"))
    words = cut_lineage(count_phrases(docs, (1,), 1).groupBy("lang", F.when(F.col("a") >= min_count, F.col("phrase")).alias("phrase")).agg(
        F.sum("a").alias("a")))  # rare words of a language in one row
    total = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where("phrase is not null").select("lang", "phrase", F.lit(1).alias("size"), "a")
    pairs = cut_lineage(count_phrases(docs, (2,), min_count, bit_table(words)))
    frequent = bit_table(pairs)
    counts, extended = words.union(pairs), None
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    while True:
        nodes = cut_lineage(scored(counts.where("size > 1"), counts))
        done = nodes.where(f"size = {LONGEST}") if extended is None else nodes.join(extended, ["lang", "phrase"], "left_semi").union(
            nodes.where(f"size = {LONGEST}"))
        longer = counts.where("size > 2")
        holders = longer.select("lang", _begin("phrase", F.col("size") - 1).alias("phrase"), F.col("a").alias("more")).union(
            longer.select("lang", _begin("phrase", 1 - F.col("size")), "a")).groupBy("lang", "phrase").agg(F.max("more").alias("more"))
        best = (done.where("score is not null").join(holders, ["lang", "phrase"], "left")
                .where(F.col("more").isNull() | (100 * F.col("more") < covered_percent * F.col("a")))
                .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top))
        best = cut_lineage(best)

        last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        waiting = nodes.where(f"size < {LONGEST}")
        if extended is not None:
            waiting = waiting.join(extended, ["lang", "phrase"], "left_anti")
        waiting = waiting.join(last, "lang", "left").where("last is null or bound >= last")
        chosen = (waiting.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("bound"), "phrase")))
                  .where(F.col("place") <= width).select("lang", "phrase", "size"))
        # The last words of an extended phrase are extended too, as scores need the counts of both parts.
        ends = chosen.where("size > 2").select("lang", _begin("phrase", 1 - F.col("size")).alias("phrase"), F.col("size") - 1)
        chosen = chosen.union(ends).distinct().select("lang", "phrase")
        chosen = cut_lineage(chosen if extended is None else chosen.join(extended, ["lang", "phrase"], "left_anti"))
        if chosen.isEmpty():
            break
        found = count_phrases(docs, tuple(range(3, LONGEST + 1)), min_count, frequent, bit_table(chosen))
        counts = cut_lineage(counts.union(found).distinct())
        extended = chosen if extended is None else extended.union(chosen)
        width *= 4
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language in the documents of ``folder``."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
