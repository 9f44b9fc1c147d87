"""Packs tokenised documents into training sequences of one length.

Best-fit decreasing: documents are cut into full windows first, and what is left of
them goes, longest first, into the open sequence with the least room that still fits.
A tree over room sizes finds that sequence.  Each task packs its own partition in
rounds of a bounded number of documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sensorflow.llm.texts import Remembered


class Rooms:
    """Open sequences by the room that is left in them.

    Node n of the tree tells whether any sequence below it is open: its children are
    2n and 2n + 1, its leaves the rooms from 0 to ``capacity``.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest room of ``size`` or more, and its sequence."""
        node = size + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node //= 2
                self.any[node] = 0
        return room, sequence


def pack(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of ``sizes`` tokens."""
    pieces, rests, sequence = [], [], 0
    for doc, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if size % capacity:
            rests.append((size % capacity, doc))
    rooms = Rooms(capacity)
    for size, doc in sorted(rests, key=lambda r: (-r[0], r[1])):
        room, at = rooms.take(size) or (capacity, sequence)
        sequence = max(sequence, at + 1)
        pieces.append((doc, sizes[doc] - size, size, at, capacity - room))
        if room > size:
            rooms.add(room - size, at)
    return pieces


_MARKS = b".,;:!?*$%&#|()-\""


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> Remembered:
    """Little-endian 32-bit ids by white-space separated word; kept by a worker from task to task.

    Right for tokenizers that drop white space and case, never join what white space
    separates, split words from the marks behind them, and hand the letters a to z to their
    model as they are: a word of these goes straight to it.  Letters alone are remembered
    longest, as they take the most time."""
    tokenizer = Tokenizer.from_str(vocabulary)
    model = tokenizer.model

    def encode(word: bytes) -> bytes:
        ids = tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode_letters(word: bytes) -> bytes:
        if not word.isascii():
            return encode(word)
        ids = [token.id for token in model.tokenize(word.decode())]
        return pack_ids(f"<{len(ids)}I", *ids)

    letters = Remembered(encode_letters, 100_000_000)

    def by_parts(word: bytes) -> bytes:
        core = word.rstrip(_MARKS).lower()
        if not (core.isalpha() or core.decode().lower().isalpha()):  # some letters leave a mark behind when lower-cased
            return encode(word)
        return letters[core] + (whole[word[len(core):]] if len(core) < len(word) else b"")

    whole = Remembered(by_parts, 36_000_000)
    return whole


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                   end_id: int = 1, round_bytes: int = 32_000_000) -> DataFrame:
    """Every token of every document in one piece: ``key``, ``start`` in the document,
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    ``tokenizer`` is the path of a vocabulary file for ``word_encoder``.
    ``end_id`` ends each document; a null or empty text has only this token.  Repeated rows
    are packed each on its own.  A task holds the tokens of at most one text beyond
    ``round_bytes`` at a time.  Sequence ids are unique, but have gaps between tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # one file of a few MB
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), *(T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in
                           ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sensorflow.llm.packing import word_encoder  # the worker's own, with what it remembers

        known, first = word_encoder(vocabulary.value), TaskContext.get().partitionId() << 33

        def packed(keys: list, tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = pack([len(t) // 4 for t in tokens], capacity)
            for at in range(0, len(pieces), 2000):
                doc, start, length, sequence, offset = zip(*pieces[at:at + 2000])
                ids = [tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc], key_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()), pa.array([first + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64())], names=schema.names)
            first += 1 + max(p[3] for p in pieces)

        keys, tokens, held, key_type = [], [], 0, None
        for batch in batches:
            key_type = batch.column(0).type
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = own.as_py()
                ids = b"".join(map(known.__getitem__, own.encode().split())) + end if own else end
                keys.append(name)
                tokens.append(ids)
                held += len(ids) + 100
                if held >= round_bytes:
                    yield from packed(keys, tokens)
                    keys, tokens, held = [], [], 0
        if keys:
            yield from packed(keys, tokens)

    return docs.select(key, text).mapInArrow(pack_part, schema)


def packed_sequences_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of every document of ``folder`` go, in sequences of 2,048."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
