"""Harmonic packing of token sequences.

A capacity C is divided into classes: class i holds pieces of at most C/i ids,
and each of its sequences takes exactly i pieces.  A sequence is therefore full
by count alone, and every worker fills the sequences of its own pieces without
asking others.  A document that would waste much of its class's room is cut:
a piece that fits the next class exactly is taken off and the rest is classed
again.  Very small pieces share the last class and fill its sequences by length.

What a worker has left in unfinished sequences is few, for any input.  These
pieces meet by class, those of a few workers at a time, until one sequence a
class is unfinished; its pieces are packed by decreasing length.

Null and empty texts hold the end id alone.  Repeated rows are packed each.  An
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import staged
from riskframe.sources.tables import read_table

CAPACITY = 4096
CLASSES = 64
END_ID = 2
#: Share of a class's room that a piece may leave empty before it is cut.
SLACK = 1 / 64
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker remembers; the store is emptied when it is full.
REMEMBERED_WORDS = 400_000

PIECE = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
LEFT = PIECE + ", size_class int, worker int"
#: Workers whose unfinished sequences of a class meet in one group.
WORKERS_PER_GROUP = 16


#: A run of ASCII or Latin-1 letters, and ASCII signs after it that start no contraction or special token.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=>?@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, str]:
    """For each Latin-1 letter, the signs by which byte-level vocabularies write its UTF-8 bytes."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    sign = {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}
    return {c: "".join(sign[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class WordIds:
    """Token ids of whole texts as little-endian 32-bit bytes.

    The vocabulary never joins ids over white space, nor over the end of a run
    of letters, so each distinct word is encoded only once and the usual ones
    without the tokenizer's normaliser.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _ids(self, word: str) -> bytes:
        plain = PLAIN_WORD(word)
        if not plain:
            return self._encoded(word)
        letters, signs = plain.groups()
        letters = letters.lower()
        ids = self.parts.get(letters)
        if ids is None:
            tokens = self.model.tokenize(letters if letters.isascii() else letters.translate(self.letters))
            ids = self.parts[letters] = pack_ids(f"<{len(tokens)}I", *[t.id for t in tokens])
        if signs and signs not in self.parts:
            self.parts[signs] = self._encoded(signs)
        return ids + self.parts[signs] if signs else ids

    def __call__(self, text: str) -> bytes:
        words, known = text.replace("\n", " ").split(" "), self.known
        ids = [*map(known.get, words)]
        if None in ids:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                self.parts.clear()
            for k, word in enumerate(words):
                if ids[k] is None:
                    ids[k] = known[word] = known.get(word) or self._ids(word)
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this worker, which keeps its words from task to task."""
    return WordIds(path)


def size_class(length: int, capacity: int = CAPACITY, classes: int = CLASSES) -> int:
    """The largest i, up to ``classes``, for which i pieces of this length fit."""
    return min(capacity // length, classes)


def cut_lengths(length: int, capacity: int = CAPACITY, classes: int = CLASSES, slack: float = SLACK) -> list[int]:
    """Piece lengths of a document so that each piece nearly fills its class's room."""
    pieces = []
    while length > capacity:
        pieces.append(capacity)
        length -= capacity
    while length:
        i = size_class(length, capacity, classes)
        room = capacity // i
        if i == classes or room - length <= slack * room:
            pieces.append(length)
            break
        pieces.append(capacity // (i + 1))
        length -= pieces[-1]
    return pieces


class _Filler:
    """Open sequences, one a class; a piece is a list that ends in sequence, offset, class and worker."""

    def __init__(self, level: int, capacity: int, classes: int):
        self.worker = TaskContext.get().partitionId()
        self.next_id, self.capacity, self.classes = (self.worker * 16 + level) << 32, capacity, classes
        self.open: dict[int, list[list]] = {}
        self.used: dict[int, int] = {}

    def close(self, i: int) -> list[list]:
        offset = 0
        pieces = self.open.pop(i, [])
        self.used.pop(i, None)
        for piece in pieces:
            piece[5:7] = self.next_id, offset
            offset += piece[2]
        self.next_id += 1
        return pieces

    def add(self, piece: list) -> list[list]:
        """Take a piece; return those of the sequence that it completed, if any."""
        i, length = piece[7], piece[2]
        done = []
        if i == self.classes and self.used.get(i, 0) + length > self.capacity:
            done = self.close(i)
        self.open.setdefault(i, []).append(piece)
        self.used[i] = self.used.get(i, 0) + length
        if i < self.classes and len(self.open[i]) == i:
            done = self.close(i)
        return done

    def rest(self) -> list[list]:
        return [piece for pieces in self.open.values() for piece in pieces]


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "size_class", "worker"]


def _frame(pieces: list[list]) -> pd.DataFrame:
    frame = pd.DataFrame(pieces, columns=COLUMNS)
    for c in ("doc_id", "sequence_id", "offset"):
        if frame[c].isna().any() or not len(frame):
            frame[c] = frame[c].astype("object" if c == "doc_id" else "Int64")
    return frame


def pack(docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], id_col: str = "doc_id",
         text_col: str = "text", capacity: int = CAPACITY, classes: int = CLASSES) -> DataFrame:
    """One row per piece: where its ids lie in the document and in its sequence.

    ``encoder`` makes, inside each worker, the function from a text to its ids
    as little-endian 32-bit bytes; the end id follows them.
    """
    end = np.array([END_ID], "<u4").tobytes()
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, fill = encoder(), _Filler(0, capacity, classes)
        for batch in batches:
            done = []
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = (ids_of(text) if isinstance(text, str) else b"") + end
                start = 0
                for length in cut_lengths(len(ids) // 4, capacity, classes):
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    done += fill.add([None if pd.isna(doc_id) else doc_id, start, length, crc, len(ids) // 4,
                                      None, None, size_class(length, capacity, classes), fill.worker])
                    start += length
            yield _frame(done)
        yield _frame(fill.rest())

    def refill(level: int) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fill = _Filler(level, capacity, classes)
            for batch in batches:
                yield _frame([p for piece in batch.astype("object").values.tolist() for p in fill.add(piece)])
            yield _frame(fill.rest())
        return run

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        bins: list[list] = []
        for piece in group.sort_values(["length", "doc_id", "start"], ascending=False).astype("object").values.tolist():
            at = next((b for b in bins if b[0] + piece[2] <= capacity), None)
            if at is None:
                bins.append(at := [0, (3 << 60) // 4 + len(bins)])
            piece[5:7] = at[1], at[0]
            at[0] += piece[2]
            at.append(piece)
        return _frame([p for b in bins for p in b[2:]])

    columns = LEFT.format(id=id_type)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = staged(texts.mapInPandas(encode, columns), "packed-pieces")
    full, left = pieces.where("sequence_id is not null"), pieces.where("sequence_id is null")
    groups, level = (left.agg(F.max("worker")).first()[0] or 0) + 1, 0
    while groups > 1:
        groups, level = -(-groups // WORKERS_PER_GROUP), level + 1
        met = left.withColumn("worker", F.floor(F.col("worker") / WORKERS_PER_GROUP).cast("int"))
        pieces = staged(met.repartition("size_class", "worker").mapInPandas(refill(level), columns), "packed-rest")
        full, left = full.union(pieces.where("sequence_id is not null")), pieces.where("sequence_id is null")
    return full.union(left.groupBy().applyInPandas(finish, columns)).drop("size_class", "worker")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by the public word vocabulary in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(docs, lambda: word_ids(path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 ids."""
    return pack_documents(read_table(spark, folder, "documents"))
