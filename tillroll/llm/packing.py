"""Harmonic packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# tiktoken fails on a run of about a million blanks; runs from this length on are kept from it.
LONG_BLANKS = 100_000
# A rest of at most this share of the capacity is not cut again.
LEAST_SHARE = 1 / 24
PIECES = (
    "key {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document.

    Class k holds pieces of which k, and no more, fit into a sequence.  A piece
    is the largest whole k-th part of the capacity that the rest of the document
    fills, so a full bin of its class has no room left; only a last small rest
    keeps its own length.
    """
    start = 0
    while start < tokens:
        rest = tokens - start
        parts = -(-capacity // rest)
        length = capacity // parts
        if length > rest or rest <= capacity * LEAST_SHARE:
            length, parts = rest, capacity // rest
        yield start, length, parts
        start += length


class Packer:
    """Fills the bins of each class with a fixed count of pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_sequence, offset)
            offset += piece[2]
        self.next_sequence += 1

    def add(self, parts: int, piece: tuple) -> Iterator[tuple]:
        """Add a piece (key, start, length, ids, tokens); yield a bin's pieces once it is full."""
        waiting = self.open[parts]
        waiting.append(piece)
        if len(waiting) == parts:
            del self.open[parts]
            yield from self._close(waiting)

    def finish(self) -> Iterator[tuple]:
        """Put what is left of each class together, largest piece first."""
        bins: list[list[tuple]] = []
        room: list[int] = []
        left = [p for pieces in self.open.values() for p in pieces]
        for piece in sorted(left, key=lambda p: -p[2]):
            fit = next((i for i, r in enumerate(room) if r >= piece[2]), None)
            if fit is None:
                bins.append([])
                room.append(self.capacity)
                fit = len(bins) - 1
            bins[fit].append(piece)
            room[fit] -= piece[2]
        for pieces in bins:
            yield from self._close(pieces)


def load_tokenizer(ranks: bytes):
    """A tiktoken encoder from the lines of a rank file."""
    import tiktoken

    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_level",
        pat_str=SPLIT,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens={},
    )


def load_encoder(ranks: bytes, definition: bytes) -> Callable[[str], list[int]]:
    """A function that gives a text's ids as the tokenizers library does by default.

    ``definition`` is the vocabulary in that library's JSON format.  tiktoken finds
    the same ids in less time, but it doesn't know the added tokens, such as
    ``<|endoftext|>``, and fails on very long runs of blanks.  Texts that hold
    either are encoded with the tokenizers library itself.
    """
    quick = load_tokenizer(ranks)
    added = [token["content"] for token in json.loads(definition)["added_tokens"]]

    @cache
    def complete():
        from tokenizers import Tokenizer

        return Tokenizer.from_buffer(definition)

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or (
            len(text) >= LONG_BLANKS
            and any(m.end() - m.start() >= LONG_BLANKS for m in re.finditer(r"\s+", text))
        ):
            return complete().encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return encode


def read_vocabulary(path: str) -> tuple[bytes, bytes]:
    """A rank file, and the JSON definition of the same name beside it."""
    with open(path, "rb") as ranks, open(f"{os.path.splitext(path)[0]}.json", "rb") as definition:
        return ranks.read(), definition.read()


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise the documents and pack them into sequences of ``capacity`` tokens.

    ``vocabulary`` is the path of a rank file of a byte-level vocabulary, with its
    JSON definition beside it; both are read where the job is started.  Each document's ids are followed by ``end_id``, so
    a null or empty text is one token.  Documents are cut into pieces of a k-th
    part of a sequence; each worker fills its own bins with k pieces of class k
    and at its end puts the pieces of unfilled bins together.  Nothing is
    shuffled, and a worker holds less than one bin per class.

    Returns one row per piece: the key, ``start`` and ``length`` in the
    document's ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and the piece's ``offset`` in the sequence.  A sequence is to
    be padded from the end of its last piece to ``capacity``.  Sequence ids are
    unique, with gaps between workers.  Rows with null or repeated keys are
    packed like any other.
    """
    files = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.schema[key].dataType.simpleString()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(*files.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def table(rows):
            out = pd.DataFrame(rows, columns=names)
            return out.astype({"key": "Int64"}) if kind in ("bigint", "int") else out

        for frame in frames:
            rows: list[tuple] = []
            for name, body in zip(frame["key"].tolist(), frame["text"].tolist()):
                ids = np.array([*encode(body or ""), end_id], dtype="<u4")
                name = None if name is pd.NA or name != name else name
                for start, length, parts in cut(len(ids), capacity):
                    piece = (name, start, length, ids[start : start + length].tobytes(), len(ids))
                    rows.extend(packer.add(parts, piece))
                if len(rows) >= 4096:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInPandas(pack, PIECES.format(key=kind))
        .withColumnRenamed("key", key)
    )


def vocabulary_path() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces in sequences of 1024 tokens, with each piece's digest."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
