"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

Attention makes a piece of n tokens cost ``linear * n + quadratic * n**2``.
Pieces are placed in descending order, each into the cheapest sequence that
still has room for it, so that sequences are full *and* cost about the same
to train on.  Every task packs the documents of its own input split in
windows of bounded size: nothing is shuffled, and a retried task gives the
same sequences again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

# Splits a text into the stretches that byte-pair merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes, special: tuple[tuple[str, int], ...] = ()):
    """Byte-pair encoder for the content of a ``.tiktoken`` rank file and special tokens with their ids."""
    import tiktoken
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=dict(special))


class SequencePacker:
    """Packs the token arrays of one task; ``add`` and ``finish`` yield placed pieces.

    A placed piece is (document, start, ids, sequence number, offset).
    """

    def __init__(self, length: int, linear: float, quadratic: float, window: int):
        self.length, self.linear, self.quadratic, self.window = length, linear, quadratic, window
        self.sequences = 0
        self.waiting: list[tuple] = []
        self.waiting_tokens = 0

    def add(self, document, ids: np.ndarray) -> Iterator[tuple]:
        """Full-length pieces get a sequence of their own; the rest waits for its window."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield document, start, ids[start:start + self.length], self._new(1), 0
        if whole < len(ids):
            self.waiting.append((document, whole, ids[whole:]))
            self.waiting_tokens += len(ids) - whole
        if self.waiting_tokens >= self.window * self.length:
            yield from self._pack([self.length] * (self.waiting_tokens // self.length))

    def finish(self) -> Iterator[tuple]:
        """Pack what is left; the last tokens fill sequences whose lengths are powers of two."""
        whole, rest = divmod(self.waiting_tokens, self.length)
        powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        yield from self._pack([self.length] * whole + powers)

    def _new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _pack(self, capacities: list[int]) -> Iterator[tuple]:
        if not capacities:
            return
        first = self._new(len(capacities))
        size = np.array(capacities)
        room, cost = size.copy(), np.zeros(len(size))
        queue = sorted(self.waiting, key=lambda piece: -len(piece[2]))
        self.waiting = []
        for document, start, ids in queue:
            while len(ids):
                fits = room >= len(ids)
                if not fits.any():
                    fits = room > 0  # cut the piece: no sequence has room for all of it
                    if not fits.any():
                        self.waiting.append((document, start, ids))
                        break
                best = int(np.where(fits, cost, np.inf).argmin())
                taken = min(int(room[best]), len(ids))
                yield document, start, ids[:taken], first + best, int(size[best] - room[best])
                room[best] -= taken
                cost[best] += self.linear * taken + self.quadratic * taken * taken
                start, ids = start + taken, ids[taken:]
        self.waiting_tokens = sum(len(piece[2]) for piece in self.waiting)


def bounded_parts(pieces: Iterator[tuple], max_tokens: int = 1 << 18) -> Iterator[list[tuple]]:
    """Gather placed pieces into lists that end once they hold ``max_tokens`` token ids.

    Every list becomes one batch, of which both sides of the pipe to Python hold copies.
    """
    part, tokens = [], 0
    for piece in pieces:
        part.append(piece)
        tokens += len(piece[2])
        if tokens >= max_tokens:
            yield part
            part, tokens = [], 0
    if part:
        yield part


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 1024, linear: float = 1.0,
                   quadratic: float = 1 / 1024, end_token: int = 0, window: int = 512,
                   special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``ids`` (token ids as little-endian unsigned 32-bit integers),
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ranks`` is the content of a ``.tiktoken`` file.  A text that holds one of
    the ``special_tokens`` gets its id there; without them their strings
    are ordinary text.  Every document ends
    with ``end_token``; a null or empty text is that token alone.  Each token
    lies in exactly one piece.  All sequences are full, except that each
    input split ends with a few whose lengths are powers of two.  Repeated
    rows are packed as often as they occur.  Other input columns, whatever
    their names, are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = StructType([
        StructField("doc_id", id_type), StructField("start", LongType()), StructField("ids", BinaryType()),
        StructField("length", LongType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    special = tuple((special_tokens or {}).items())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(shared.value, special)
        packer = SequencePacker(length, linear, quadratic, window)
        base = TaskContext.get().partitionId() << 33
        id_arrow = None

        def pieces() -> Iterator[tuple]:
            nonlocal id_arrow
            for rows in batches:
                id_arrow = rows.schema.field(0).type
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                    ids = np.array(encoder.encode(text.as_py() or "", allowed_special="all") + [end_token], "<u4")
                    yield from packer.add((doc_id, len(ids)), ids)
            yield from packer.finish()

        for part in bounded_parts(pieces()):
            documents, starts, ids, sequences, offsets = zip(*part)
            arrays = [pa.array([d[0] for d in documents], id_arrow), pa.array(starts, pa.int64()),
                      pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([len(i) for i in ids], pa.int64()),
                      pa.array([d[1] for d in documents], pa.int64()),
                      pa.array([base + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
