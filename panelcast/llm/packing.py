"""Pack tokenized documents into training sequences using online sum-of-squares bin packing (Csirik et al. 2006)."""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.token_ids import ID_TYPE, Tokenization
from panelcast.llm.words import slice_batches

PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
SEQUENCES_PER_STREAM = 1 << 32
SEQUENCES_PER_BATCH = 256
MAX_OPEN_TOKENS = 1 << 24


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    document: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer for one partition. ``counts[h]`` is the number of open sequences at fill level ``h`` tokens.

    Each piece is placed to minimize the sum of the squared counts. This keeps gaps of many different sizes available,
    so later pieces often fill a sequence exactly.
    """

    def __init__(
        self, capacity: int, max_padding: int, max_open_tokens: int = MAX_OPEN_TOKENS
    ) -> None:
        self.capacity = capacity
        self.max_padding = max_padding
        self.max_open_tokens = max_open_tokens
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open = 0

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, or 0 to open a new sequence. Ties go to the highest level."""
        source_counts = self.counts[: self.capacity - size + 1]
        # The squared count changes by 1 - 2n at the source level and by 2n + 1 at the destination level.
        # Empty and full sequences are excluded from the sum.
        cost_delta = 2 * (self.counts[size:] - source_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack a stream of documents, yielding each sequence as soon as it is closed."""
        for piece in documents:
            while len(piece.ids) > self.capacity:
                head, piece = piece.cut(self.capacity)
                yield [head]
            yield from self._place(piece)
            if self._open * self.capacity >= self.max_open_tokens:
                yield from self._close_all()
        yield from self._close_all()

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = self.best_level(len(piece.ids))
        sequence = []
        if level:
            sequence = self._windows[level].pop()
            self.counts[level] -= 1
            self._open -= 1
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield sequence
        else:
            self._windows[level].append(sequence)
            self.counts[level] += 1
            self._open += 1

    def _close_all(self) -> Iterator[list[Piece]]:
        """Flush the open sequences, fullest first, filling gaps over ``max_padding`` with tokens from the emptiest."""
        sequences = deque(
            sequence
            for level in sorted(self._windows)
            for sequence in self._windows.pop(level)
        )
        self.counts[:] = self._open = 0
        while sequences:
            sequence = sequences.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in sequence)
            while gap > self.max_padding and sequences:
                head, remainder = sequences[0].pop().cut(gap)
                sequence.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    sequences[0].append(remainder)
                elif not sequences[0]:
                    sequences.popleft()
            yield sequence


def pack_documents(
    documents: DataFrame,
    tokenization: Tokenization,
    eos_id: int,
    capacity: int = 4096,
    max_padding: int = 64,
    stream_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Documents are partitioned and sorted by a seeded hash, with about ``stream_bytes`` of text per partition, so the
    result does not depend on input partitioning or order. Each partition is packed by one task. Open sequences are
    flushed at the end of the partition and whenever their total capacity reaches ``max_open_tokens``, which bounds task
    memory without dropping tokens. A document is split only if it is longer than a sequence, or during a flush to fill
    a gap larger than ``max_padding``; set ``max_padding`` to ``capacity`` to split only oversized documents.

    Returns one row per piece: the document id, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and ``token_ids`` as little-endian unsigned
    32-bit integers.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("Need capacity >= 1 and max_padding >= 0")
    texts = documents.select(
        documents[id_col].alias("id"), documents[text_col].alias("text")
    )
    total_bytes = (
        texts.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 1
    )
    hashed = texts.withColumn("draw", F.xxhash64(F.lit(seed), "id", "text"))
    partitioned = hashed.repartition(
        math.ceil(total_bytes / stream_bytes), "draw"
    ).sortWithinPartitions("draw", "id")
    schema = StructType.fromDDL(
        f"id {texts.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = tokenization.encoder()
        eos = np.array([eos_id], ID_TYPE)
        for batch in slice_batches(batches):
            for doc_id, ids in zip(batch["id"].to_pylist(), encode(batch["text"])):
                yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = SumOfSquaresPacker(capacity, max_padding, max_open_tokens).pack(
            tokenize_batches(batches)
        )
        first_id = TaskContext.get().partitionId() * SEQUENCES_PER_STREAM
        for sequence_batch in batched(
            enumerate(sequences, first_id), SEQUENCES_PER_BATCH
        ):
            rows = [
                row for sequence in sequence_batch for row in _piece_rows(*sequence)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return partitioned.mapInArrow(pack_partition, schema).withColumnRenamed(
        "id", id_col
    )


def _piece_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield piece.document, piece.start, len(
            piece.ids
        ), piece.doc_tokens, sequence_id, offset, piece.ids.tobytes()
        offset += len(piece.ids)
