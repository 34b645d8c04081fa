"""Pack documents into fixed-length training sequences with online bin packing and no shuffle.

Each document is placed at the fill level that minimizes the sum of squared open-window counts
across all levels. This keeps a range of gap sizes available, so most windows end up exactly
full. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from songmart.llm.columns import valid_utf8_text
from songmart.llm.tasks import Batches, rebatch_by_bytes, map_batches
from songmart.llm.tokenizing import ID_TYPE, worker_encoder

# A task flushes all of its open windows once they hold this many tokens.
MAX_OPEN_TOKENS = 2**23

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "phase",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_PIECES_PER_BATCH = 1000

# Larger batches have a lower share of distinct words, so they need fewer lookups overall.
_TEXT_BYTES_PER_BATCH = 6 * 2**20

# A sequence id is the partition id followed by this many bits for the index within the partition.
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A slice of a document's token `ids` from `start`; `doc_tokens` is the document's length."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class OpenWindows:
    """Partially filled windows, indexed by fill level. `counts` holds the number at each level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.tokens = 0
        self._at_level: dict[int, deque[list[Piece]]] = defaultdict(deque)

    def best_level(self, length: int) -> int:
        """Return the highest fill level that minimizes the sum of squares; 0 means a new window."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1], 0
        )
        removal_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        new_levels = levels + length
        insertion_delta = np.where(
            new_levels < self.capacity, 1 + 2 * self.counts[new_levels], 0
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to the best window, and yield that window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.counts[level] += 1
            self.tokens += level

    def close(self) -> Iterator[list[Piece]]:
        """Flush all windows, splitting the emptiest to fill the fullest. At most one is partial."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while gap and windows:
                piece = windows[0].pop()
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.tokens -= level
        return self._at_level[level].popleft()


def fill_windows(
    documents: Iterable[Piece], capacity: int, open_tokens: int = MAX_OPEN_TOKENS
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, with at most one partial window per flush."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            yield from windows.place(document.part(start, start + capacity))
        if windows.tokens >= open_tokens:
            yield from windows.close()
    yield from windows.close()


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    phase: Column | None = None,
) -> DataFrame:
    """Tokenize `docs(doc_id, text)`, append `end_id`, and pack into sequences of `capacity` tokens.

    Returns one row per document piece: `doc_id`, the piece's `start` and `length`, the document
    length `doc_tokens`, the `phase`, the `sequence_id` and `offset` in that sequence, and the token
    `ids` as little-endian uint32. A document is split only if it is longer than a sequence, or to
    fill the open windows when they are flushed.

    Each partition is packed in row order, and a sequence never mixes different `phase` values.
    The input should be read from files, so that a retried task sees the same order.
    Sequence ids are unique but not consecutive.

    Null or empty text produces only `end_id`. Duplicate rows are packed as separate documents,
    null ids are preserved, and other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Batches) -> Batches:
        rows = _generate_piece_rows(
            _tokenize_documents(batches, tokenizer_json.value, end_id), capacity
        )
        while chunk := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_PIECE_SCHEMA)

    texts = docs.select(
        spark_partition_id().alias("partition"),
        (lit(0) if phase is None else phase).cast("long").alias("phase"),
        col("doc_id").cast("long"),
        valid_utf8_text(),
    )
    return map_batches(texts, pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack` into one row per sequence, with `ids` and piece `offsets`.

    A short sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("phase", "sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "phase",
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        when(bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
    )


def _tokenize_documents(
    batches: Batches, tokenizer_json: str, end_id: int
) -> Iterator[tuple[tuple, Piece]]:
    """Yield each tokenized document as a single piece, keyed by `(partition, phase)`."""
    end_token = np.array(end_id, ID_TYPE).tobytes()
    for batch in rebatch_by_bytes(batches, size=_TEXT_BYTES_PER_BATCH):
        encoded = worker_encoder(tokenizer_json).encode(batch["text"])
        metadata = (
            batch[name].to_pylist() for name in ("partition", "phase", "doc_id")
        )
        for partition, phase, doc_id, ids in zip(*metadata, encoded):
            yield (partition, phase), Piece(
                doc_id, len(ids) // ID_TYPE.itemsize + 1, 0, ids + end_token
            )


def _generate_piece_rows(
    documents: Iterable[tuple[tuple, Piece]], capacity: int
) -> Iterator[tuple]:
    sequence_index = 0
    for (partition, phase), group in groupby(documents, key=itemgetter(0)):
        for window in fill_windows(map(itemgetter(1), group), capacity):
            sequence_id = partition << _SEQUENCE_BITS | sequence_index
            offset = 0
            for piece in window:
                doc_fields = piece.doc_id, piece.start, piece.length, piece.doc_tokens
                yield *doc_fields, phase, sequence_id, offset, piece.ids
                offset += piece.length
            sequence_index += 1
