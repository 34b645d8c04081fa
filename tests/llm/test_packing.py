"""Tests for sequence packing: token preservation, sum-of-squares placement and tokenizer parity."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from songmart.llm.packing import (
    OpenWindows,
    Piece,
    fill_windows,
    pack,
    assemble_sequences,
)
from songmart.llm.queries import TOKENIZER_FILE, packing_plan, read_table
from songmart.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def make_piece(length: int, doc_id: int = 0) -> Piece:
    return Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    rng = random.Random(1)
    parts = [
        *"aZΣß1.~'s \n\t\u00a0\u0301\u3000\x1f\U0001f3b5",
        "<|endoftext|>",
        "'ll",
        "x" * 50,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=30)) for _ in range(1500)),
    ]
    for batch in (
        [text and text.replace("~", "") for text in texts],
        texts,
        texts,
        [None, ""],
    ):
        actual = encoder.encode(pa.array(["skipped", *batch]).slice(1))
        assert actual == [reference_token_ids(tokenizer, text) for text in batch]


def test_piece_placement_minimizes_sum_of_squares():
    rng, windows = random.Random(2), OpenWindows(20)

    def compute_placement_cost(level: int, length: int) -> int:
        counts = windows.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:20] ** 2).sum()

    for length in rng.choices(range(3, 21), k=2000):
        levels = [
            level for level in range(21 - length) if level == 0 or windows.counts[level]
        ]
        min_cost = min(compute_placement_cost(level, length) for level in levels)
        list(windows.place(make_piece(length)))
        assert (windows.counts**2).sum() == min_cost


def test_open_windows_respect_token_limit_when_no_two_documents_fit_together():
    pending = [make_piece(6, doc_id) for doc_id in range(1000)]
    emitted_tokens = 0
    for window in fill_windows(
        (pending.pop() for _ in range(1000)), 10, open_tokens=300
    ):
        emitted_tokens += sum(piece.length for piece in window)
        assert 6 * (1000 - len(pending)) - emitted_tokens <= 300
    assert emitted_tokens == 6000


def test_packed_pieces_reconstruct_every_document(spark, tokenizer_file):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 30_000)]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(300)]
    pieces = pack(
        with_conflicting_columns(make_documents(spark, texts)),
        tokenizer_file,
        1,
        capacity=64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 64, pad_id=7).collect()
    }
    restored = defaultdict(bytes)
    for piece in pieces.orderBy("doc_id", "start").collect():
        assert len(restored[piece.doc_id]) == 4 * piece.start
        sequence = sequences[piece.sequence_id]
        restored[piece.doc_id] += sequence.ids[4 * piece.offset :][: 4 * piece.length]
    assert list(restored.values()) == [
        reference_token_ids(tokenizer, text, 1) for text in texts
    ]
    assert sum(row.length for row in sequences.values()) * 4 == sum(
        map(len, restored.values())
    )
    partial_sequences = [row for row in sequences.values() if row.length != 64]
    assert len(partial_sequences) <= 3 and "Exchange" not in get_physical_plan(pieces)
    for row in partial_sequences:
        padding = [] if row.length.bit_count() == 1 else [7] * (64 - row.length)
        assert np.frombuffer(row.ids, "<u4")[row.length :].tolist() == padding


def test_sample_packing_has_high_utilization_and_no_gaps(
    spark, training_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = read_table(spark, training_dir, "documents")
    ids_by_doc = {
        row.doc_id: reference_token_ids(tokenizer, row.text, 1)
        for row in docs.collect()
    }
    seq_lengths = defaultdict(int)
    for piece in packing_plan(spark, training_dir).orderBy("offset").collect():
        token_bytes = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start :][: 4 * piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_bytes) // 4,
            seq_lengths[piece.sequence_id],
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert sum(seq_lengths.values()) * 4 == sum(map(len, ids_by_doc.values()))
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.99 * 2048 * len(seq_lengths)


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert pack(make_documents(spark, []), tokenizer_file, 1).isEmpty()
