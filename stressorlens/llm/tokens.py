"""Token ids of many texts with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

PIECES_AT_ONCE = 16_384
LINE_PIECES = 64


class _Numbers(dict):
    """Numbers pieces in the order in which they are first met."""

    def __missing__(self, piece: bytes) -> int:
        self[piece] = number = len(self)
        return number


class TokenEncoder:
    """Encodes texts by a tokenizer file; equal to its ``encode`` without special tokens.

    If the tokenizer drops white space, a text's ids are those of its
    white-space separated pieces in turn, so each distinct piece is encoded once
    and looked up afterwards.  At most ``max_pieces`` pieces are remembered at the
    start of a call.  Other tokenizers encode each text as a whole.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_pieces = max_pieces
        one, two, both = (self._ids([t])[0] for t in ("a", "b", "a \n b"))
        self.by_piece = both == one + two
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.numbers, self.starts, self.ids = _Numbers(), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text as unsigned 32-bit numbers."""
        if not self.by_piece:
            return [np.array(ids, np.uint32) for ids in self._ids([t.decode("utf-8", "replace") for t in texts])]
        if len(self.numbers) > self.max_pieces:
            self._forget()
        known = len(self.numbers)
        numbered = [np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
                    for pieces in map(bytes.split, texts)]
        if len(self.numbers) > known:
            self._learn(islice(self.numbers, known, None))
        return [self._joined(pieces) for pieces in numbered]

    def _learn(self, new: Iterator[bytes]) -> None:
        # The tokenizer's own objects take far more room than ids, so only some ten thousand pieces are in its hands at once.
        counts, found = [], [self.ids]
        for pieces in iter(lambda: [p.decode("utf-8", "replace") for p in islice(new, PIECES_AT_ONCE)], []):
            # A call costs as much as a few pieces, so each encodes a line of them, and ids are told apart by where they start.
            lines = [pieces[i:i + LINE_PIECES] for i in range(0, len(pieces), LINE_PIECES)]
            for line, own in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False),
                                 strict=True):
                ends = np.cumsum([len(p) + 1 for p in line])
                starts = np.fromiter((start for start, _ in own.offsets), np.int64)
                counts.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(line)))
                found.append(np.array(own.ids, np.uint32))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate(found)

    def _joined(self, pieces: np.ndarray) -> np.ndarray:
        first = self.starts[pieces]
        counts = self.starts[pieces + 1] - first
        ends = np.cumsum(counts)
        if not len(ends):
            return np.zeros(0, np.uint32)
        return self.ids[np.arange(ends[-1]) + np.repeat(first - ends + counts, counts)]


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """This Python process's encoder, so that later tasks find its pieces."""
    return TokenEncoder(path)


def encoded_documents(batches: Iterator, path: str, end_id: int | None, chunk_bytes: int = 1 << 21) -> Iterator:
    """Yields (doc_id, ids) for Arrow batches of (doc_id, text as binary), ``end_id`` added to each document."""
    own = encoder(path)
    end = np.array([] if end_id is None else [end_id], np.uint32)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for rows in chunks(texts, chunk_bytes):
            for doc_id, tokens in zip(ids[rows], own.encode([t or b"" for t in texts[rows].to_pylist()]), strict=True):
                yield doc_id, np.concatenate([tokens, end])


def chunks(texts, most_bytes: int, most_rows: int | None = None) -> Iterator[slice]:
    """Slices of an Arrow column of texts, each of ``most_bytes`` and ``most_rows`` at most, or of one text."""
    import pyarrow.compute as pc

    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        if most_rows:
            stop = min(stop, start + most_rows)
        yield slice(start, stop)
        start = stop
