"""Token ids and token counts of whole texts from a tokenizer file.

Text is cut where no token can cross, and each distinct piece is encoded once
per Python worker. Pieces and whole texts give the same ids.
"""

from __future__ import annotations

import gc
import json
import os
import re
from itertools import chain, islice

import numpy as np

#: Separators that Python's white space has and the tokenizers' pattern \s lacks.
ODD_SPACE = re.compile("[\x1c-\x1f]")
WITH_SPACE_BEFORE = re.compile(r"\s*\S+|\s+")
MOST_PIECES = 1_000_000
PIECES_AT_ONCE = 100

_loaded: dict[str, PieceEncoder] = {}


class Numbered(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self, *known) -> None:
        super().__init__(*known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts piece by piece, keeping the ids of pieces seen before.

    White space that the tokenizer drops separates pieces; otherwise it leads
    the piece that follows. When the store holds more than MOST_PIECES, the older
    half stays, in which frequent pieces are.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = bool(json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix"))
        self.known = Numbered()
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def pieces(self, text: str) -> list[str]:
        if ODD_SPACE.search(text):
            return [text]
        return text.split() if self.drops_space else WITH_SPACE_BEFORE.findall(text)

    def _pieces_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each piece of all texts in turn, and the count of pieces of each text."""
        if len(self.known) > MOST_PIECES:
            half = MOST_PIECES // 2
            self.known = Numbered(islice(self.known.items(), half))
            self.starts = self.starts[: half + 1]
            self.ids = self.ids[: self.starts[-1]]
        collects = gc.isenabled()
        gc.disable()  # nothing here makes cycles, and scanning the many new lists costs a tenth of the time
        try:
            return self._numbered(texts)
        finally:
            if collects:
                gc.enable()

    def _numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.pieces(t) for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        new, self.known.new = self.known.new, []
        if new:
            ids, lengths = self._joined(new) if self.drops_space else self._single(new)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
        return numbers, counts

    def _single(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in turn and the count of ids of each, encoded one by one."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces without white space, encoded many at once in less than half the time.

        A token belongs to the piece in which it begins.
        """
        groups = [pieces[i : i + PIECES_AT_ONCE] for i in range(0, len(pieces), PIECES_AT_ONCE)]
        found = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        ids = [e.ids for e in found]
        begins = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        at = np.fromiter((begin for e in found for begin, _ in e.offsets), np.int64)
        at += np.repeat(begins[:-1:PIECES_AT_ONCE], [len(i) for i in ids])
        of_piece = np.searchsorted(begins, at, "right") - 1
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.bincount(of_piece, minlength=len(pieces))

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        piece, per_text = self._pieces_of(texts)
        total = np.concatenate([[0], np.cumsum(self.starts[piece + 1] - self.starts[piece])])
        return np.diff(total[np.concatenate([[0], np.cumsum(per_text)])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        piece, per_text = self._pieces_of(texts)
        lengths = self.starts[piece + 1] - self.starts[piece]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[piece] - total[:-1], lengths) + np.arange(total[-1])]
        return np.split(ids, total[np.cumsum(per_text)[:-1]]) if len(texts) else []


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _loaded:
        _loaded[path] = PieceEncoder(path)
    return _loaded[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in the folder, TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
