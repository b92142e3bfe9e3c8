"""Token ids of whole texts with the ``tokenizers`` library, at corpus speed.

A byte-level vocabulary never joins a blank and the character before it into
one token, so a text can be cut before each blank that a visible character
follows.  Pieces repeat across a corpus while whole texts don't; each new
piece goes through the tokenizer once and its ids are remembered as bytes, so
encoding a text is mostly a join of known pieces.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

_CUT = re.compile(r" (?=\S)")


class PieceEncoder:
    """Encodes texts exactly as ``encode(text, add_special_tokens=False)`` does.

    ``remember`` bounds the pieces kept in memory; beyond it they are forgotten
    and encoded again when they return.
    """

    def __init__(self, path: str, remember: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character of a token stands for one byte
            self.widths[i] = len(token)
        self.dtype = np.dtype("<u2" if len(self.widths) <= 1 << 16 else "<u4")
        self.remember = remember
        # Ids of each piece as it reads after a blank, which the key leaves out.
        self.ids: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Encode ``new`` pieces, many in one string, and cut the ids apart by
        the bytes that tokens stand for."""
        runs = [new[i:i + 500] for i in range(0, len(new), 500)]
        coded = self.tokenizer.encode_batch_fast([" " + " ".join(r) for r in runs], add_special_tokens=False)
        for run, code in zip(runs, coded):
            ids = np.array(code.ids, self.dtype)
            ends = np.cumsum([len(p.encode()) + 1 for p in run])
            cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right") * self.dtype.itemsize
            held, start = ids.tobytes(), 0
            for piece, end in zip(run, cuts.tolist()):
                self.ids[piece] = held[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, one after another as numbers of ``dtype``."""
        if len(self.ids) > self.remember:
            self.ids.clear()
        # What precedes the first cut follows no blank.
        heads, cut = [], []
        for text in texts:
            head, *pieces = text.split(" ")
            heads.append(head)
            cut.append(pieces)
        new = set().union(*cut).difference(self.ids)
        # Two blanks in a row, or one before other white space, leave a piece
        # that is empty or starts with white space: such texts are cut with care.
        odd = {p for p in new if not p or p[0].isspace()}
        if odd:
            for i, text in enumerate(texts):
                if not odd.isdisjoint(cut[i]):
                    heads[i], *cut[i] = _CUT.split(text)
            new = set().union(*cut).difference(self.ids)
        if new:
            self._learn(list(new))
        first = self.tokenizer.encode_batch_fast(heads, add_special_tokens=False)
        known = self.ids.__getitem__
        return [np.array(h.ids, self.dtype).tobytes() + b"".join(map(known, c)) for h, c in zip(first, cut)]


_LOADED: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task.  A task has one
    core, so the tokenizer starts no threads unless the environment asks for them."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _LOADED:
        _LOADED[path] = PieceEncoder(path)
    return _LOADED[path]


def in_blocks(texts: list, size: int = 256):
    """``texts`` in lists of at most ``size``, nulls as empty texts."""
    for i in range(0, len(texts), size):
        yield [t or "" for t in texts[i:i + size]]
