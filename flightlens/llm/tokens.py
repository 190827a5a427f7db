"""Token ids of whole texts by the ``tokenizers`` library, at the speed of a dictionary.

The vocabularies used here (byte-level BPE that keeps white space, and BPE with word
ends that drops it) never let a token reach from another character into white space.
So a text's ids are the ids of its pieces, each a white-space run with the characters
up to the next one, and each process encodes a piece once and remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

from flightlens.llm.samples import in_blocks

ID_BYTES = 4
# The characters with the Unicode property White_Space.
_SPACE = r"\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Latin letters, then a stop or comma: no token holds both, so each is looked up alone.
# The letter left out is lower-cased into a letter and a mark, which may join the stop.
_LETTERS = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+"
_WORD = re.compile(_LETTERS)
_STOPPED = re.compile(rf"(\n?{_LETTERS})([.,])")
# Marks a piece that stands for itself; one without it, or a line feed, follows a blank.
_AS_IS = "\0"


def pieces_of(text: str) -> list[str]:
    """Split a text before each white-space run that follows another character.

    The blank before a piece is left out; a piece without one is marked instead, unless it
    begins with a line feed.
    """
    if text.replace("\n", "").isprintable():  # blanks and line feeds are the only white space
        pieces = text.replace("\n", " \n").split(" ")
        if "" not in pieces and "\n" not in pieces:  # and they stand alone
            pieces[0] = _AS_IS + pieces[0]
            return pieces
    whole = _PIECES.findall(text)
    return [p[1:] if p[0] == " " and p[1:2].strip() and p[1] != _AS_IS else _AS_IS + p for p in whole]


def _spelled(piece: str) -> str:
    """The text that a piece stands for."""
    return piece[1:] if piece[0] == _AS_IS else piece if piece[0] == "\n" else " " + piece


class Encoder(dict):
    """Numbers the pieces it meets and keeps the ids of each.

    With more than ``remembered`` pieces (under 200 bytes each) it forgets the later half before
    the next texts, so memory stays bounded on any corpus and the common pieces, which come first, stay.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.ids: list[bytes] = []
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number

    def _learn(self) -> None:
        """Encode the new pieces; plain words go in one text, where each is a word to the tokenizer too."""
        stopped = {p: (self[m[1]], self[_AS_IS + m[2]]) for p in list(self.new) if (m := _STOPPED.fullmatch(p))}
        words = [p for p in self.new if _WORD.fullmatch(p)]
        found: dict[str, bytes] = {}
        if words:
            encoded = self.tokenizer.encode(" " + " ".join(words), add_special_tokens=False)
            starts = np.flatnonzero(np.diff(np.array(encoded.word_ids, np.int64), prepend=-1))
            if len(starts) == len(words):
                data = np.array(encoded.ids, "<u4").tobytes()
                ends = [*(starts[1:] * ID_BYTES).tolist(), len(data)]
                found = {p: data[i:j] for p, i, j in zip(words, (starts * ID_BYTES).tolist(), ends)}
        for piece in self.new:
            if piece not in found and piece not in stopped:
                ids = self.tokenizer.encode(_spelled(piece), add_special_tokens=False).ids
                found[piece] = np.array(ids, "<u4").tobytes()
        self.ids.extend(found.get(piece, b"") for piece in self.new)
        for piece, parts in stopped.items():
            self.ids[self[piece]] = b"".join(self.ids[n] for n in parts)
        self.new.clear()

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self) > self.remembered:
            kept = list(islice(self.items(), self.remembered // 2))
            self.clear()
            self.update(kept)
            del self.ids[len(kept) :]
        numbers = [list(map(self.__getitem__, pieces_of(text))) if text else [] for text in texts]
        if self.new:
            self._learn()
        for own in numbers:
            yield b"".join(map(self.ids.__getitem__, own))


def encode_rows(rows: Iterable[tuple], path: str, end_id: int, remembered: int = 1_000_000) -> Iterator[tuple]:
    """Replace the text that ends each row by its ids and ``end_id``; rows are encoded in blocks."""
    own, end = encoder(path, remembered), end_id.to_bytes(ID_BYTES, "little")
    for block in in_blocks(rows):
        for row, ids in zip(block, own.encode_all([row[-1] for row in block])):
            yield *row[:-1], ids + end


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = 1_000_000) -> Encoder:
    """The process's encoder for one tokenizer file."""
    return Encoder(path, remembered)


def vocabulary_size(path: str) -> int:
    """Number of ids of a tokenizer, special ones included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in ``folder`` or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
