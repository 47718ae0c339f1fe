"""Fast exact token ids from a byte-level BPE tokenizer file.

Within a byte-level BPE, a piece of text between two single spaces gets the same tokens wherever
it stands. So each Python worker remembers the ids of the pieces it met last and joins them. Most
pieces are a word with punctuation at its end, which the tokenizer's rules split just there; they
go straight to its merge model. So do such words on either side of a line end. All others pass
through the rules. Texts where white space meets white space, which the rules treat as one piece,
are tokenized as a whole.
"""

from __future__ import annotations

import sys
from array import array
from functools import cache, lru_cache
from string import punctuation

from tokenizers import Tokenizer

#: Pieces in each of the two generations that a Python worker remembers; about 60 MB each.
#: A single text with more distinct pieces exceeds it while it is tokenized.
MAX_KNOWN = 300_000
#: Bits of the hash by which a piece counts as met before; pieces met once aren't remembered.
MET_BITS = 22

#: Byte-level tokenizers write each byte as a visible character: printable Latin-1 bytes as
#: themselves, the others, in order, as the characters from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
VISIBLE = {byte: 256 + i for i, byte in enumerate(HIDDEN)}
SPACE, LINE_END = chr(VISIBLE[32]), chr(VISIBLE[10])


def _as_bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class TokenIds:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text in a document.
        self.tokenizer.encode_special_tokens = True
        self.model, self.split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        #: Ids of the pieces met lately, and of those before them. A piece that follows a line
        #: end instead of a space is marked by a space in front, which no piece holds.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.met = bytearray(1 << MET_BITS)
        self.end = lru_cache(1000)(lambda end: _as_bytes(self._merge(end)))

    def _merge(self, part: str) -> list[int]:
        return [token.id for token in self.model.tokenize(part)]

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece by the tokenizer's own rules."""
        return _as_bytes([i for part, _ in self.split.pre_tokenize_str(piece)
                          for i in self._merge(part)])

    def _ids(self, piece: str) -> bytes:
        """Ids of a piece and of the space, or line end, before it."""
        ids = self.known.get(piece) or self.older.get(piece)
        if ids is None:
            ids = self._new(piece)
            place = hash(piece) & (1 << MET_BITS) - 1
            if not self.met[place]:
                self.met[place] = 1
                return ids
        self.known[piece] = ids
        return ids

    def _new(self, piece: str) -> bytes:
        if "\n" in piece:
            first, *lines = piece.split("\n")
            if all(line and line == line.strip() for line in (first, *lines)):
                return self._ids(first) + b"".join(self._ids(" " + line) for line in lines)
        starts_line = piece[0] == " "
        word = piece[starts_line:].rstrip(punctuation)
        if not word.isalpha():
            return self._piece("\n" + piece[1:] if starts_line else " " + piece)
        if len(word) + starts_line < len(piece):
            stem = piece[:len(word) + starts_line]
            return self._ids(stem) + self.end(piece[len(stem):])
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(VISIBLE)
        return _as_bytes(self._merge(LINE_END) + self._merge(word) if starts_line
                         else self._merge(SPACE + word))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        new = set(rest).difference(self.known)
        if any(not piece or piece != piece.strip() for piece in new) or first != first.rstrip():
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            return _as_bytes(ids)
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known, self.older = {}, self.known
            new = set(rest)
        known, once = self.known, []
        for piece in new:
            ids = self._ids(piece)
            if piece not in known:
                known[piece] = ids
                once.append(piece)
        ids = b"".join(map(known.__getitem__, rest))
        for piece in once:
            del known[piece]
        return (self._piece(first) if first else b"") + ids


@cache
def token_ids(path: str) -> TokenIds:
    """The tokenizer of this Python worker, loaded once."""
    return TokenIds(path)
