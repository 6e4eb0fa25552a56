"""Encode and decode texts with a SentencePiece byte-pair model.

The encoding of every prefix of a text ends in exactly one token. So it is enough to
store, for each prefix, that last token, and to read the ids from the end backwards:

* an Aho-Corasick automaton over the pieces lists the tokens that end at a position;
* of these, the one is right that is compatible with the last token of the prefix
  before it: encoding the two together gives the two again. No merge then crosses
  their border in the whole text either.

Merging never crosses from a word into the next space, so texts are cut there and the
encodings of frequent words are kept in a bounded cache.

Null texts count as empty. An empty text has the end id only.
"""

from __future__ import annotations

import codecs
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# A token is held with its length in characters: length << 24 | id.
_ID = (1 << 24) - 1
_TWO = 2 << 24
_NONE = 0  # before the first token
_UNKNOWN = 1 << 24 | _ID  # a character that no piece has
_WORDS_KEPT = 1 << 19  # words whose ids a worker remembers
_LONGEST_KEPT = 48  # characters; longer stretches are encoded anew each time
_PAIRS_KEPT = 1 << 21

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Kept(dict):
    """Ids of short stretches that were met before; emptied when full."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(text) <= _LONGEST_KEPT:
            if len(self) >= _WORDS_KEPT:
                self.clear()
            self[text] = ids
        return ids


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.end = lib.eos_id()
        self.scores: dict[str, float] = {}
        self.single: dict[str, int] = {}
        self.surface: list[bytes] = []
        self.pieces: list[str] = []
        matcher = ahocorasick.Automaton()
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            self.pieces.append(piece)
            if lib.is_byte(i):
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i):
                self.surface.append(b"")
            elif lib.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                self.scores[piece] = lib.get_score(i)
                if len(piece) == 1:
                    self.single[piece] = 1 << 24 | i
                else:
                    matcher.add_word(piece, len(piece) << 24 | i)
        matcher.make_automaton()
        self.matches = matcher.iter
        self.letters = frozenset("".join(self.scores))
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("the model has pieces that run over the end of a word")
        self.cut = re.compile(self.borders()).findall
        self.shapes: dict[int, tuple[bool, list, list]] = {}
        self.pairs: dict[int, bool] = {}
        self.kept = Kept(self.stretch)

    def borders(self) -> str:
        """A pattern for the longest stretches that no merge leaves or enters.

        They end before a space, at a new line that no piece has, and between a letter or
        digit and a punctuation mark that follows none in any piece."""
        after = {b for p in self.scores for a, b in zip(p, p[1:], strict=False) if a.isalnum()}
        marks = "".join(re.escape(c) for c in string.punctuation if c not in after)
        line = "" if "\n" in self.letters else "\n"
        other = f"[^{SPACE}{line}{marks}]"
        if not marks:
            return f"{SPACE}*{other}+|{SPACE}+|\n"
        mark = f"[{marks}]"
        return f"{SPACE}*{mark}*{other}+(?:(?<![^\\W_]){mark}+{other}*)*|{SPACE}*{mark}+|{SPACE}+|\n"

    def merged(self, text: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """Merge the best pair of a short text, leftmost first, again and again.

        Returns the pieces and, for either end, each piece that stood there with the score of
        the merge that took it (none: minus infinity)."""
        parts, scores = list(text), self.scores
        heads, tails = [], []
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            if at == 0:
                heads.append((parts[0], best))
            if at == len(parts) - 2:
                tails.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        none = float("-inf")
        return parts, [*heads, (parts[0], none)], [*tails, (parts[-1], none)]

    def ends(self, token: int) -> tuple[bool, list, list]:
        """Whether merging the token's text gives the token, and what stood at its ends until when."""
        if token not in self.shapes:
            parts, heads, tails = self.merged(self.pieces[token & _ID])
            self.shapes[token] = (len(parts) == 1, heads, tails)
        return self.shapes[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are next to each other."""
        fits, heads, _ = self.ends(right)
        if fits and left not in (_NONE, _UNKNOWN):
            fits, _, tails = self.ends(left)
            # A merge over the border needs a pair that scores no worse than what else takes its parts.
            pairs = ((self.scores.get(a + b), a_taken, b_taken) for a, a_taken in tails for b, b_taken in heads)
            if fits and any(s is not None and s >= x and s >= y for s, x, y in pairs):
                a, b = self.pieces[left & _ID], self.pieces[right & _ID]
                fits = self.merged(a + b)[0] == [a, b]
        if len(self.pairs) >= _PAIRS_KEPT:
            self.pairs.clear()
        self.pairs[left << 32 | right] = fits
        return fits

    def stretch(self, text: str) -> bytes:
        """Ids of a stretch of normalised text, as 32-bit integers."""
        known = self.pairs.get
        # The last token of each prefix: its last character, unless a longer token fits.
        last = [_NONE, *[self.single.get(letter, _UNKNOWN) for letter in text]]
        for at, token in self.matches(text):
            at += 1
            if last[at] < _TWO:
                left = last[at - (token >> 24)]
                fits = known(left << 32 | token)
                if self.compatible(left, token) if fits is None else fits:
                    last[at] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            if token == _UNKNOWN:
                ids.extend(reversed(self.spelled(text[at - 1])))
            else:
                ids.append(token & _ID)
            at -= token >> 24
        ids.reverse()
        return array("i", ids).tobytes()

    def spelled(self, letter: str) -> list[int]:
        """Byte tokens of a character that no piece has, or the unknown token."""
        ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in letter.encode()]
        return ids if self.library.is_byte(ids[0]) else [self.library.unk_id()]

    def encode(self, text: str | None) -> bytes:
        """All ids of a text and the end id, as 32-bit integers."""
        kept = self.kept
        parts = [kept[word] for word in self.cut(self.library.normalize(text))] if text else []
        parts.append(array("i", [self.end]).tobytes())
        return b"".join(parts)

    def decode(self, ids: list[int]) -> str:
        surface = self.surface
        text = b"".join([surface[i] for i in ids])
        first = next((i for i in ids if surface[i]), None)
        if first is not None and self.pieces[first].startswith(SPACE):
            text = text[1:]  # the space that encoding puts before a text
        return text.decode("utf-8", "each_byte")


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """Token ids of a text column, the end id last (array of int, never null)."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec, found, ends = _codec(model), [], [0]
        for value in texts:
            found.append(codec.encode(value.as_py()))
            ends.append(ends[-1] + len(found[-1]) // 4)
        values = np.frombuffer(b"".join(found), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return ids_of(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of a column of token ids; null for null."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array(
            [None if x.values is None else codec.decode(x.values.to_numpy(zero_copy_only=False).tolist()) for x in lists],
            pa.string(),
        )

    return text_of(ids)
