"""Count subword tokens of whole texts without running the merges for most words.

For a byte-pair model whose pieces never continue past a space or a line break,
a text's tokens are those of its pre-tokens (a word with the spaces before it)
one after another. Each vocabulary piece that encodes alone as one token is
proved once, up front; pre-tokens equal to such a piece count 1 directly. Only
the others go through the model, once per distinct pre-token while it stays in
the worker's memory. Long texts are cut where the running total of their
pre-tokens reaches the limit.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # how the model writes a space
PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")
REMEMBERED = 400_000  # distinct pre-tokens kept per worker
CHARS = 1_000_000  # characters of texts that a worker takes apart at once


def splits_at_spaces(model: bytes) -> bool:
    """Whether counts of pre-tokens add up to the count of the text under this model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules = proto.normalizer_spec
    plain = (not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
             and proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
             and not proto.trainer_spec.treat_whitespace_as_suffix)
    return plain and not any("\n" in p.piece or SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)


def single_tokens(model: bytes) -> list[str]:
    """Words that encode alone, after one space, as exactly one token."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    words = [p[1:] for p in (sp.id_to_piece(i) for i in range(sp.get_piece_size())) if p.startswith(SPACE)]
    words = [w for w in words if w and SPACE not in w]
    return [w for w, ids in zip(words, sp.encode(words, num_threads=1), strict=True) if len(ids) == 1]


class TokenCounter:
    """Counts tokens of texts exactly as the model's library does."""

    def __init__(self, model: bytes, singles: list[str] | None):
        self.sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.singles = singles
        self.known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        # A single space at the end of a text or line is a token of its own.
        self.known = dict.fromkeys(self.singles or (), 1) | {"": 1}

    def _learn(self, units: set[str]) -> None:
        new = list(units.difference(self.known))
        if new:
            self.known.update((u, len(ids) - (u[:1] == "\n")) for u, ids in zip(new, self.sp.encode(new, num_threads=1), strict=True))

    def _units(self, text: str) -> list[str]:
        """Pre-tokens of a text, without the one space that the model itself puts before what it encodes."""
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " ":
            return [u[1:] if u[0] == " " else u for u in PRE_TOKEN.findall(f" {text}")]
        return text.replace("\n", " \n").split(" ") if text else []

    def _taken_apart(self, texts: list[str]) -> Iterator[tuple[list[str], int]]:
        """Pre-tokens and tokens of each text. New words go through the model together, those of many texts at once."""
        held, chars = [], 0
        for i, text in enumerate(texts, 1):
            held.append(self._units(text))
            chars += len(text)
            if chars > CHARS or i == len(texts):
                if len(self.known) > REMEMBERED:
                    self._forget()
                self._learn(set().union(*held))
                for units in held:
                    yield units, sum(map(self.known.__getitem__, units))
                held, chars = [], 0

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if self.singles is None:
            return [len(ids) for ids in self.sp.encode(texts, num_threads=1)]
        return [n for _, n in self._taken_apart(texts)]

    def count(self, text: str) -> int:
        return self.counts([text])[0]

    def cut(self, texts: list[str], longest: int) -> list[list[tuple[int, int, int]]]:
        """Start, characters and tokens of each text's pieces, which hold ``longest`` tokens at most when encoded alone."""
        if self.singles is None:
            return [[(0, len(text), n)] if n <= longest else self._cut_anywhere(text, 0, len(text), longest)
                    for text, n in zip(texts, self.counts(texts), strict=True)]
        return [[(0, len(text), n)] if n <= longest else self._cut_long(text, units, longest)
                for text, (units, n) in zip(texts, self._taken_apart(texts), strict=True)]

    def _cut_long(self, text: str, units: list[str], longest: int) -> list[tuple[int, int, int]]:
        total = [0, *accumulate(map(self.known.__getitem__, units))]
        # One more than in the text, for the space put before it.
        begins = [0, *accumulate(len(u) + (u[:1] != "\n") for u in units)]

        def tokens(part: str) -> int:
            found = self._units(part)
            self._learn(set(found))
            return sum(map(self.known.__getitem__, found))

        def length_of(start: int, end: int, first: int, last: int) -> int:
            """Tokens of a piece: only the pre-tokens at its ends can differ from those of the text."""
            if last < first + 2:
                return tokens(text[start:end])
            blanks = text[begins[last] - 1:end].replace(SPACE, " ")
            unit = blanks[1:] if blanks[:1] == " " else blanks
            self._learn({unit})
            at_end = self.known[unit] if blanks else 0
            return tokens(text[start:begins[first + 2] - 1]) + total[last] - total[first + 2] + at_end

        pieces, start, first = [], 0, 0
        while start < len(text):
            last = bisect_right(total, total[first] + longest) - 1
            while True:
                # Behind the blanks before the next word, or at the end.
                word = len(units[last].lstrip(" \n")) if last < len(units) else 0
                end = begins[last + 1] - 1 - word if last < len(units) else len(text)
                length = length_of(start, end, first, last) if end > start else 0
                if length <= longest or last <= first:
                    break
                last -= 1
            if end <= start or length > longest:  # the next word alone is too long
                end, last = begins[first + 1] - 1, first + 1
                pieces += self._cut_anywhere(text, start, end, longest)
            else:
                pieces.append((start, end - start, length))
            start, first = end, last
        return pieces

    def _cut_anywhere(self, text: str, start: int, end: int, longest: int) -> list[tuple[int, int, int]]:
        """Pieces of ``text[start:end]``, which has no blanks to cut at, nearly as long as allowed."""
        pieces = []
        while start < end:
            fits, over, length = 0, min(end - start, 16 * longest) + 1, 0
            size = over - 1
            while over - fits > 1 and length < 0.98 * longest:
                n = len(self.sp.encode(text[start:start + size]))
                if n <= longest or size == 1:
                    fits, length = size, n
                else:
                    over = size
                # About as many characters as their share of the tokens, but always inside the bounds.
                size = min(max(size * longest // max(n, 1), fits + 1), over - 1)
            pieces.append((start, fits, length))
            start += fits
        return pieces


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_counter(model_path: str) -> Callable[[], TokenCounter]:
    """Gives each worker its own counter; the model file is read once, here, and travels with the job."""
    with open(model_path, "rb") as file:
        model = file.read()
    singles = single_tokens(model) if splits_at_spaces(model) else None
    counter: list[TokenCounter] = []

    def get() -> TokenCounter:
        if not counter:
            counter.append(TokenCounter(model, singles))
        return counter[0]

    return get


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of ``text`` under the sentencepiece model, without begin or end tokens.

    A null or empty text has 0. A model to which the shortcut does not apply
    encodes whole texts.
    """
    counter = shared_counter(model_path)

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter().counts([t or "" for t in texts]), dtype="int64")

    return F.pandas_udf(count, "long")(text)


def token_pieces(text: Column, longest: int, model_path: str | None = None) -> Column:
    """Where to cut ``text``: an array of (start, chars, length), with ``length`` tokens of ``longest`` at most."""
    counter = shared_counter(model_path or default_model())

    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "chars", "length"), piece, strict=True)) for piece in pieces]
                          for pieces in counter().cut([t or "" for t in texts], longest)], dtype=object)

    return F.pandas_udf(cut, "array<struct<start:int,chars:int,length:long>>")(text)
