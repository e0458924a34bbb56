"""SentencePiece models run by the tokenizers library.

The model file is read field by field and its parts are rebuilt: the normaliser, the marker
that stands for spaces, unigram scores or the merge order that BPE scores imply, and byte
fallback. Ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from tokenizers import AddedToken, Tokenizer, models, normalizers

from farebox.llm.common import text_function
from farebox.llm.words import MARKS, WordIds

SPACE = "▁"
_GAP = "\0"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _OWN, _BYTE = 1, 2, 3, 4, 6  # _OWN: symbols that the model's user defined
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_OVER_MARK = re.compile(rf"[^\W_][{re.escape(MARKS)}]")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at:at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: tuple[tuple[str, float, int], ...]  # piece, score, type
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    drop_extra_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normaliser = dict(_fields(value))
        return cls(tuple(pieces), trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                   bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))

    def _unigram(self) -> list[tuple[str, float]]:
        """Pieces and scores for a backend that matches every piece in texts, whatever its type.

        Only normal pieces and the user's symbols may match. A space mark never stands at the
        end of a word, so it hides the others. Byte pieces must keep their names; as they cost
        more than the six characters of such a name, these stay characters.
        """
        normal = [score for _, score, kind in self.pieces if kind == _NORMAL]
        lowest, highest = min(normal), max(0.0, *normal)
        rated = {_NORMAL: lambda p, s: (p, s), _BYTE: lambda p, s: (p, 10 * min(lowest, -1.0)),
                 _OWN: lambda p, s: (p, len(p.encode()) * highest - 0.1)}
        return [rated.get(kind, lambda p, s: (p + SPACE, lowest))(piece, score) for piece, score, kind in self.pieces]

    def backend(self) -> Tokenizer:
        """The same model in the tokenizers library, for words whose spaces are marked already."""
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == _UNKNOWN)
        if self.kind == _UNIGRAM:
            return Tokenizer(models.Unigram(self._unigram(), unknown, self.byte_fallback))
        if self.kind != _BPE:
            raise ValueError("only unigram and BPE models are supported")
        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        scores = {p: s for p, s, kind in self.pieces if kind == _NORMAL}
        merges = [(-s, ids[p[:i]], ids[p[i:]], (p[:i], p[i:])) for p, s in scores.items()
                  for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]
        tokenizer = Tokenizer(models.BPE(ids, [pair for *_, pair in sorted(merges)], unk_token=self.pieces[unknown][0],
                                         fuse_unk=True, byte_fallback=self.byte_fallback))
        tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == _OWN])
        return tokenizer


class PieceCodec:
    """Encodes texts to ids and decodes them, word by word where the model allows it."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        if any(SPACE in p.lstrip(SPACE) for p, _, _ in self.model.pieces):
            raise ValueError("pieces that reach over a space are not supported")
        tokenizer = self.model.backend()
        tokenizer.add_special_tokens([AddedToken(_GAP, normalized=False)])
        over_mark = any(_OVER_MARK.search(p) for p, _, kind in self.model.pieces if kind != _BYTE)
        self.words = WordIds(tokenizer, _GAP, tokenizer.token_to_id(_GAP), marks_apart=not over_mark, threads=True, alone=self.model.backend())
        charsmap = self.model.charsmap
        self.normaliser = normalizers.Precompiled(charsmap) if charsmap else None
        shown = [p.replace(SPACE, " ").encode() if kind != _BYTE else bytes([int(p[3:5], 16)]) for p, _, kind in self.model.pieces]
        self.shown = [b"" if kind == _CONTROL else s for s, (_, _, kind) in zip(shown, self.model.pieces)]

    def normalised(self, text: str) -> str:
        """The text as the model sees it, its spaces marked."""
        if self.normaliser:
            text = self.normaliser.normalize_str(text)
        if self.model.drop_extra_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE)

    def _split(self, text: str) -> list[str]:
        """Words with the marks of the spaces before them."""
        text = self.normalised(text)
        if text[:1] == SPACE and SPACE * 2 not in text:
            return [SPACE + word for word in text[1:].split(SPACE)]
        return _WORD.findall(text)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        return (np.frombuffer(ids, "<u4") for ids in self.words.encode(map(self._split, texts)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put in front."""
        text = b"".join(map(self.shown.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


@lru_cache(2)
def _codec(data: bytes) -> PieceCodec:
    return PieceCodec(data)


def encoded(text: Column, model: bytes) -> Column:
    """Column function: the ids of each text under ``model``, the bytes of a model file. Null: none."""
    return text_function(
        lambda texts: ((ids.view("<i4"),) for ids in _codec(model).encode([t or "" for t in texts])), "ids array<int>")(text)["ids"]


def round_trip(text: Column, model: bytes) -> Column:
    """Column function: number and CRC-32 of the ids of each text, and whether they decode to it.

    A null text counts as empty. Texts that the model's normaliser changes don't come back.
    """
    def rows(texts):
        codec = _codec(model)
        for text, ids in zip(texts, codec.encode([t or "" for t in texts])):
            yield len(ids), zlib.crc32(ids.tobytes()), codec.decode(ids) == (text or "")

    return text_function(rows, "n_tokens long, ids_crc32 long, restored boolean")(text)
