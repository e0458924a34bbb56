"""Token ids of whole texts under a lower-casing BPE whose tokens tell where a word ends."""

from __future__ import annotations

import re
from string import digits, punctuation

import tiktoken
from tokenizers import Tokenizer

from farebox.llm.words import WordIds

#: What the quick way leaves to the tokenizer: all but printable ASCII, white space and European letters.
_OTHER = re.compile("[^\t-\r -&(-~À-ÖØ-öø-įı-ſ]|<\\|")
_WORD_END = "</w>"


class WordBpe:
    """Encodes texts as ``Tokenizer.from_str(definition)`` does, without special tokens of its own.

    Usual texts take a quick way that remembers nothing: each word gets a line feed as its
    end, and a byte-pair encoder with the same vocabulary takes the line feed for the mark
    of a word's end. It has to know that letters, runs of punctuation and single digits are words.
    Texts with any other character, an apostrophe or ``<|`` go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        full = Tokenizer.from_str(definition)
        self.slow = WordIds(full, " @ ", *full.encode("@", add_special_tokens=False).ids, marks_apart=False)
        shown = [b for b in range(33, 256) if chr(b).isprintable()]  # byte-level vocabularies write these as they are
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, token.removesuffix(_WORD_END))) + b"\n" * token.endswith(_WORD_END): rank
                 for token, rank in full.get_vocab(with_added_tokens=False).items()}
        self.quick = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, as little-endian unsigned 32-bit numbers."""
        if _OTHER.search(text):
            return next(self.slow.encode([_split(text)]))
        return self.quick.encode_to_numpy(_ended(text)).astype("<u4").tobytes()


def _split(text: str) -> list[str]:
    """Words between ASCII white space. The tokenizer ignores case, but special tokens don't."""
    raw = text.encode()
    words = b" ".join((raw if b"<|" in raw else raw.lower()).split()).decode()
    return words.split(" ") if words else []


def _ended(text: str) -> str:
    """The words of ``text`` in small letters, a line feed after each; there may be empty lines."""
    words = " ".join(text.lower().split())
    for mark in punctuation:
        if mark in words:
            words = words.replace(mark, f"\n{mark}\r")
    words = words.replace("\r\n", "").replace("\r", "\n")  # marks side by side are one word
    for digit in digits:
        if digit in words:
            words = words.replace(digit, f"\n{digit}\n")
    return words.replace(" ", "\n") + "\n"
