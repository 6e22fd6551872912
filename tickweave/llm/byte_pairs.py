"""Byte-pair encoding in linear time, and decoding through an offset table.

A byte-pair encoder merges neighbours by rank until none is left.  The same
tokens are found from left to right: an Aho-Corasick automaton gives the
longest token that starts at each byte, and a token may follow another only if
merging the two would leave them as they are.  Where no token fits, the search
takes back the last one and marks its end as closed; as every stretch of bytes
has a single encoding, a closed place never opens again, and each is closed once.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickweave.llm.common import Remembered, add_ids

#: How the byte-level vocabularies split texts into words; tokens never cross a border.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = float("inf")
#: Words whose ids a process keeps at hand, about 200 bytes each.
REMEMBERED = 300_000
#: Ids that are decoded at once.
DECODED_AT_ONCE = 1 << 16


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a vocabulary file stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def known_characters() -> np.ndarray:
    """By code point, whether Python's Unicode version knows the character."""
    return np.array([unicodedata.category(chr(c)) != "Cn" for c in range(sys.maxunicode + 1)])


class BytePairs:
    """A vocabulary with its merges.  Words are Latin-1 strings: a character for each byte."""

    def __init__(self, model: bytes):
        data = json.loads(model)
        signs = byte_signs()

        def read(name: str) -> str:
            return "".join(chr(signs[c]) for c in name)

        names = {number: read(name) for name, number in data["model"]["vocab"].items()}
        self.number = {name: number for number, name in names.items()}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}  # pair: rank and token
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: rank and the pair it comes from
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = (self.number[read(name)] for name in (pair if isinstance(pair, list) else pair.split(" ")))
            token = self.number[names[a] + names[b]]
            self.merged[a, b] = rank, token
            self.parts.setdefault(token, (rank, a, b))
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.finder = ahocorasick.Automaton()
        for number, name in names.items():
            self.finder.add_word(name, (len(name), number))
        self.finder.make_automaton()
        self.names = names
        self.first_join = lru_cache(1 << 17)(self.joined)
        self.shorter = lru_cache(1 << 17)(self.shorter_token)
        self.known = Remembered(lambda word: array("i", self.cut(word.encode().decode("latin-1"))).tobytes(), REMEMBERED)
        self.words = regex.compile(WORDS)
        self.characters = known_characters()
        self.splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.buffer, self.offsets = self.offset_table(names | {n: t.encode().decode("latin-1") for t, n in self.special.items()})

    @staticmethod
    def offset_table(names: dict[int, str]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token starts."""
        tokens = [names.get(i, "").encode("latin-1") for i in range(max(names, default=-1) + 1)]
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])

    def joined(self, left: int, right: int) -> tuple[int, int] | None:
        """The first two tokens that merge across the border of two neighbours, if any.

        Follows the tokens at the border in the order in which the merges of
        both sides form them.  A merge across it happens if it comes before the
        next one on either side; of equal ranks, the one farther left is first.
        Neighbours without such a merge are compatible.
        """
        a_steps, b_steps = self.border(left, last=True), self.border(right, last=False)
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = a_steps[i], b_steps[j]
            rank = self.merged[a, b][0] if (a, b) in self.merged else NEVER
            if rank < a_next and rank <= b_next:
                return a, b
            if a_next == b_next == NEVER:
                return None
            if a_next <= b_next:
                i += 1
            else:
                j += 1

    def border(self, token: int, last: bool) -> list[tuple[int, float]]:
        """The tokens that stand at one end of `token` while it is formed, each with the rank that ends it."""
        steps, until = [], NEVER
        while True:
            steps.append((token, until))
            if token not in self.parts:
                return steps[::-1]
            until, a, b = self.parts[token]
            token = b if last else a

    def cut(self, word: str) -> list[int]:
        """Tokens of a word: the longest matches if they are compatible, else a search."""
        greedy = [number for _, (_, number) in self.finder.iter_long(word)]
        if self.whole(greedy[0]) and all(self.first_join(a, b) is None for a, b in pairwise(greedy)):
            return greedy
        return self.search(word)

    def search(self, word: str) -> list[int]:
        """Tokens of a word, taking back tokens after which none fits."""
        longest: list[int] = [0] * len(word)
        for end, (length, number) in self.finder.iter(word):
            longest[end + 1 - length] = number  # a later end is a longer token
        names, first_join = self.names, self.first_join
        closed = bytearray(len(word) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + len(names[token])
            if not closed[end] and (first_join(out[-1], token) is None if out else self.whole(token)):
                out.append(token)
                if end == len(word):
                    return out
                at, token = end, longest[end]
                continue
            shorter = self.shorter(token)
            while shorter is None:  # nothing fits here: take back the token before
                closed[at] = 1
                token = out.pop()
                at -= len(names[token])
                shorter = self.shorter(token)
            token = shorter

    def shorter_token(self, token: int) -> int | None:
        """The longest token that is a proper prefix of `token`."""
        name = self.names[token]
        return next((self.number[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.number), None)

    def whole(self, token: int) -> bool:
        """Whether merging the bytes of a token gives that token."""
        return token not in self.parts or self.first_join(*self.parts[token][1:]) == self.parts[token][1:]

    def split(self, text: str) -> list[str]:
        """The words of a text.

        Unicode versions differ in which characters are letters; a text with
        characters that are new here is left to the vocabulary's library.
        """
        if text.isascii() or self.characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)].all():
            return self.words.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for null and empty texts."""
        text, parts, at = text or "", [], 0
        for mark in self.marks.finditer(text):
            parts += map(self.known.__getitem__, self.split(text[at : mark.start()]))
            parts.append(np.int32(self.special[mark.group()]).tobytes())
            at = mark.end()
        parts += map(self.known.__getitem__, self.split(text[at:]))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.spell(ids)).decode("utf-8", "replace")

    def spell(self, ids: np.ndarray) -> Iterator[bytes]:
        for at in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[at : at + DECODED_AT_ONCE]
            sizes = self.offsets[part + 1] - self.offsets[part]
            shift = np.repeat(self.offsets[part] - np.cumsum(sizes) + sizes, sizes)
            yield self.buffer[shift + np.arange(len(shift))].tobytes()


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file's content, by default that of the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


@lru_cache(1)
def loaded(model: bytes) -> BytePairs:
    """The vocabulary of a worker process, with the words that its tasks have seen."""
    return BytePairs(model)


def encode_byte_pairs(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """`docs` with the token ids of each text in a column `into`, which replaces one of that name.

    Null and empty texts have no ids.  The names of special tokens in a text
    become those tokens.  Long texts take time and memory in proportion to
    their length, whatever they hold; an empty table gives an empty table.
    """
    return add_ids(docs, text, into, lambda: loaded(model).ids)


def decode_byte_pairs(ids: str | Column, model: bytes) -> Column:
    """Text of each array of ids, special tokens by name; null and empty arrays give an empty text."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return pd.Series([loaded(model).decode(a) if a is not None else "" for a in arrays], dtype=object)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def ids_digest(ids: str | Column) -> Column:
    """SHA-256 of each array of ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("string")
    def digest(arrays: pd.Series) -> pd.Series:
        return pd.Series([sha256(np.asarray(a if a is not None else [], "<u4").tobytes()).hexdigest() for a in arrays], dtype=object)

    return digest(F.col(ids) if isinstance(ids, str) else ids)
