"""SentencePiece encoding and decoding by a streaming Viterbi search.

The best cut of a text into vocabulary pieces is found from left to right.
Only the last positions, as many as the longest piece has characters, can still
start a piece; as soon as the back pointers of all of them meet at one
boundary, the pieces before it are final, are committed and leave memory.  Where
no piece reaches across, as at the start of a word or before a punctuation mark,
there is always such a boundary; what stands between two of them is a word here,
and words that were cut before are looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import Remembered, add_ids

SPACE = "▁"  # stands for a blank in pieces
#: What a character without a piece costs beyond the dearest piece.
UNKNOWN_PENALTY = 10.0


def piece_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces from a model's scores.

    Models of merges store 0, -1, -2, ...: the order in which pieces were made.
    Zipf's law turns such a rank into a log probability; the steps of 1/64 keep
    sums exact.  Scores of unigram models are log probabilities already.
    """
    if len(scores) and (scores == np.rint(scores)).all():
        return np.rint(-np.log(1.0 - scores) * 64) / 64
    return scores


def one_of(signs: set[str]) -> str:
    """Pattern of one of the characters."""
    return f"[{re.escape(''.join(sorted(signs)))}]" if signs else "(?!)"


def word_pattern(names: set[str]) -> re.Pattern:
    """Pattern of the stretches of a text whose borders no piece crosses.

    Blanks, symbols and letters follow each other in a word.  A letter that
    stands before a symbol or a blank in some piece counts as a symbol.
    Characters that no piece holds stand alone.
    """
    signs = set().union(*names)
    pairs = {pair for name in names for pair in pairwise(name)}
    if any(b == SPACE != a for a, b in pairs):
        return re.compile("(?s).+")
    letters = {c for c in signs if c.isalnum()}
    while joined := {a for a, b in pairs if a in letters and b not in letters}:
        letters -= joined
    known = f"{SPACE}*{one_of(signs - letters - {SPACE})}*{one_of(letters)}*"
    return re.compile(f"{known}|(?s:.)")


class Pieces:
    """A vocabulary with its encoder and decoder."""

    def __init__(self, model: bytes):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(reader.get_piece_size())
        self.names = [reader.id_to_piece(i) for i in numbers]
        self.unknown = reader.unk_id()
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in numbers if reader.is_byte(i)}
        plain = [i for i in numbers if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))]
        scores = piece_scores(np.array([reader.get_score(i) for i in plain]))
        self.vocabulary = {self.names[i]: (s, i) for i, s in zip(plain, scores.tolist())}
        self.longest = max(map(len, self.vocabulary), default=1)
        self.singles = {name for name in self.vocabulary if len(name) == 1}
        self.unknown_score = float(scores.min(initial=0.0)) - UNKNOWN_PENALTY
        self.finder = ahocorasick.Automaton()
        for name, (value, number) in self.vocabulary.items():
            self.finder.add_word(name, (len(name), value, number))
        self.finder.make_automaton()
        self.words = word_pattern(set(self.vocabulary))
        self.known = Remembered(lambda word: array("i", self.search(word)).tobytes())
        self.bytes_of = [bytes([int(n[3:5], 16)]) if reader.is_byte(i) else b"" if reader.is_control(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(self.names)]

    def search(self, text: str) -> list[int]:
        """Ids of the best cut of `text`; of equal ones, the longer last piece wins."""
        vocabulary, longest, unknown = self.vocabulary, self.longest, self.unknown_score - 1e-9  # loses ties
        out: list[int] = []
        base = 0  # all before is committed; the lists hold positions from here on
        score, start, piece = [0.0], [0], [-1]
        window = 2 * longest

        def commit(end: int) -> None:
            path = []
            while end > base:
                path.append((piece[end - base], start[end - base], end))
                end = start[end - base]
            for number, a, b in reversed(path):
                out.extend([number] if number >= 0 else self.spell(text[a:b]))

        complete = self.singles.issuperset(text)  # else some characters have no piece

        def open_up_to(end: int) -> None:
            """Add positions, a window at a time; an unknown character is the first, dearest way to its end."""
            while end - base >= len(score):
                if len(score) > 1 and len(score) % window == 1:
                    settle(base + len(score) - 1)
                p = base + len(score)
                more = min(window - (len(score) - 1) % window, len(text) + 1 - p) if complete else 1
                score.extend([-np.inf] * more if text[p - 1] in vocabulary else [score[-1] + unknown])
                start.extend(range(p - 1, p - 1 + more))
                piece.extend([-1] * more)

        def settle(end: int) -> None:
            """Commit up to the boundary where the pointers of all live positions meet, if any."""
            nonlocal base
            alive = set(range(end - longest + 1, end + 1))
            while len(alive) > 1:  # follow the farthest pointer until all meet
                last = max(alive)
                alive.remove(last)
                alive.add(start[last - base])
            boundary = alive.pop()
            if boundary > base:
                commit(boundary)
                del score[: boundary - base], start[: boundary - base], piece[: boundary - base]
                base = boundary

        for last, (length, value, number) in self.finder.iter(text):  # by end, longest first
            end = last + 1
            if end - base >= len(score):
                open_up_to(end)
            at = end - base
            total = score[at - length] + value
            if total > score[at]:
                score[at], start[at], piece[at] = total, end - length, number
        open_up_to(len(text))
        commit(len(text))
        return out

    def spell(self, sign: str) -> list[int]:
        """A character without a piece as its bytes, else as the unknown piece."""
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[b] for b in sign.encode("utf-8", "surrogatepass")]

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for null and empty texts."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def encode(self, text: str | None) -> list[int]:
        return self.ids(text).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def read_model(path: str | None = None) -> bytes:
    """A model file's content, by default that of the 32k vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@lru_cache(1)
def loaded(model: bytes) -> Pieces:
    """The vocabulary of a worker process, with the words that its tasks have seen."""
    return Pieces(model)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """`docs` with the ids of each text in a column `into`, which replaces one of that name.

    A blank is put before the text, as the format has it.  Null and empty texts
    give an empty array.  Characters without a piece become bytes.  Memory
    depends on the longest text only; an empty table gives an empty table.
    """
    return add_ids(docs, text, into, lambda: loaded(model).ids)


def decode_pieces(ids: str | Column, model: bytes) -> Column:
    """Text of each array of ids; null and empty arrays give an empty text.

    Restores every text that `encode_pieces` took, but for the sign U+2581,
    which the format uses for blanks.
    """

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return pd.Series([loaded(model).decode(a.tolist()) if a is not None else "" for a in arrays], dtype=object)

    return decode(F.col(ids) if isinstance(ids, str) else ids)
