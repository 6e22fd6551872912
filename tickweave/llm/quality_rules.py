"""Quality rules from tokeniser fertility.

A public vocabulary cuts ordinary prose into few, varied tokens.  Markup
debris, shouted or looped text and wrong encodings cost more tokens a
character, fall back to single bytes or repeat a few tokens.  Three measures
per text, each with a band per language or script, decide whether it stays.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import BLANKS

#: Pre-token pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: The fewer tokens a text has, the less its measures say: each limit of a band
#: is wider by this share over the square root of the tokens.
SLACK = 0.5
#: In texts up to this many tokens, entropy is compared with that of tokens that
#: all differ.  Longer texts repeat themselves: there, each doubling of the
#: length is expected to add this many bits.
VARIED_TOKENS, BITS_A_DOUBLING = 512, 0.1


class Band(NamedTuple):
    """Limits for the texts of one language or script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: By language code, else by script, for the multilingual 50k byte-level vocabulary.
BANDS = {
    "en": Band(2.10, 8.0, 0.10, 0.67),
    "de": Band(2.10, 8.0, 0.10, 0.67),
    "fr": Band(1.95, 8.0, 0.15, 0.67),
    "es": Band(1.95, 8.0, 0.15, 0.67),
    "latin": Band(1.95, 8.0, 0.20, 0.67),
    "cyrillic": Band(1.2, 8.0, 0.40, 0.55),
    "greek": Band(0.8, 8.0, 0.60, 0.50),
    "arabic": Band(0.8, 8.0, 0.60, 0.50),
    "cjk": Band(0.3, 4.0, 0.95, 0.50),
    "other": Band(0.2, 8.0, 1.00, 0.40),
}

#: First and last code points of the blocks that tell a script.
SCRIPT_BLOCKS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F)],
    "greek": [(0x370, 0x3FF)],
    "cyrillic": [(0x400, 0x52F)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
}

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double, script string"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    base = len(numbers)
    if base**WINDOW < 2**63:
        keys = np.zeros(n, np.int64)
        for i in range(WINDOW):
            keys = keys * base + codes[i : i + n]
    else:  # number the windows word by word, so that no key overflows
        keys = codes[:n]
        for i in range(1, WINDOW):
            keys = np.unique(keys, return_inverse=True)[1] * base + codes[i : i + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


SCRIPTS = [*SCRIPT_BLOCKS, "other"]
SCRIPT_TABLE = np.full(0x10000, len(SCRIPT_BLOCKS), np.uint8)
for _i, _blocks in enumerate(SCRIPT_BLOCKS.values()):
    for _first, _last in _blocks:
        SCRIPT_TABLE[_first : _last + 1] = _i


def script_of(text: str) -> str:
    """Script of most letters; `other` without any."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    counts = np.bincount(SCRIPT_TABLE[units], minlength=len(SCRIPTS))[:-1]
    return SCRIPTS[int(counts.argmax())] if counts.any() else "other"


class Fertility:
    """Token measures under a byte-level vocabulary given as rank-file bytes."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.fallback = np.zeros(max(ranks.values()) + 1, bool)  # tokens that are no whole characters
        for token, rank in ranks.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.fallback[rank] = True

    def measure(self, text: str) -> tuple[int, float, float, float]:
        """Tokens, characters a token, share of byte tokens, entropy from 0 to 1."""
        tokens = np.array(self.encoding.encode_ordinary(text), np.int64)
        n = len(tokens)
        if not n:
            return 0, 0.0, 0.0, 0.0
        counts = np.unique(tokens, return_counts=True)[1] / n
        most = np.log2(max(2, min(n, VARIED_TOKENS))) + BITS_A_DOUBLING * np.log2(max(1, n / VARIED_TOKENS))
        entropy = -(counts * np.log2(counts)).sum() / most
        return n, len(text) / n, float(self.fallback[tokens].mean()), min(1.0, float(entropy))


def measure_texts(rank_file: bytes):
    """Column function: text to the measures of `RESULT`."""
    loaded: list[Fertility] = []

    @F.pandas_udf(RESULT)
    def measures(texts: pd.Series) -> pd.DataFrame:
        if not loaded:
            loaded.append(Fertility(rank_file))
        rows = []
        for text in texts:
            text = text or ""
            words = text.encode("utf-8", "surrogatepass").split()
            lines = [line for line in text.split("\n") if line.strip(BLANKS)]
            rows.append(
                (
                    len(words),
                    len(text) - sum(map(text.count, BLANKS)),
                    sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)),
                    repeated_words(words),
                    *loaded[0].measure(text),
                    script_of(text),
                )
            )
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return measures


def quality_rules(
    docs: DataFrame,
    rank_path: str | None = None,
    bands: dict[str, Band] = BANDS,
    text: str = "text",
    lang: str | None = "lang",
) -> DataFrame:
    """`docs` with a struct column `quality`: the measures, `base_failed` and `kept`.

    A text fails the base rules with fewer than ten words, or when over 20 % of
    its words lie in repeated five-word windows.  Otherwise the band of its
    language, else of its script, decides.  Null and empty texts count no words
    and fail.  Rows are judged one by one, so repeated rows get equal verdicts;
    an empty table gives an empty result.  A column `quality` in `docs` is
    replaced, all others stay.

    `rank_path` names the vocabulary's rank file on the driver, by default the
    multilingual one in the folder ``TOKENIZER_DIR``; its content (about 1 MB)
    travels with the function.
    """
    with open(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        measures = measure_texts(f.read())
    q = F.col("__measures")
    limits = F.create_map(*[x for k, b in bands.items() for x in (F.lit(k), F.struct(*[F.lit(float(v)).alias(n) for n, v in b._asdict().items()]))])
    by_script = limits[q["script"]]
    band = F.coalesce(limits[F.col(lang)], by_script) if lang in docs.columns else by_script
    slack = SLACK / F.sqrt(F.greatest(q["n_tokens"], F.lit(1)))
    fits = (
        (q["chars_per_token"] >= band["min_chars_per_token"] * (1 - slack))
        & (q["chars_per_token"] <= band["max_chars_per_token"] * (1 + slack))
        & (q["byte_share"] <= band["max_byte_share"] + slack)
        & (q["entropy"] >= band["min_entropy"] * (1 - slack))
    )
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    kept = ~failed & F.coalesce(fits, F.lit(True))
    return (
        docs.withColumn("__measures", measures(F.col(text)))
        .withColumn("quality", F.struct("__measures.*", failed.alias("base_failed"), kept.alias("kept")))
        .drop("__measures")
    )


def keep_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `quality_rules` keeps, with the columns of `docs`."""
    return quality_rules(docs.withColumn("__all", F.struct("*")), **options).filter("quality.kept").select("__all.*")
