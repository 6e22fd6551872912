"""Quality classifier by compression.

One zstandard dictionary is built from good texts and one from bad texts.  A
text that resembles the good ones packs tighter with the good dictionary.  The
difference of the two sizes over their sum, with how far the text packs at all
(loops pack to almost nothing), is calibrated to a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import bounded_sample, fit_logistic, halves, logistic, prior_shift

LEVEL = 3
DICTIONARY_BYTES = 96 * 1024


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: list[float]


class Sizes:
    """Compressed sizes of a text under both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.packers = []
        for data in (good, bad):
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False))

    def features(self, text: str | None) -> list[float]:
        data = (text or "").encode("utf-8", "surrogatepass")
        good, bad = (len(packer.compress(data)) for packer in self.packers)
        difference = (bad - good) / (bad + good)
        packed = np.log(min(good, bad) / (len(data) + 16))
        return [10 * difference, packed, packed * packed, 10 * difference * packed, 1 / np.log2(len(data) + 2)]


def build_dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; raw text where there is too little to train on."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[-DICTIONARY_BYTES:] or b"no text was given"


def fit(sample: list[tuple[str, int]]) -> CompressionModel:
    """Fit on pairs of text and label (1 good, 0 bad).

    Every other text goes to the dictionaries, the rest to the calibration.
    """
    build, calibrate = halves(sample)
    calibrate = calibrate or sample
    good, bad = (build_dictionary([t for t, y in build if y == label]) for label in (1, 0))
    labels = np.array([y for _, y in calibrate], float)
    if len(set(labels)) < 2:  # nothing to tell apart
        return CompressionModel(good, bad, [0.0] * 5 + [4.0 if labels.sum() else 0.0])
    sizes = Sizes(good, bad)
    x = np.array([sizes.features(t) for t, _ in calibrate])
    return CompressionModel(good, bad, fit_logistic(x, labels).tolist())


def good_probability(model: CompressionModel, text: str | Column = "text") -> Column:
    """Probability that a text is good.  Null counts as an empty text."""
    loaded: list[Sizes] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not loaded:
            loaded.append(Sizes(model.good, model.bad))
        if not len(texts):
            return pd.Series([], dtype="float64")
        x = np.array([[*loaded[0].features(t), 1.0] for t in texts])
        return pd.Series(logistic(x @ np.array(model.weights)))

    return score(F.col(text) if isinstance(text, str) else text)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> CompressionModel:
    """Fit on up to `per_label` labelled texts of each class.

    `labels` holds doc_id and quality; null labels are left out, and repeated
    rows only repeat a text in the sample.  Without any labels the model
    answers one half everywhere.
    """
    sample = bounded_sample(labels, docs, "quality", [1, 0], per_label)
    model = fit(sample)
    return model._replace(weights=[*model.weights[:-1], model.weights[-1] + prior_shift(labels, "quality", sample)])
