"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors of hashed character n-grams.  Each
language keeps several centroids, found by clustering its sample, so that its
registers need not share one average.  The nearest centroid by cosine gives the
language; a text farther from it than nearly all sample texts is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import bounded_sample

DIMENSIONS = 1 << 14
UNDETERMINED = "und"
#: Share of sample texts that may lie beyond the rejection distance.
BEYOND = 0.002
SHARPNESS = 25.0


class CentroidModel(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # centroid x dimension, unit length
    idf: np.ndarray
    least_cosine: np.ndarray  # of each centroid


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed 1-, 2- and 3-grams of the lower-cased text.

    Runs of ASCII signs, digits and blanks count as one blank, so markup and
    numbers leave the picture of the language as it is.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = (codes < 97) | ((codes > 122) & (codes < 128))
    codes = np.where(blank, np.uint32(32), codes)[~blank | np.r_[True, ~blank[:-1]]]
    grams = [codes * np.uint32(2654435761)]
    for n in (2, 3):
        if len(codes) >= n:
            grams.append(grams[-1][:-1] * np.uint32(31) + codes[n - 1 :] * np.uint32(2246822519))
    return np.bincount(np.concatenate(grams) >> np.uint32(32 - 14), minlength=DIMENSIONS)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dimensions with a count, and their TF-IDF values scaled to length one."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(float(np.sqrt(values @ values)), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means, started from far-apart vectors."""
    chosen = [int((vectors @ vectors.mean(0)).argmax())]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit(sample: list[tuple[str, str]], centroids_per_language: int = 4) -> CentroidModel:
    """Fit on pairs of text and language."""
    sample = [(t, lang) for t, lang in sample if any(map(str.isalpha, t))]
    counts = [gram_counts(t) for t, _ in sample]
    seen = np.zeros(DIMENSIONS)
    for c in counts:
        seen += c > 0
    idf = np.log((1 + len(sample)) / (1 + seen)) + 0.1
    languages, centroids, least = [], [], []
    for lang in sorted({lang for _, lang in sample}):
        own = np.zeros((sum(x == lang for _, x in sample), DIMENSIONS), np.float32)
        for row, c in zip(own, (c for c, (_, x) in zip(counts, sample) if x == lang)):
            at, values = unit_vector(c, idf)
            row[at] = values
        found = cluster(own, centroids_per_language)
        languages += [lang] * len(found)
        centroids += list(found)
        least += [float(np.quantile((own @ found.T).max(1), BEYOND))] * len(found)
    return CentroidModel(languages, np.array(centroids, np.float32).reshape(-1, DIMENSIONS), idf, np.array(least))


def predict(model: CentroidModel, text: str | None) -> tuple[str, float, bool]:
    """Language, confidence from 0 to 1, and whether the text is near enough."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    at, values = unit_vector(gram_counts(text), model.idf)
    cosines = model.centroids[:, at] @ values
    best = int(cosines.argmax())
    nearest: dict[str, float] = {}
    for lang, cosine in zip(model.languages, cosines.tolist()):
        nearest[lang] = max(cosine, nearest.get(lang, -1.0))
    odds = sum(np.exp(SHARPNESS * (c - cosines[best])) for c in nearest.values())
    return model.languages[best], float(min(1.0, 1.0 / odds)), bool(cosines[best] >= model.least_cosine[best])


def language_of(model: CentroidModel, text: str | Column = "text") -> Column:
    """Struct of `lang`, `score` and `near`.

    `near` is false for a text beyond the rejection distance; treat its
    language as a guess.  Null, empty and letterless texts give `und`, 0, false.
    """

    @F.pandas_udf("lang string, score double, near boolean")
    def languages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(model, t) for t in texts], columns=["lang", "score", "near"])

    return languages(F.col(text) if isinstance(text, str) else text)


def fit_languages(docs: DataFrame, per_language: int = 400) -> CentroidModel:
    """Fit on up to `per_language` texts of each language in `lang`."""
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    return fit(bounded_sample(known.select("doc_id", "lang"), docs, "lang", languages, per_language)) if languages else fit([])
