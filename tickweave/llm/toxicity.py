"""Toxicity by a weighted finite-state grammar of clauses.

Small transducers rewrite the words of a clause into marks: insult, threat,
target, negation and reported speech.  A second machine reads the marks from
left to right and pays out a weight where an insult or a threat completes a
pattern: more when it is aimed at somebody, less under a negation or inside
reported speech.  The sum over a text's clauses is calibrated to a probability.
Insult stems are learned from labelled texts, as inflected forms share a stem.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import bounded_sample, fit_logistic, halves, logistic, prior_shift

#: Stems known beforehand; learned ones join them.
INSULTS = ["idiot", "moron", "stupid", "scum", "worthless", "pathetic", "disgusting", "loser", "trash"]
THREATS = ["kill", "murder", "hurt", "strangle", "destroy", "umbring", "töten", "matar", "tuer"]

TARGETS = set("you your yours u he him she her they them we us du dich dir ihr euch sie er tu te toi vous il elle ils tú usted ustedes él ella ellos".split())
NEGATIONS = set("not never nobody isn't aren't wasn't don't won't wouldn't can't nicht kein keine nie jamais nunca jamás".split())
REPORTS = set("said says say told wrote writes claimed claims quoted called sagte schrieb behauptete disait écrit dijo escribió".split())
INTENTS = set("will gonna shall going i'll werde werden vais voy".split())

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[\w']+")

#: A negation or a report reaches so many words ahead; a target so many either way.
REACH = 4
AIMED, NEGATED, REPORTED = 1.5, 0.3, 0.6


class ToxicityModel(NamedTuple):
    insults: dict[str, float]  # stem and weight
    weights: list[float]


class Grammar:
    """The marks' transducers composed with the clause machine."""

    def __init__(self, insults: dict[str, float]):
        self.stems = {s: ("insult", w) for s, w in insults.items()} | {s: ("threat", 2.0) for s in THREATS if s not in insults}
        self.finder = ahocorasick.Automaton()
        for stem, mark in self.stems.items():
            self.finder.add_word(stem, (stem, *mark))
        self.finder.make_automaton()

    def clause_weight(self, words: list[str], hits: dict[int, tuple[str, float]]) -> float:
        """What the clause pays; `hits` gives the marked stems by word position."""
        total, negated, reported, intent = 0.0, -1, -1, -1  # last word that each mark still reaches
        targets = [i for i, w in enumerate(words) if w in TARGETS]
        for i, word in enumerate(words):
            if word in NEGATIONS:
                negated = i + REACH
            elif word in REPORTS:
                reported = len(words)
            elif word in INTENTS:
                intent = i + REACH
            if i in hits:
                kind, weight = hits[i]
                aimed = any(abs(i - t) <= REACH for t in targets)
                if kind == "threat" and not (aimed and i <= intent):
                    continue  # "the frost will kill the crop" threatens nobody
                total += weight * (AIMED if aimed else 1.0) * (NEGATED if i <= negated else 1.0) * (REPORTED if i <= reported else 1.0)
        return total

    def features(self, text: str | None) -> list[float]:
        """Weight of all matched clauses, and the same by the text's length."""
        text = (text or "").lower()
        found: dict[int, tuple[str, float]] = {}
        for end, (stem, kind, weight) in self.finder.iter(text):
            start = end - len(stem) + 1
            if not start or not (text[start - 1].isalnum() or text[start - 1] in "_'"):
                if start not in found or weight > found[start][1]:
                    found[start] = (kind, weight)
        if not found:
            return [0.0, 0.0]
        total, starts, at = 0.0, sorted(found), 0
        edges = [m.end() for m in CLAUSE.finditer(text)] + [len(text) + 1]
        begin = 0
        for edge in edges:
            if at < len(starts) and starts[at] < edge:
                words, hits = [], {}
                for m in WORD.finditer(text, begin, min(edge, len(text))):
                    if m.start() in found:
                        hits[len(words)] = found[m.start()]
                    words.append(m[0])
                total += self.clause_weight(words, hits)
                while at < len(starts) and starts[at] < edge:
                    at += 1
            begin = edge
        return [float(np.log1p(total)), float(np.log1p(1000 * total / (len(text) + 200)))]


def learn_stems(sample: list[tuple[str, int]], least: int = 4) -> dict[str, float]:
    """Word beginnings, four letters or longer, that mark the toxic texts.

    A beginning counts where it occurs in `least` toxic texts or more and its
    odds there are at least twenty times those in the others.  The shortest
    one stands for all its continuations.
    """
    seen = {0: Counter(), 1: Counter()}
    sizes = Counter(y for _, y in sample)
    for text, label in sample:
        words = {w for w in WORD.findall(text.lower()) if len(w) >= 4}
        seen[label].update({w[:n] for w in words for n in (4, 5, 6, 8) if len(w) >= n} | words)
    stems: dict[str, float] = {}
    for stem, n in sorted(seen[1].items(), key=lambda x: (len(x[0]), x[0])):
        if n >= least and not any(stem[:k] in stems for k in range(4, len(stem))):
            odds = (n / sizes[1]) / ((seen[0][stem] + 0.5) / (sizes[0] + 1))
            if odds >= 20:
                stems[stem] = float(min(3.0, np.log10(odds)))
    return stems


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on pairs of text and label (1 toxic): half for stems, half to calibrate."""
    known = {s: 1.5 for s in INSULTS}
    if len({y for _, y in sample}) < 2:
        return ToxicityModel(known, [2.0, 0.5, -2.0])
    build, calibrate = halves(sample)
    calibrate = calibrate if len({y for _, y in calibrate}) == 2 else sample
    insults = known | learn_stems(build)
    grammar = Grammar(insults)
    x = np.array([grammar.features(t) for t, _ in calibrate])
    return ToxicityModel(insults, fit_logistic(x, np.array([y for _, y in calibrate], float)).tolist())


def toxic_probability(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability that a text is toxic.  Null counts as an empty text."""
    loaded: list[Grammar] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not loaded:
            loaded.append(Grammar(model.insults))
        if not len(texts):
            return pd.Series([], dtype="float64")
        x = np.array([[*loaded[0].features(t), 1.0] for t in texts])
        return pd.Series(logistic(x @ np.array(model.weights)))

    return score(F.col(text) if isinstance(text, str) else text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Fit on up to `per_label` labelled texts of each class.

    `labels` holds doc_id and toxic; null labels are left out.  Without both
    classes the stems known beforehand and fixed weights are used.
    """
    sample = bounded_sample(labels, docs, "toxic", [1, 0], per_label)
    model = fit(sample)
    return model._replace(weights=[*model.weights[:-1], model.weights[-1] + prior_shift(labels, "toxic", sample)])
