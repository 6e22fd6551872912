"""Near duplicates and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tickweave.llm.components import star_components
from tickweave.llm.ngram_join import drop_near_duplicates, near_duplicates, shingles, walk_tree
from tickweave.llm.passage_dedup import LENGTH, remove_repeats


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


def shingle_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_components(texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if sets[a] and sets[b] and 100 * common >= 75 * union:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), x) for i, (s, x) in enumerate(zip(sets, label))]


def near_copies():
    """Families whose members drift apart, so that links form chains."""
    texts = [None, "", " \n\t", "one two", "ONE Two", "one two three four five", "É x y z w", "é x y z w"]
    for family in range(6):
        words = prose(family, 150)
        for i in range(12):
            texts.append(" ".join(words))
            words = list(words)
            words[(i * 13) % 150] = f"edit{family}x{i}"
    passage = prose(99, 60)
    texts += [" ".join(prose(200 + i, 100) + passage) for i in range(90)]  # share much, but too little
    texts += [" ".join(prose(7, 20_000))] * 2
    return texts


def test_components_equal_brute_force(documents):
    texts = near_copies()
    found = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_components(texts)


def test_one_document_of_each_group_stays(documents):
    texts = near_copies()
    left = sorted(r["doc_id"] for r in drop_near_duplicates(documents(texts)).collect())
    assert left == sorted({c for _, _, c in brute_components(texts)})


def test_empty_tables(documents):
    assert near_duplicates(documents([])).collect() == []
    assert remove_repeats(documents([])).collect() == []


def test_tree_walk_equals_set_arithmetic():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 400).astype(np.uint64)
    partners = []
    for changed in range(0, 200, 7):
        other = base.copy()
        other[draw.choice(400, changed, replace=False)] = draw.integers(0, 2**63, changed).astype(np.uint64)
        partners.append(np.unique(other))
    own = np.unique(base)
    near = [i for i, p in enumerate(partners) if 100 * len(np.intersect1d(own, p)) >= 75 * len(np.union1d(own, p))]
    assert sorted(walk_tree(own, partners)) == near


def test_shingles_fold_ascii_case_only():
    assert (shingles("A b C d E f") == shingles("a B c D e F")).all()
    assert (shingles("É b c d e") != shingles("é b c d e")).all()


def test_star_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (200, 200)]
    found = {r["node"]: r["component"] for r in star_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def brute_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for number, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        rows.append((number, len(d), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_equals_brute_force(documents, seed):
    draw = random.Random(seed)
    passages = [" ".join(prose(500 + i, n)) for i, n in enumerate([20, 36, 37, 45, 80, 300])]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, "é" * 150, "é" * 90]
    for i in range(60):
        parts = [" ".join(prose(1000 + seed * 100 + i * 3 + k, 40)) for k in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(passages))
        texts.append(" ".join(parts))
    texts += [texts[-1], texts[-2][3:-3]]
    found = remove_repeats(documents(texts)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_bytes"], len(r["spans"] or []), hashlib.sha256(r["kept"]).hexdigest()) for r in found] == brute_removal(texts)
