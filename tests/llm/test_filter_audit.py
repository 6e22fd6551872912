"""The filter audit against a plain loop over documents and orders."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tickweave.llm.filter_audit import audit_filters, stream_table

DOCUMENTS = "doc_id long, text string, lang string, n_chars int"
WORDS = re.compile(r"[^\x20\x09-\x0d]+")


def plain_failures(rows):
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, lang, _ in rows:
        text = text or ""
        words = WORDS.findall(text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        yield i, lang or "", fails + "E" * (i is not None and i > least[text])


def plain_audit(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, value in labels if value == 1}
    out = {}
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    for order in map("".join, permutations("ABCDE")):
        for i, part, fails in plain_failures(rows):
            for step, f in enumerate(order, 1):
                now = out.setdefault((part, order, step), Counter(dict.fromkeys(names, 0)))
                there, hit = not set(order[: step - 1]) & set(fails), f in fails
                now["kept"] += there and not hit
                now["removed"] += there and hit
                now["redundant"] += hit and not there
                now["unique_fails"] += fails == f
                now["good_lost"] += there and hit and i in good
                now["toxic_lost"] += there and hit and i in toxic
    shapley = Counter()
    for (part, order, step), now in out.items():
        shapley[part, order[step - 1]] += now["removed"]
    return {(*key, *(now[n] for n in names), shapley[key[0], key[1][key[2] - 1]]) for key, now in out.items()}


def corpus():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["BIG", "#tag"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([5, 90, 120, 150]))) for _ in range(40)]
    texts += [None, "", " \n", "A" * 50, " ".join(draw.sample(vocabulary[:400], 120)) + " BIG"]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""]), 0) for i in draw.sample(range(-500, 500), 300)]
    return rows + [rows[0], rows[1], (None, texts[0], "en", 0), (None, texts[0], "en", 0)]


@pytest.mark.parametrize("batches", [1, 7])
def test_equals_plain_loop(spark, tmp_path, batches):
    rows = corpus()
    labels = [(r[0], n % 2, n % 3 % 2) for n, r in enumerate(rows[:200]) if r[0] is not None] + [(rows[5][0], None, 1)]
    labels = [(i, q, t) for i, q, t in {x[0]: x for x in labels}.values()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(7).write.parquet(str(tmp_path / "documents"))
    stream = stream_table(spark, str(tmp_path / "documents"), batches)
    found = audit_filters(stream, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    columns = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {tuple(r) for r in found.select(*columns).collect()} == plain_audit(rows, labels)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(stream_table(spark, str(tmp_path / "documents"), 4), labels).count() == 0
