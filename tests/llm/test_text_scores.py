"""Quality rules, personal data and the learned scores."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickweave.llm import compression_quality, language_id, toxicity
from tickweave.llm.common import fold
from tickweave.llm.personal_data import BASE_KINDS, find_personal_data, mask_personal_data, span_text
from tickweave.llm.quality_rules import keep_quality, quality_rules, repeated_words

PROSE = (
    "The harbour was quiet when the first boats came in, and the men who had waited since dawn walked down to the pier. "
    "Nobody spoke of the storm, though every roof along the shore had lost a few tiles and two of the nets were gone for good. "
    "Later that morning a letter arrived from the capital with news about prices, and the talk turned to barley, wool and salt."
)


def test_repeated_words_equal_brute_force():
    draw = random.Random(1)
    for size, letters in [(0, 3), (4, 1), (5, 1), (6, 1), (60, 2), (400, 4), (9000, 7000)]:
        words = [str(draw.randrange(letters)).encode() for _ in range(size)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if size < 1000 and windows.count(w) > 1 for k in range(5)}
        assert repeated_words(words) == len(covered)


def test_quality_measures_and_verdicts(documents):
    texts = [None, "", "too short", PROSE, "buy now " * 60, " ".join(w + "$$$" for w in PROSE.split()), "a b\na b\n\nc|d\x1ce"]
    rows = {r["doc_id"]: r["quality"] for r in quality_rules(documents(texts)).collect()}
    assert [rows[i]["kept"] for i in range(6)] == [False, False, False, True, False, False]
    assert [rows[i]["base_failed"] for i in range(6)] == [True, True, True, False, True, False]
    q = rows[6]
    assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"]) == (5, 9, 1, 1)


def test_quality_keeps_other_columns(documents):
    docs = documents([PROSE, "junk"]).withColumn("quality", F.lit("mine"))
    kept = keep_quality(docs)
    assert kept.columns == docs.columns and [r["quality"] for r in kept.collect()] == ["mine"]
    assert keep_quality(docs.limit(0)).collect() == []


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def brute_spans(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return ",".join(f"{BASE_KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(found))


# Invented addresses and numbers.
PRIVATE = [
    None,
    "",
    "a@b.c_d@e.f x..y@z.w..q@r.s and 1.2.3.4.5.6.7.8, 1.2.3.0004, 256.1.1.1",
    "\x01a@b.co\x01 😀 +1 (555) 123-4567 4111 1111 1111 1111",
    "4111-1111-1111-1111" * 30,
    "1.1.1.1 " * 500,
    "+1+1" * 500 + "@a@b",
]


def test_base_spans_equal_plain_search(documents):
    draw = random.Random(4)
    noise = ["".join(draw.choices("0123456789.@+- ab", k=300)) for _ in range(40)]
    texts = PRIVATE + noise
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    found = find_personal_data(documents(texts)).select("doc_id", span_text(base).alias("s")).orderBy("doc_id").collect()
    assert [r["s"] for r in found] == [brute_spans(t) for t in texts]


def test_long_runs_take_linear_time(documents):
    texts = ["1" * 200_000, "a" * 200_000, "a@" * 50_000, "A1" * 50_000]
    assert all(r["spans"] == [] for r in find_personal_data(documents(texts)).collect())


def test_checksums_and_context(documents):
    texts = ["GB82WEST12345698765432", "GB83WEST12345698765432", "tel 030 1234567", "lot 030 1234567", "mail me@x.org now"]  # invented, but for the well-known sample account
    masked = [r["text"] for r in mask_personal_data(documents(texts)).orderBy("doc_id").collect()]
    assert masked == ["<IBAN>", texts[1], "tel <PHONE>", texts[3], "mail <EMAIL> now"]


def test_account_numbers_end_at_their_length(documents):
    # Well-known sample accounts in invented sentences.
    de, gb, no = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = [f"{de} Please pay", f"{de} BIC COBADEFF", f"{de} {gb} {no} 7 days", f"Room AT12 {de} A", f"{de}1", f"{de.replace(' ', '')} OK"]
    masked = [r["text"] for r in mask_personal_data(documents(texts)).orderBy("doc_id").collect()]
    assert masked == ["<IBAN> Please pay", "<IBAN> BIC COBADEFF", "<IBAN> <IBAN> <IBAN> 7 days", "Room AT12 <IBAN> A", texts[4], "<IBAN> OK"]


def test_context_is_taken_by_position(documents):
    # Invented numbers.  The last texts: a word too far off, words cut by the window, words for and against.
    cases = {
        "Call 030 1234567 or 030 7654321": "Call <PHONE> or <PHONE>",
        "030 1234567, 030 7654321 (fax)": "<PHONE>, <PHONE> (fax)",
        "Passport 123-45-6789": "Passport <ID>",
        "Part 123-45-6789": "Part 123-45-6789",
        "It is 123-45-6789": "It is <ID>",
        "Call" + " -" * 20 + " 030 1234567": None,
        "recall" + " -" * 17 + "  030 1234567": None,
        "030 1234567" + " -" * 18 + " telling": None,
        "Call about the invoice: 030 1234567": "Call about the invoice: <PHONE>",
    }
    masked = [r["text"] for r in mask_personal_data(documents(list(cases))).orderBy("doc_id").collect()]
    assert masked == [want or text for text, want in cases.items()]


def test_text_full_of_addresses(spark, documents):
    """Matches far apart and in different parts of the walk keep their places and their context (made-up data)."""
    cases = ["call é 030 1234567 or 030 7654321, x@example.com", "order 030 1234567", "10.0.0.1"]
    text = "; ".join(cases * 500)
    spans = [(r["start"], r["end"], r["kind"]) for r in find_personal_data(documents([text])).first()["spans"]]
    found = [("x@example.com", "email"), ("10.0.0.1", "ip"), ("030 1234567", "local_phone"), ("030 7654321", "local_phone")]
    wanted = [(m.start(), m.end(), kind) for part, kind in found for m in re.finditer(re.escape(part), text) if text[m.start() - 6 : m.start()] != "order "]
    near_call = [s for s in spans if s[2] == "local_phone" and text[s[0] - 6 : s[0]] == "order "]
    assert sorted(set(spans) - set(near_call)) == sorted(wanted)
    masked = mask_personal_data(documents([text])).first()["text"]
    pieces, at = [], 0
    for start, end, kind in spans:
        pieces += [text[at:start], {"email": "<EMAIL>", "ip": "<IP>"}.get(kind, "<PHONE>")]
        at = end
    assert masked == "".join(pieces) + text[at:]



def words(stems, seed, n=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(stems, k=draw.randint(1, 3))) for _ in range(n))


EN, DE = ["th", "ing", "er", "wh", "tion", "ou"], ["sch", "ung", "ein", "ü", "keit", "pf"]


def test_language(documents):
    sample = [(words(s, i), lang) for i in range(40) for s, lang in ((EN, "en"), (DE, "de"))]
    model = language_id.fit(sample, 3)
    texts = [words(EN, 900), words(DE, 901), None, "", "123 !?", "東京都" * 40]
    found = [r["x"] for r in documents(texts).select("doc_id", language_id.language_of(model).alias("x")).orderBy("doc_id").collect()]
    assert [x["lang"] for x in found[:5]] == ["en", "de", "und", "und", "und"]
    assert [x["near"] for x in found] == [True, True, False, False, False, False]
    assert all(0 <= x["score"] <= 1 for x in found)


def test_every_language_is_learned(spark):
    names = [f"l{i:03d}" for i in range(300)]
    docs = spark.createDataFrame([(i, words(EN, i, 5), lang) for i, lang in enumerate(names)], "doc_id long, text string, lang string")
    assert sorted(set(language_id.fit_languages(docs).languages)) == names


def test_language_without_a_sample():
    assert language_id.predict(language_id.fit([]), "some text") == ("und", 0.0, False)


def test_compression_quality(documents):
    good, bad = [(words(EN, i), 1) for i in range(80)], [(words(["$$", "##", "x9"], i), 0) for i in range(80)]
    model = compression_quality.fit([x for pair in zip(good, bad) for x in pair][::-1])
    texts = [words(EN, 900), words(["$$", "##", "x9"], 901), None, ""]
    score = [r["p"] for r in documents(texts).select("doc_id", compression_quality.good_probability(model).alias("p")).orderBy("doc_id").collect()]
    assert score[0] > 0.9 and score[1] < 0.1 and score[2] == score[3] and 0 <= score[2] <= 1


def test_grammar_weighs_clauses():
    grammar = toxicity.Grammar({"stupid": 1.5})
    aimed, plain, denied, quoted, none = (
        grammar.features(t)[0] for t in ("You are stupid.", "A stupid plan.", "You are not stupid.", "He said you are stupid.", "Astupid not. You")
    )
    assert aimed > plain > denied > none == 0 and aimed > quoted > 0
    assert grammar.features("I will kill you")[0] > grammar.features("Frost will kill crops")[0] == 0


def test_stems_are_learned():
    sample = [(f"{words(EN, i)} zorgle{'xyz'[i % 3]} {words(EN, i + 500)}", 1) for i in range(30)] + [(words(EN, i + 100), 0) for i in range(60)]
    assert any("zorglex".startswith(s) for s in toxicity.learn_stems(sample))


@pytest.mark.parametrize("folds", [4, 5])
def test_fold_is_checksum_of_decimal_text(spark, folds):
    import zlib

    got = [r["f"] for r in spark.range(50).select(fold(F.col("id"), folds).alias("f")).collect()]
    assert got == [zlib.crc32(str(i).encode()) % folds for i in range(50)]
    assert len(np.unique(got)) == folds
