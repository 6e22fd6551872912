"""The linear encoder against the tokenizers library."""

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tickweave.llm.byte_pairs import BytePairs, decode_byte_pairs, encode_byte_pairs, ids_digest, read_vocabulary

TEXTS = [
    "The quick brown fox jumps over the lazy dog; it's 12,345.67 miles.",
    "  two  blanks   and\ttabs\nand lines\r\n ",
    "Größe, élève, señal, Привет, 東京都, 😀👍🏽 and \x00 signs \x85\x1c",
    "a" * 20000,
    "ab" * 3000 + "xyz" * 1000 + "=" * 999,
    "one<|endoftext|> two<|endoftext|><|endoftext|",
    "\U000a9c00 and ՘ are no letters yet",
    " ",
    "",
]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(read_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def drawn():
    draw = random.Random(7)
    yield from ("".join(draw.choices("ab e\n thiner'sS1,.é東\t", k=draw.randrange(80))) for _ in range(2000))
    yield from ("".join(chr(draw.choice([draw.randrange(0x300), draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(2000))


def test_equals_library(pairs, library):
    for text in [*TEXTS, *drawn()]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.ids(text).tolist() == ids, text[:80]
        assert pairs.decode(pairs.ids(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_broken_bytes_decode_as_the_library_does(pairs, library):
    draw = random.Random(8)
    for _ in range(300):
        ids = pairs.ids("".join(draw.choices("é東😀a", k=6)))[draw.randrange(3) : -1]
        assert pairs.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_search_takes_back_tokens(pairs):
    """Words whose longest matches are not what merging gives."""
    words = [w for t in drawn() for w in pairs.words.findall(t)]
    latin = [w.encode().decode("latin-1") for w in words]
    assert all(pairs.search(w) == pairs.cut(w) for w in latin)
    longest = [[n for _, (_, n) in pairs.finder.iter_long(w)] for w in latin]
    assert any(pairs.cut(w) != greedy for w, greedy in zip(latin, longest))


def test_tables(spark, library):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    model = read_vocabulary()
    encoded = encode_byte_pairs(docs, model)
    assert encoded.columns == ["doc_id", "text", "ids"]
    for r in encoded.select("text", "ids", ids_digest("ids").alias("digest"), decode_byte_pairs("ids", model).alias("back")).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["back"] == (r["text"] or "")
        assert r["digest"] == sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    assert encode_byte_pairs(docs.limit(0), model).count() == 0
