"""The streaming search against the library's search over whole texts."""

import os
import struct

import pytest
import sentencepiece

from tickweave.llm.sentence_pieces import SPACE, Pieces, decode_pieces, encode_pieces, read_model


def fields(data: bytes):
    """Fields of a protocol buffer message: number, wire type, value."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, 0, varint()
        else:
            size = varint() if tag & 7 == 2 else {5: 4, 1: 8}[tag & 7]
            yield tag >> 3, tag & 7, data[at : at + size]
            at += size


def varint(n: int) -> bytes:
    return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])


def message(parts) -> bytes:
    return b"".join(varint(n << 3 | kind) + (varint(v) if kind == 0 else (varint(len(v)) if kind == 2 else b"") + v) for n, kind, v in parts)


@pytest.fixture(scope="module")
def pieces():
    return Pieces(read_model())


@pytest.fixture(scope="module")
def whole_search(pieces):
    """The library with the same vocabulary and log probabilities, as a unigram model."""
    out = []
    for number, kind, value in fields(read_model()):
        if number == 1:
            piece = {n: (n, k, v) for n, k, v in fields(value)}
            score = pieces.vocabulary.get(piece[1][2].decode())
            if score and piece.get(3, (3, 0, 1))[2] == 1:
                piece[2] = (2, 5, struct.pack("<f", score[0]))
            value = message(piece.values())
        elif number == 2:
            value = message([(n, k, 1 if n == 3 else v) for n, k, v in fields(value)])
        out.append((number, kind, value))
    return sentencepiece.SentencePieceProcessor(model_proto=message(out))


TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "  two  blanks   and\ttabs\nand lines\r\n ",
    "Größe, élève, señal, Привет, 東京都, 😀👍🏽 and \x00 signs",
    "a" * 5000,
    "ab" * 3000 + "xyz" * 1000,
    "Donaudampfschifffahrtsgesellschaftskapitän" * 50,
    "x",
    " ",
]


@pytest.mark.parametrize("text", TEXTS)
def test_equals_search_over_whole_text(pieces, whole_search, text):
    assert pieces.encode(text) == whole_search.encode(text)


@pytest.mark.parametrize("text", [*TEXTS, ""])
def test_round_trip(pieces, text):
    assert pieces.decode(pieces.encode(text)) == text


def test_empty(pieces):
    assert pieces.encode("") == pieces.encode(None) == []


def test_window_is_bounded(pieces):
    """The search over one long word equals that over its parts where they meet."""
    word = SPACE + "lorem" * 4000
    assert len(pieces.search(word)) < len(word)
    assert "".join(pieces.names[i] for i in pieces.search(word)) == word


def test_tables(spark, pieces):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = encode_pieces(docs, read_model())
    found = encoded.select("text", "ids", decode_pieces("ids", read_model()).alias("back")).collect()
    assert len(found) == len(rows)
    assert all(r["ids"] == pieces.encode(r["text"]) and r["back"] == (r["text"] or "") for r in found)
    assert encode_pieces(docs.limit(0), read_model()).count() == 0
