"""Removal of repeated passages by a depth-limited radix sort of suffixes.

Two places hold a repeated passage when their suffixes agree down to LENGTH
bytes, so suffixes are sorted no deeper, most significant digit first, and a
group of one leaves the sort at once.  Groups are dealt to tasks by digit, and
only equality counts, so a digit may be any fixed part of the string:

1. 64 bytes at a place that the string itself selects.  Neighbouring strings
   mostly select the same place, so one row stands for a run of them.
2. The bytes common to up to eight neighbours, counted from that place.
3. Each single string's own bytes.

In every pass, runs that agree in all bytes they span are repeated as a whole;
only runs that share the digit but not the rest are split for the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import stage
from tickweave.llm.ngram_join import Powers, scramble

LENGTH = 200
DIGIT = 64
#: Places among which a string selects its first digit.
PLACES = LENGTH - DIGIT + 1
#: Strings in a run of the second and third pass.
SPLITS = (8, 1)
#: Strings handled at a time within one text.
PIECE = 1 << 20
#: Rows up to which a table is broadcast instead of shuffling the texts (about 60 bytes each).
MOST_BROADCAST = 1_000_000


class Hashes:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray):
        Powers.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * Powers.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * Powers.down[starts])


def selected_places(values: np.ndarray) -> np.ndarray:
    """For each stretch of PLACES values, the place of the smallest; of equal ones the last."""
    n = len(values)
    low = np.uint64((1 << 24) - 1)
    keyed = np.full(-(-n // PLACES) * PLACES, np.iinfo(np.uint64).max, np.uint64)
    keyed[:n] = (values & ~low) | (low - np.arange(n, dtype=np.uint64))
    blocks = keyed.reshape(-1, PLACES)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    count = n - PLACES + 1
    return (low - (np.minimum(ahead[:count], behind[PLACES - 1 : PLACES - 1 + count]) & low)).astype(np.int64)


def runs_of(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that select one place: packed run, first digit, and hash of all bytes spanned."""
    for begin in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[begin : begin + PIECE + LENGTH - 1]
        hashes = Hashes(part)
        grams = np.arange(len(part) - DIGIT + 1)
        digits = hashes.of(grams, grams + DIGIT)
        places = selected_places(digits)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        number = np.diff(first, append=len(places))
        place = places[first]
        yield packed(first + begin, place - first, number), digits[place], hashes.of(first, first + number - 1 + LENGTH)


def packed(first: np.ndarray, ahead: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A run in one number: its first start, how far ahead its place lies, and how many starts it has."""
    return first << 16 | ahead << 8 | number


def split_runs(data: np.ndarray, runs: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The runs cut into pieces of up to `size` strings, as `runs_of` gives them.

    Cuts lie at multiples of `size` before the place, so equal strings fall in
    pieces that are cut alike; the digit is what all strings of such a piece share.
    """
    first, ahead, number = runs >> 16, runs >> 8 & 255, runs & 255
    at = np.repeat(np.arange(len(runs)), number)
    step = np.arange(len(at)) - np.repeat(np.cumsum(number) - number, number)
    back = ahead[at] - step  # how far each start lies before its place
    group = back // size
    head = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(group, prepend=group[:1] + 1) != 0))
    start, count = first[at[head]] + step[head], np.diff(head, append=len(at))
    place = first[at[head]] + ahead[at[head]]
    hashes = Hashes(data)
    core = place - group[head] * size
    return packed(start, back[head], count), hashes.of(core, core - size + 1 + LENGTH), hashes.of(start, start + count - 1 + LENGTH)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


RUNS = "doc_id long, run long, digit long, context long"


def run_rows(size: int | None):
    """Function from documents to the rows of `RUNS`: all runs, or pieces of the runs listed in `runs`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            listed = batch["runs"].to_pylist() if size else [None] * len(batch)
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), listed):
                data = as_bytes(text)
                for part in [split_runs(data, np.array(runs, np.int64), size)] if size else runs_of(data):
                    parts.append(part)
                    ids.append(np.full(len(part[0]), doc_id, np.int64))
            if parts:
                run, digit, context = (np.concatenate(x) for x in zip(*parts))
                columns = [np.concatenate(ids), run, digit.view(np.int64), context.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "run", "digit", "context"])

    return rows


def with_texts(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join `rows`, one for each of some documents, to their texts; few rows go to the texts."""
    return docs.join(F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows, "doc_id", how)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans`, sorted [start, end) pairs of bytes, that may overlap, covered by repeated strings."""
    rows, found = docs.mapInArrow(run_rows(None), RUNS), []
    for size in (*SPLITS, 0):
        runs = stage(rows)
        again = runs.groupBy("digit").count().filter("count > 1").select("digit")
        runs = stage(runs.join(again, "digit", "left_semi"))
        contexts = stage(runs.groupBy("digit", "context").agg(F.count("*").alias("n"), F.first("doc_id").alias("doc_id"), F.first("run").alias("run")))
        whole = runs.join(contexts.filter("n > 1").select("digit", "context"), ["digit", "context"], "left_semi")
        start = F.shiftright("run", 16)
        found.append(whole.select("doc_id", start.alias("start"), (start + F.col("run").bitwiseAND(255) - 1 + LENGTH).alias("end")))
        if size:
            mixed = contexts.groupBy("digit").agg(F.count("*").alias("contexts"), F.min("n").alias("least")).filter("contexts > 1 AND least = 1").select("digit")
            opened = contexts.join(mixed, "digit", "left_semi").groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
            rows = with_texts(docs, stage(opened), "inner").mapInArrow(run_rows(size), RUNS)
    spans = found[0].union(found[1]).union(found[2])
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans"))


def merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


MERGED = "doc_id long, spans array<array<long>>"


def merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [merge_spans(s) for s in batch["spans"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], pa.array(spans, pa.list_(pa.list_(pa.int64())))], ["doc_id", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each document: `kept`, the bytes left, `spans`, the maximal removed stretches, and `n_bytes`.

    A byte goes when a string of LENGTH bytes that covers it also starts at any
    other place of any text, its own included.  Texts are judged as given, not
    on what is left, and strings never reach across texts.  Null and empty
    texts keep nothing and lose nothing; shorter ones stay whole.  The ids must
    be unique.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = stage(repeated_spans(docs).mapInArrow(merged_spans, MERGED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for text, gone in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, at, parts = as_bytes(text).tobytes(), 0, []
                for start, end in gone or []:
                    parts.append(data[at:start])
                    at = end
                sizes.append(len(data))
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), batch["spans"], pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return with_texts(docs, spans, "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
