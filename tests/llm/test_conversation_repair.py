"""Repairs against a search over all edits, one conversation at a time."""

import heapq
import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tickweave.llm.conversation_repair import SYMBOLS, Repairs, letters, re_pair, repair_report

TURNS = "conv_id long, turn long, role string, text string"
ORDER = re.compile("(s?(ua)+)?")


def best_edits(symbols: str) -> tuple[int, str]:
    """Cheapest first, then by alphabet: all edits of a sequence, as a search over what was written so far.

    The last role written decides what may follow, so one visit for each turn and last role is enough.
    """
    ends = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, n, last = heapq.heappop(queue)
        if n == len(symbols) and last in ("", "a"):
            return cost, audit
        if (n, last) in done:
            continue
        done.add((n, last))
        for role in ends[last].replace("s", ""):
            heapq.heappush(queue, (cost + 2, audit + "I", n, role))
        if n < len(symbols):
            turn = symbols[n]
            heapq.heappush(queue, (cost + 3, audit + "D", n + 1, last))
            if turn != "x":
                for role in ends[last]:
                    if role == turn.lower():
                        heapq.heappush(queue, (cost + turn.isupper(), audit + "K", n + 1, role))
                    elif role != "s":
                        heapq.heappush(queue, (cost + 2 + turn.isupper(), audit + "R", n + 1, role))


def test_every_short_sequence():
    sequences = ["".join(s) for n in range(5) for s in itertools.product(SYMBOLS, repeat=n)]
    found = Repairs().audits(sequences)
    assert all(found[s] == best_edits(s) for s in sequences)


def test_long_and_repetitive_sequences():
    draw = random.Random(5)
    sequences = ["ua" * 500, "u" * 300, "suaaUxA" * 90, *("".join(draw.choices(SYMBOLS, k=40)) for _ in range(200))]
    found = Repairs().audits(sequences)
    assert all(found[s] == best_edits(s) for s in sequences)


def test_pairs_restore_the_line():
    line = np.array([0, 1, 1, 1, 1, 1, 0, 1, 2, 1, 2, 3, 0, 1, 2, 3])
    short, rules = re_pair(line.copy(), 4)

    def spelled(symbol):
        return [symbol] if symbol < 4 else spelled(rules[symbol - 4][0]) + spelled(rules[symbol - 4][1])

    assert [s for symbol in short for s in spelled(symbol)] == line.tolist()
    assert len(short) < len(line)


def test_rope_letters():
    assert "".join(letters((("a", "bc"), ("", ("d", "e"))))) == "abcde"


# Made-up turns: faults of each kind, nulls, repeated rows, a conversation that loses everything.
ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Yes."),
    (2, 0, "user", "Hello?"),
    (2, 3, "user", "Hello?"),
    (2, 4, "assistant", "cut off"),
    (3, 5, "user", " \t"),
    (3, None, None, None),
    (4, 1, "assistant", "Hi!"),
    (4, 1, "assistant", "Hi!"),
    (None, 1, "user", "Who?\n"),
]


@pytest.fixture(scope="module")
def report(spark):
    return {r["conv_id"]: r for r in repair_report(spark.createDataFrame(ROWS, TURNS)).collect()}


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


def test_clean_conversation_stays(report):
    assert tuple(report[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Yes."))


def test_duplicate_and_gap(report):
    assert tuple(report[2])[1:] == (2, 0, 1, 1, 1, 4, "KDK", digest("user:Hello?", "assistant:cut off"))


def test_blank_turns_go(report):
    assert tuple(report[3])[1:] == (0, 2, 0, 0, 1, 6, "DD", digest(""))


def test_repeated_row_and_missing_partner(report):
    assert tuple(report[4])[1:] == (0, 0, 1, 0, 1, 5, "IKD", digest("user:", "assistant:Hi!"))
    assert tuple(report[None])[1:] == (0, 0, 0, 0, 0, 2, "KI", digest("user:Who?\n", "assistant:"))


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
