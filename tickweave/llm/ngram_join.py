"""Jaccard join of n-gram sets through a prefix tree.

Every text becomes the set of its word shingles, in one global order that puts
common shingles last.  Two sets can only reach the threshold if they share a
shingle among the first quarter of each, so these first shingles are the upper
branches of a prefix tree whose branches are dealt to tasks by shingle.

Inside a branch, sets are first compared with its smallest member only.  That
settles groups of near copies of any size with one comparison each; then just
those pairs of a branch are compared that are still in different groups.  A
comparison walks the tree of the partners' ordered sets: what two partners have
in common is counted once, and a subtree ends as soon as the shingles left
cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.common import stage
from tickweave.llm.components import star_components

WORDS = 5
#: Shingles counted at a time when the common ones are searched.
COUNTED = 1 << 22
#: A shingle of more sets than this is common; so many common ones are kept at most (8 bytes each).
COMMON, MOST_COMMON = 8, 1_000_000
#: Candidate documents up to which their ids are broadcast (8 bytes each).
MOST_BROADCAST = 2_000_000
#: Partners that one comparison tree holds.
TREE = 512

FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Bytes to 1, white space to 0.
IN_WORD = bytes(b not in (9, 10, 11, 12, 13, 32) for b in range(256))
#: One odd factor for each place in a shingle.
PLACES = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(WORDS)]


class Powers:
    """Powers of the hash factor and its inverse, as far as a text needs them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        while len(cls.up) < n:
            size = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(FACTOR, size, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(INVERSE, size, 1 << 64))])


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    Words stand between ASCII white space, with A-Z lower-cased.  Fewer than
    five words make one shingle; no words make none.
    """
    raw = b" %b " % (text or "").encode("utf-8", "surrogatepass").lower()
    inside = np.frombuffer(raw.translate(IN_WORD), np.uint8)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    Powers.reach(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((np.frombuffer(raw, np.uint8) + np.uint64(1)) * Powers.up[: len(raw)], out=sums[1:])
    words = scramble((sums[ends] - sums[starts]) * Powers.down[starts])
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i : i + len(total)] * PLACES[i]
    total = scramble(total)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def signature(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that tell one set from another."""
    return tuple(int(scramble(grams + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2))


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles that very many different texts share.

    Each task counts the shingles of a few million at a time and reports those
    it met twice or more, so a shingle escapes only if it is rare or spread so
    thin that most stretches hold it once.  The order may be any; this only
    keeps the branches small.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, known = [], 0, set()

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                grams = shingles(text)
                own = signature(grams)
                if len(grams) and own not in known:
                    known.add(own)
                    held.append(grams)
                    size += len(grams)
                if size >= COUNTED:
                    yield report()
                    held, size, known = [], 0, set()
        if held:
            yield report()

    counts = stage(docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter(f"n > {COMMON}"))
    kept = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON) if counts.count() > MOST_COMMON else counts
    return np.sort(kept.select("shingle").toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def profile(grams: np.ndarray) -> bytes:
    """Counts of the shingles by the first bits of their hash, one byte each.

    There is about one count for every two to four shingles.  The smaller counts
    of two sets add up to at least their overlap, which rules out most pairs
    before any set is sent.  Empty where a count does not fit.
    """
    bits = max(1, len(grams).bit_length() - 2)
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def may_match(a: bytes, b: bytes, sizes: int) -> bool:
    """Whether sets with these profiles and this sum of sizes can reach the threshold."""
    if not a or not b:
        return True
    x, y = sorted((np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)), key=len)
    y = y.reshape(len(x), -1).sum(1)
    return 7 * int(np.minimum(x, y).sum()) >= 3 * sizes


def leading_sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Of each document its set's size and signature, and the shingles that lead its set."""
    data = docs.sparkSession.sparkContext.broadcast(common)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = data.value
        maybe = np.zeros(1 << 20, bool)  # by the first 20 bits; spares most searches
        maybe[usual >> np.uint64(44)] = True
        for batch in batches:
            sizes, first, second, profiles, leads = [], [], [], [], []
            for text in batch["text"].to_pylist():
                grams = shingles(text)
                n = len(grams)
                a, b = signature(grams)
                profiles.append(profile(grams))
                late = maybe[grams >> np.uint64(44)]
                if late.any():
                    at = np.flatnonzero(late)
                    late[at] = usual[np.minimum(np.searchsorted(usual, grams[at]), len(usual) - 1)] == grams[at]
                    grams = np.concatenate([grams[~late], grams[late]])
                sizes.append(n)
                first.append(a)
                second.append(b)
                leads.append(grams[: n - (3 * n + 3) // 4 + 1].view(np.int64))
            offsets = np.cumsum([0, *map(len, leads)])
            lead_column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *leads])))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(profiles, pa.binary()), lead_column], ["doc_id", "n_shingles", "first", "second", "profile", "lead"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lead, "doc_id long, n_shingles long, first long, second long, profile binary, lead array<long>")


def walk_tree(own: np.ndarray, partners: list[np.ndarray]) -> Iterator[int]:
    """Numbers of the partners whose Jaccard similarity with `own` is 0.75 or more.

    Partners are visited in lexicographic order, which is the depth-first order
    of their prefix tree; `counted[d]` is the overlap down to depth d of the
    present path, so a shared beginning is not counted again.
    """
    order = sorted(range(len(partners)), key=lambda i: partners[i].astype(">u8").tobytes())
    path, counted = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for i in order:
        grams = partners[i]
        need = -(-3 * (len(own) + len(grams)) // 7)
        most = min(len(counted) - 1, len(grams))
        differ = np.flatnonzero(path[:most] != grams[:most])
        depth = int(differ[0]) if len(differ) else most
        counted = counted[: depth + 1]
        reached = np.searchsorted(own, grams[depth - 1], "right") if depth else 0
        while depth < len(grams) and counted[-1] + min(len(grams) - depth, len(own) - reached) >= need:
            part = grams[depth : depth + 128]
            at = np.searchsorted(own, part)
            found = own[np.minimum(at, len(own) - 1)] == part
            counted = np.concatenate([counted, counted[-1] + np.cumsum(found)])
            depth += len(part)
            reached = at[-1] + found[-1]
        path = grams
        if depth == len(grams) and counted[-1] >= need:
            yield i


def possible_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`pairs` (a, b) without those that their sizes and profiles rule out."""
    left, right = (nodes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("profile").alias(f"profile_{s}")) for s in "ab")
    close = "4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)"

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("profile_a", "profile_b", "sizes")))
            kept = pa.array([may_match(*row) for row in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    sized = pairs.join(left, "a").join(right, "b").filter(close)
    return sized.select("a", "b", "profile_a", "profile_b", (F.col("n_a") + F.col("n_b")).alias("sizes")).mapInArrow(filtered, "a long, b long")


def similar_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those `pairs` (a, b) of `nodes` whose sets reach the threshold."""
    pairs = stage(possible_pairs(pairs, nodes))
    sets = stage(full_sets(docs, pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")))
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE).cast("int").alias("trees"))
    owners = sets.join(sizes, sets["node"] == sizes["a"]).select("a", F.explode(F.sequence(F.lit(1), "trees")).alias("tree"), F.lit(None).cast("long").alias("b"), "grams")
    placed = pairs.join(sizes, "a").select("a", "b", (F.pmod(F.xxhash64("b"), "trees") + 1).cast("int").alias("tree"))
    partners = placed.join(sets, placed["b"] == sets["node"]).select("a", "tree", "b", "grams")
    rows = owners.union(partners).repartition("a", "tree").sortWithinPartitions("a", "tree", F.col("b").asc_nulls_first())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, ids, partners = None, None, [], []

        def result() -> pa.RecordBatch:
            found = [ids[i] for i in walk_tree(own, partners)]
            return pa.record_batch([pa.array([key[0]] * len(found), pa.int64()), pa.array(found, pa.int64())], ["a", "b"])

        for batch in batches:
            grams = batch["grams"]
            for i, row in enumerate(zip(batch["a"].to_pylist(), batch["tree"].to_pylist(), batch["b"].to_pylist())):
                values = grams[i].values.to_numpy().view(np.uint64).copy()
                if row[2] is None:
                    if partners:
                        yield result()
                    key, own, ids, partners = row[:2], values, [], []
                else:
                    ids.append(row[2])
                    partners.append(values)
        if partners:
            yield result()

    return rows.mapInArrow(compare, "a long, b long")


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole sets of the documents in `nodes`."""
    few = nodes.count() <= MOST_BROADCAST
    chosen = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(F.broadcast(nodes) if few else nodes, "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(t).view(np.int64) for t in batch["text"].to_pylist()]
            offsets = pa.array(np.cumsum([0, *map(len, grams)]), pa.int32())
            yield pa.record_batch([batch["node"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *grams])))], ["node", "grams"])

    return chosen.mapInArrow(sets, "node long, grams array<long>")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    Documents are linked when the Jaccard similarity of their sets of five-word
    shingles is 0.75 or more; the component is the smallest doc_id reachable
    over links.  Texts that are null or have no words have no shingles and are
    linked with nothing.  Rows that repeat a doc_id must repeat its text.  An
    empty table gives an empty result.
    """
    sets = stage(leading_sets(docs, common_shingles(docs)))
    copies = ["first", "second", "n_shingles"]
    firsts = sets.filter("n_shingles > 0").groupBy(*copies).agg(F.min("doc_id").alias("node"))
    distinct = sets.join(firsts.select("node"), sets["doc_id"] == F.col("node")).dropDuplicates(["node"])
    distinct = stage(distinct.select("node", F.col("n_shingles").alias("n"), "profile", "lead"))
    nodes = distinct.select("node", "n", "profile")

    branch = Window.partitionBy("shingle")
    branches = distinct.select("node", "n", F.posexplode("lead").alias("place", "shingle"))
    shared = branches.withColumn("least", F.min("node").over(branch)).withColumn("most", F.max("node").over(branch))
    shared = stage(shared.filter("least < most").drop("most"))
    stars = shared.filter("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    links = stage(similar_pairs(stars, nodes, docs))
    groups = star_components(links)

    placed = shared.join(groups, "node", "left").select("shingle", "node", "n", "place", F.coalesce("component", "node").alias("component"))
    mixed = placed.withColumn("low", F.min("component").over(branch)).withColumn("high", F.max("component").over(branch))
    mixed = stage(mixed.filter("low < high").drop("low", "high"))
    left, right = (mixed.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "place", "component")]) for side in "ab")
    # At the first shingle that two sets share, what follows in the shorter rest bounds their overlap.
    reachable = "7 * least(n_a - place_a, n_b - place_b) >= 3 * (n_a + n_b)"
    apart = left.join(right, "shingle").filter(f"node_a < node_b AND component_a <> component_b AND {reachable}")
    more = similar_pairs(apart.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), nodes, docs)
    groups = star_components(links.union(more))

    members = sets.filter("n_shingles > 0").groupBy(*copies).agg(F.min("doc_id").alias("node")).join(groups, "node", "left")
    members = members.select(*copies, F.coalesce("component", "node").alias("component_id"))
    found = sets.select("doc_id", *copies).join(members, copies, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with only the document of the smallest doc_id of each component."""
    first = near_duplicates(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct()
    return docs.join(first, docs["doc_id"].cast("long") == F.col("__first"), "left_semi")
