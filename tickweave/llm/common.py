"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: The ASCII white space that separates words: blank, \t, \n, \v, \f and \r.
#: ``bytes.split()`` splits at exactly these.
BLANKS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: a checksum of its id's decimal text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables.

    It is the session's ``spark.checkpoint.dir``.  A local session without one
    gets a new temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        folder = tempfile.mkdtemp(prefix="tickweave-")
        sc.setCheckpointDir(folder)
    return folder


def stage(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it back.

    Cuts the lineage: what follows survives the loss of any executor without
    computing `df` again.
    """
    path = os.path.join(shared_folder(df.sparkSession), f"stage-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights (intercept last) of a ridge logistic regression by damped Newton steps."""
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    penalty = np.r_[np.full(x.shape[1], ridge), 1e-6]

    def loss(w):
        m = z @ w
        return (np.logaddexp(0, m) - y * m).mean() + (penalty * w * w).sum() / 2

    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = logistic(z @ w)
        gradient = z.T @ (p - y) / len(y) + penalty * w
        hessian = (z * (p * (1 - p))[:, None]).T @ z / len(y) + np.diag(penalty)
        step, size = np.linalg.solve(hessian, gradient), 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-7:
            break
    return np.r_[w[:-1] / spread, w[-1] - (w[:-1] * centre / spread).sum()]


def bounded_sample(rows: DataFrame, docs: DataFrame, label: str, labels: list, size: int) -> list[tuple[str, object]]:
    """Up to `size` whole texts for each of `labels`: pairs of text and label.

    `rows` holds doc_id and `label`.  The documents with the lowest hash of
    their id are taken, so the choice is the same however the table is split.
    At most ``size * len(labels)`` rows ever reach the driver or a broadcast.
    """
    parts = [
        rows.filter(F.col(label) == value).select("doc_id", F.col(label).alias("__label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        for value in labels
    ]
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.unionByName(part)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL")
    return sorted(((r["text"], r["__label"]) for r in found.toLocalIterator()), key=lambda pair: (str(pair[1]), pair[0]))


def prior_shift(rows: DataFrame, label: str, sample: list[tuple[str, object]]) -> float:
    """What to add to a model's log odds as its sample's class shares differ from those of `rows`."""
    there = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] in (0, 1)}
    drawn = [sum(y == label for _, y in sample) for label in (0, 1)]
    if len(there) < 2 or not all(drawn):
        return 0.0
    return float(np.log(there[1] / there[0]) - np.log(drawn[1] / drawn[0]))


def halves(sample: list[tuple[str, object]]) -> tuple[list, list]:
    """Every other text of each label, and the rest."""
    parts: tuple[list, list] = ([], [])
    turn: dict[object, int] = {}
    for pair in sample:
        turn[pair[1]] = turn.get(pair[1], 1) ^ 1
        parts[turn[pair[1]]].append(pair)
    return parts


class Remembered(dict):
    """Results of `work` by word, kept for the words in use.

    The words of one round stay until as many new ones have come, unless they
    are asked for again; so memory holds at most ``2 * size`` words of up to
    `longest` characters, and frequent words are never lost.
    """

    def __init__(self, work: Callable, size: int = 100_000, longest: int = 64):
        self.work, self.size, self.longest = work, size, longest
        self.before: dict = {}

    def __missing__(self, word):
        found = self.before.get(word)
        if found is None:
            found = self.work(word)
        if len(word) <= self.longest:
            if len(self) >= self.size:
                self.before = dict(self)
                self.clear()
            self[word] = found
        return found


def byte_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of `batch` with about `size` bytes of text each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(at, end - at)
        at = end


def add_ids(docs: DataFrame, text: str, into: str, load: Callable[[], Callable[[str | None], np.ndarray]], size: int = 1 << 20) -> DataFrame:
    """`docs` with a column `into` of token ids, replacing one of that name.

    `load` gives a task the encoder of its process, from text to 32-bit ids.  Texts are taken
    in parts of about `size` bytes, so memory depends on the longest text only.
    """
    rest = docs.drop(into) if into != text else docs
    schema = StructType([*rest.schema.fields, StructField(into, ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load()
        for batch in batches:
            for part in byte_slices(batch, text, size):
                ids = [encode(t.as_py()) for t in part.column(text)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32, copy=False)))
                yield part.append_column(into, found)

    return rest.mapInArrow(run, schema)
