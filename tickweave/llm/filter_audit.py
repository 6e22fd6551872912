"""What each text filter removes, alone and beside the others, kept up to date as files arrive.

Five filters look at each document; in a chain, what one removes the next never
sees.  The audit counts documents by part of the corpus and by the set of
filters that they fail, from which the effect of every order follows.

The last filter rejects texts that a smaller id also has, and files arrive in
any order.  So a table keyed by text keeps the smallest id so far and how its
documents were counted.  Every document is first counted as a repeat; those with
the smallest id are moved to the originals, and moved back when a smaller id
arrives.  Each micro-batch writes its changes under its own number and reads
only those of earlier ones, so a batch that runs again replaces its own.
"""

from __future__ import annotations

import uuid
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickweave.llm.common import BLANKS, shared_folder

#: The filters: too few words, too repetitive, too many capitals, markup signs, repeated text.
FILTERS = "ABCDE"
REPEATED = "E"
COUNTS = ["n", "good", "toxic"]


def failed_filters(text: Column) -> Column:
    """Letters of the filters that a text fails by itself; null counts as empty.

    A: under 100 words.  B: under 80 % different words.  C: over 10 % capitals
    A-Z.  D: one of the signs ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return F.concat(
        F.when(F.size(words) < 100, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(words)) < 80 * F.size(words), "B").otherwise(""),
        F.when(100 * capitals > 10 * F.length(text), "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
    )


def first_documents(judged: DataFrame) -> DataFrame:
    """For each text its smallest id, `least`, and the documents with that id, `holders`.

    Aggregated twice, by text and id and then by text, so that a text that a
    third of all documents share is reduced before it meets in one task.
    """
    named = judged.filter("doc_id IS NOT NULL")
    by_id = named.groupBy("text_key", "fails", "doc_id").agg(F.collect_list(F.struct("part", "good", "toxic")).alias("holders"))
    first = by_id.groupBy("text_key", "fails").agg(F.min(F.struct("doc_id", "holders")).alias("first"))
    return first.select("text_key", "fails", F.col("first.doc_id").alias("least"), "first.holders")


def changed_firsts(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Texts whose first documents change, with those that are `entered` and `retracted`.

    `stored` holds the changes of earlier batches, of which the last one of a
    text counts.
    """
    last = stored.groupBy("text_key").agg(F.max(F.struct("batch", "least", "holders")).alias("last"))
    was, nothing = F.col("last.least"), F.array().cast(new.schema["holders"].dataType)
    both = new.join(last, "text_key", "left").filter(was.isNull() | (F.col("least") <= was))
    same = F.coalesce(F.col("least") == was, F.lit(False))  # further rows of the same id
    return both.select(
        "text_key",
        "fails",
        "least",
        F.when(same, F.concat("last.holders", "holders")).otherwise(F.col("holders")).alias("holders"),
        F.col("holders").alias("entered"),
        F.when(same | was.isNull(), nothing).otherwise(F.col("last.holders")).alias("retracted"),
    )


def counted(rows: DataFrame, fails: Column, sign: int = 1) -> DataFrame:
    return rows.select("part", fails.alias("fails"), F.lit(sign).cast("long").alias("n"), *[(sign * F.col(c)).alias(c) for c in ("good", "toxic")])


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters, from a stream of documents; runs until no file is left.

    `docs` streams doc_id, text and lang; `labels` has doc_id, quality and toxic.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/filter-audit-{uuid.uuid4().hex}"
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    judged = docs.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_key"), failed_filters(F.col("text")).alias("fails"), F.coalesce("lang", F.lit("")).alias("part")
    )
    as_first, as_repeat = F.col("fails"), F.concat("fails", F.lit(REPEATED))

    def take(batch: DataFrame, number: int) -> None:
        kept = f"{folder}/judged/{number}"
        batch.write.mode("overwrite").parquet(kept)
        rows = spark.read.schema(batch.schema).parquet(kept).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
        new = first_documents(rows)
        columns = new.select("text_key", "least", "holders").schema.add("batch", IntegerType())
        before = [f"{folder}/firsts/batch={i}" for i in range(number)]
        stored = spark.read.schema(columns).option("basePath", f"{folder}/firsts").parquet(*before) if before else spark.createDataFrame([], columns)
        mine = f"{folder}/firsts/batch={number}"
        changes = changed_firsts(new, stored)
        changes.write.mode("overwrite").parquet(mine)
        changes = spark.read.schema(changes.schema).parquet(mine)
        entered, retracted = (changes.select("fails", F.explode(c).alias("d")).select("fails", "d.*") for c in ("entered", "retracted"))
        total = counted(rows, F.when(F.col("doc_id").isNull(), as_first).otherwise(as_repeat))
        for moved, sign in ((entered, 1), (retracted, -1)):
            total = total.union(counted(moved, as_first, sign)).union(counted(moved, as_repeat, -sign))
        total.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS]).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    query = judged.writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    schema = "part string, fails string, n long, good long, toxic long"
    counts = spark.read.schema(schema).parquet(f"{folder}/counts") if query.lastProgress else spark.createDataFrame([], schema)
    return counts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("n > 0")


def compare_orders(failures: DataFrame) -> DataFrame:
    """Effect of each filter at each step of each of the 120 orders, by part.

    kept: left after the step; removed: by it; redundant: failing the filter but
    gone before; unique_fails: failing no other; good_lost and toxic_lost: of
    the removed ones; shapley: removed by the filter, summed over all orders, in
    which each of a document's failed filters comes first equally often.
    """
    orders = F.explode(F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)]))
    steps = failures.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    mine = F.substring("filter_order", F.col("step"), F.lit(1))
    hit = F.contains("fails", mine)
    there = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') = fails")  # fails none of the earlier ones

    def total(column: str | Column, condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column) if isinstance(column, str) else column)), F.lit(0)).cast("long").alias(name)

    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total("n", there & ~hit, "kept"),
        total("n", there & hit, "removed"),
        total("n", ~there & hit, "redundant"),
        total("n", F.col("fails") == mine, "unique_fails"),
        total("good", there & hit, "good_lost"),
        total("toxic", there & hit, "toxic_lost"),
        total(F.col("n") * 120 / F.length("fails"), hit, "shapley"),
    )


def stream_table(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """A Parquet table as a stream of about `batches` micro-batches of whole files.

    The path is given as a pattern that matches only itself, as a stream takes a
    plain path for a folder, while the table may be a single file.
    """
    still = spark.read.parquet(path)
    files = len(still.inputFiles())
    return spark.readStream.schema(still.schema).option("maxFilesPerTrigger", -(-files // batches) or 1).parquet(f"{path[:-1]}[{path[-1]}]")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`compare_orders` of a stream of documents.

    Null texts count as empty, null languages as the part with an empty name.
    Rows without doc_id are counted, but neither are repeats nor have any; rows
    that repeat the smallest id of a text are no repeats either.  Of repeated
    labels, the highest counts.  An empty table gives an empty table.
    """
    return compare_orders(count_failures(docs, labels))
