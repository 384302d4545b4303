"""What each filter of a corpus removes, in every order in which the filters could run.

Which filters a document fails is a mask. A mask settles the document's outcome
at every step of every order, so it stands for one wide integer with a field per
step. Adding up these integers counts all steps at once, and fields of 64 bits
can't run into each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.columns import SPACE, UPPER, split_words, with_value
from vendorwatch.llm.tables import read_columns, run_folder, stored

#: Too few words, too few distinct ones, too many capitals, symbols, and a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = [*permutations(range(len(FILTERS)))]
STEPS = len(ORDERS) * len(FILTERS)
FIELD_BYTES = 8
#: Fields: removals at every step, then failures by filter, failures of that filter alone, and one for all documents.
#: Removals of good and of toxic documents follow.
BASE = STEPS + 2 * len(FILTERS) + 1
FIELDS = BASE + 2 * STEPS
#: Partial sums that one task adds up.
TOGETHER = 64


def outcomes(mask: int) -> tuple[int, int]:
    """A mask as its wide integer, and the part of it that has the removals."""
    removed = [0] * STEPS
    for n, order in enumerate(ORDERS):
        first = next((step for step, f in enumerate(order) if mask >> f & 1), None)
        if first is not None:
            removed[n * len(FILTERS) + first] = 1
    fails = [mask >> f & 1 for f in range(len(FILTERS))]
    alone = [int(mask == 1 << f) for f in range(len(FILTERS))]

    def packed(fields: list[int]) -> int:
        return sum(value << 8 * FIELD_BYTES * i for i, value in enumerate(fields))

    return packed([*removed, *fails, *alone, 1]), packed(removed)


def wide_integers() -> list[int]:
    """The integer of each mask, then the same for good, for toxic, and for good and toxic documents."""
    masks = [outcomes(m) for m in range(1 << len(FILTERS))]
    shifts = [8 * FIELD_BYTES * at for at in (BASE, BASE + STEPS)]
    return [
        whole + (good and removed << shifts[0]) + (toxic and removed << shifts[1])
        for toxic in (0, 1) for good in (0, 1) for whole, removed in masks
    ]


def _sums(rows: DataFrame, count) -> DataFrame:
    """One row per part and task: the sum of what `count` makes of its batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, int] = {}
        for batch in batches:
            for part, number in count(batch):
                sums[part] = sums.get(part, 0) + number
        # A task may subtract more than it adds, so sums have a sign and a byte to spare.
        data = [n.to_bytes(FIELDS * FIELD_BYTES + 1, "little", signed=True) for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(data, pa.binary())], ["part", "sum"])

    return rows.mapInArrow(run, "part string, sum binary")


def _count_documents(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    integers = wide_integers()
    parts = batch.column("part").dictionary_encode()
    kind = np.asarray(parts.indices).astype(np.int64) * len(integers) + np.asarray(batch.column("kind"))
    used, which = np.unique(kind, return_inverse=True)
    times = np.zeros(len(used), np.int64)
    np.add.at(times, which, np.asarray(batch.column("n")))
    for k, n in zip(used.tolist(), times.tolist()):
        yield parts.dictionary[k // len(integers)].as_py(), n * integers[k % len(integers)]


def _count_sums(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    for part, data in zip(batch.column("part").to_pylist(), batch.column("sum").to_pylist()):
        yield part, int.from_bytes(data, "little", signed=True)


def steps_of(part: str, data: bytes) -> pa.RecordBatch:
    """Unpack a part's sum into a row for every step of every order."""
    whole = int.from_bytes(data, "little", signed=True).to_bytes(FIELDS * FIELD_BYTES, "little")
    fields, size = np.frombuffer(whole, "<u8").astype(np.int64), len(FILTERS)
    removed, good, toxic = (fields[at : at + STEPS] for at in (0, BASE, BASE + STEPS))
    fails, alone, total = fields[STEPS : STEPS + size], fields[STEPS + size : BASE - 1], fields[BASE - 1]
    own = np.array(ORDERS).ravel()
    columns = {
        "part": pa.array([part] * STEPS),
        "filter_order": pa.array(["".join(FILTERS[f] for f in order) for order in ORDERS for _ in order]),
        "step": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(ORDERS))),
        "kept": pa.array(total - np.cumsum(removed.reshape(-1, size), axis=1).ravel()),
        "removed": pa.array(removed),
        "redundant": pa.array(fails[own] - removed),
        "unique_fails": pa.array(alone[own]),
        "good_lost": pa.array(good),
        "toxic_lost": pa.array(toxic),
        "shapley": pa.array(np.array([removed[own == f].sum() for f in range(size)])[own]),
    }
    return pa.RecordBatch.from_pydict(columns)


def masked(docs: DataFrame) -> DataFrame:
    """Which of the filters that look at one text each document fails, and a 128-bit hash of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = with_value(rows, "words", split_words(F.col("text"), SPACE))
    n, capitals = F.size("words"), F.length("text") - F.length(F.translate("text", UPPER, ""))
    fails = [
        n < 100,
        100 * F.size(F.array_distinct("words")).cast("long") < 80 * n.cast("long"),
        100 * capitals.cast("long") > 10 * F.length("text").cast("long"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]

    def bits(flags: list[Column]) -> Column:
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(flags)), F.lit(0))

    return rows.select("doc_id", "part", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), bits(fails).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, every order of the filters and every step.

    `docs` has doc_id (an integer), text and lang, which names a document's part;
    `labels` has doc_id, quality and toxic, where 1 marks a good and a toxic
    document. A document without a label is neither; with several labels, one that
    marks it is enough. Filters see whole texts, and null as the empty text: under
    100 words; distinct words under 80 % of all; capitals over 10 % of the
    characters; any of #$%&*|; and a text that a document with a smaller id has too.
    Rows that share an id are no copies of each other, and a row without one is no
    copy and makes none.

    Returns part (lang, or empty), filter_order, step and, of the part's documents:
    kept after the step, removed by it, redundant (it fails them, but an earlier step
    has removed them), unique_fails (only its filter fails them), good_lost and
    toxic_lost (removed by it and so labelled), and shapley (what its filter removes,
    summed over all orders). An empty table has no parts.
    """
    folder = run_folder(docs.sparkSession, "filter-audit")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 2).otherwise(0)).alias("toxic")
    )
    label = F.coalesce(F.col("good") + F.col("toxic"), F.lit(0)) * (1 << len(FILTERS))
    rows = masked(docs).join(marks, "doc_id", "left").select("doc_id", "part", "a", "b", (F.col("mask") + label).alias("kind"))
    # Copies are spread by their ids, since many documents may share a text.
    rows = stored(rows.repartition("a", "b", "doc_id").groupBy("a", "b", "doc_id", "kind", "part").agg(F.count("*").alias("n")), folder, "masks")
    # All but the first document of a text are copies. So all count as copies, and the first is then set right.
    own = rows.filter("doc_id is not null").groupBy("a", "b", "doc_id", "kind").agg(F.collect_list(F.struct("part", "n")).alias("parts"))
    first = own.groupBy("a", "b").agg(F.min(F.struct("doc_id", "kind", "parts")).alias("first"))
    first = first.select("first.kind", F.explode("first.parts").alias("p")).select("p.part", "kind", "p.n")
    as_copy = F.when(F.col("doc_id").isNull(), F.col("kind")).otherwise(F.col("kind") + COPY)
    changes = F.explode(F.array(F.struct("kind", "n"), F.struct((F.col("kind") + COPY).alias("kind"), (-F.col("n")).alias("n"))))
    counted = rows.select("part", as_copy.alias("kind"), "n").unionByName(first.select("part", changes.alias("c")).select("part", "c.kind", "c.n"))
    partial = _sums(counted, _count_documents).repartition("part", F.pmod(F.xxhash64("sum"), F.lit(TOGETHER)))
    sums = _sums(_sums(partial, _count_sums).repartition("part"), _count_sums)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("sum").to_pylist()):
                yield steps_of(part, data)

    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return sums.mapInArrow(unpack, f"part string, filter_order string, step int, {counts}")


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the filters interact on all documents, by language."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return audit_filters(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))
