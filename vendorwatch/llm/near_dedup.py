"""Near-duplicate documents, by SuperMinHash signatures, banding, verification and grouping.

Documents with equal shingle sets are one text to all later steps. The others
get a signature, whose bands put similar texts into common buckets. In a bucket
each text is compared with one other, the hub, on full sets: links to hubs join
a group of any size with as many comparisons as it has texts. Texts that share
a bucket but are still in different groups are then compared with other hubs,
by the same bands and by longer ones that only close texts share. An exact set
join finds all links that are left between groups with a bucket in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vendorwatch.llm.batches import ragged_take, slices, utf8
from vendorwatch.llm.components import connected
from vendorwatch.llm.shingles import GOLDEN, mixed, shingle_sets, similar, super_minhash
from vendorwatch.llm.tables import read_columns, run_folder, stored

SLOTS = 112
#: Bands of 4 slots: two texts of similarity 0.75 share none with probability 2e-5.
SHORT = np.arange(SLOTS).reshape(-1, 4)
#: Longer bands, of slots drawn at random, for texts that shorter ones left in different groups.
LONG = np.random.default_rng(5).permuted(np.tile(np.arange(SLOTS), (40, 1)), axis=1)[:, :8]

#: Shingles are counted in this many slots, to put rare ones first; slots that several share only change the order.
COUNTERS = 1 << 20
#: Texts with a common shingle are compared in squares of about this many by as many.
SQUARE = 1000


def band_keys(signature: np.ndarray, groups: np.ndarray) -> pa.Array:
    """One bucket key per band of each signature."""
    keys = np.broadcast_to(np.arange(len(groups), dtype=np.uint64) + np.uint64(groups.shape[1] << 32), (len(signature), len(groups)))
    for slot in groups.T:
        keys = mixed(keys * GOLDEN + signature[:, slot])
    offsets = pa.array(np.arange(len(signature) + 1) * len(groups), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, a digest of the whole shingle set and its signature, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            values, lengths = shingle_sets(utf8(batch.column("text")), size)
            ends = np.cumsum(lengths)
            digests = [xxh3_128_digest(values[e - n : e]) if n else None for e, n in zip(ends, lengths)]
            signature = super_minhash(values, lengths, SLOTS).view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("version"),
                    pa.array(lengths, pa.int64()),
                    pa.array(digests, pa.binary()),
                    *[band_keys(signature, groups) for groups in (SHORT, LONG)],
                ],
                ["doc_id", "version", "n_shingles", "digest", "short", "long"],
            )

    return docs.mapInArrow(run, "doc_id long, version long, n_shingles long, digest binary, short array<long>, long array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Every text's whole shingle set, as sorted 64-bit numbers in one binary value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            values, lengths = shingle_sets(utf8(batch.column("text")), size)
            sets = [values[e - n : e].tobytes() for e, n in zip(np.cumsum(lengths), lengths)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def hub_pairs(buckets: DataFrame, rank: Column) -> DataFrame:
    """Each text of a bucket with the bucket's first text by rank, unless both are in one group already."""
    hubs = buckets.groupBy("bucket").agg(
        F.min(F.struct(rank.alias("rank"), "id", "component")).alias("hub"), F.count("*").alias("n")
    )
    pairs = buckets.join(hubs.filter("n > 1").drop("n"), "bucket").filter("component <> hub.component")
    return pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many texts hold the shingles of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, "shingles"):
            values = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            counts += np.bincount((values % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text, of which it shares one with every text that is similar enough.

    Takes id, component and shingles. `place` is the shingle's position among all
    of the text's, rare ones first. `short` marks those that are enough to be
    found by texts of at least the same size.
    """
    sent = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        for batch in slices(batches, "shingles"):
            texts = batch.column("shingles").to_pylist()
            sizes = np.fromiter((len(t) // 8 for t in texts), np.int64, len(texts))
            values = np.frombuffer(b"".join(texts), np.uint64)
            held = counts[(values % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((values, held, np.repeat(np.arange(len(sizes)), sizes)))
            # Similar sets have this many shingles in common at least; the first of them stands before the others.
            long = sizes + (-percent * sizes // 100) + 1
            short = sizes + (-2 * percent * sizes // (100 + percent)) + 1
            first = ragged_take(order, np.cumsum(sizes) - sizes, long)
            place = ragged_take(np.arange(sizes.max(initial=0)), np.zeros(len(sizes), np.int64), long)
            row = np.repeat(np.arange(len(sizes)), long)
            # A shingle that no other text holds finds nothing.
            shared = held[first] > 1
            first, place, row = first[shared], place[shared], row[shared]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(values[first].view(np.int64)),
                    batch.column("id").take(pa.array(row)),
                    batch.column("component").take(pa.array(row)),
                    pa.array(sizes[row]),
                    pa.array(place),
                    pa.array(place < short[row]),
                ],
                ["shingle", "id", "component", "size", "place", "short"],
            )

    return sets.select("id", "component", "shingles").mapInArrow(
        run, "shingle long, id long, component long, size long, place long, short boolean"
    )


def possible_pairs(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """All pairs of texts in different groups that can be similar enough by their sizes and rarest shingles.

    Takes id, component and shingles. No pair that is similar enough is left out.
    A shingle that many texts hold is spread over squares, each a row of its own in the join.
    """
    rows = stored(prefixes(sets, percent), folder, "prefixes")
    shared = rows.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / SQUARE).alias("parts")
    )
    rows = rows.join(shared.filter("low <> high").select("shingle", "parts"), "shingle")
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    x = rows.select("shingle", own.alias("i"), every.alias("j"), F.struct("id", "component", "size", "place").alias("x"))
    y = rows.filter("short").select(
        "shingle", every.alias("i"), own.alias("j"), F.struct("id", "component", "size", "place").alias("y")
    )
    # With the first common shingle at these places, no more than the rest of either set can be common.
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    possible = (
        (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.size") < F.col("x.size")) | ((F.col("y.size") == F.col("x.size")) & (F.col("y.id") < F.col("x.id"))))
        & (100 * F.col("y.size") >= percent * F.col("x.size"))
        & ((100 + percent) * rest >= percent * (F.col("x.size") + F.col("y.size")))
    )
    x, y = x.alias("l"), y.alias("r")
    same = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.i") == F.col("r.i")) & (F.col("l.j") == F.col("r.j"))
    pairs = x.join(y, same & possible)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def with_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each text's component; a text without links is its own."""
    return texts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def group_links(groups: DataFrame) -> DataFrame:
    """A group as one link to its smallest id for each of its other texts."""
    return groups.filter("id <> component").select(F.col("component").alias("a"), F.col("id").alias("b"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "y"):
            sides = [[np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] for c in ("x", "y")]
            keep = pa.array([similar(x, y, percent) for x, y in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_texts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every row's id, version (a hash of its text), n_shingles, and the least id and version of its group as `first`.

    `docs` has doc_id, version and text. Each distinct shingle set is one text with
    a number of its own, so texts that share a doc_id stay apart. A row without an
    id or without shingles is linked with nothing and has no `first`.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    rows = stored(sketches(docs, size), folder, "sketches")
    known = rows.filter("doc_id is not null and n_shingles > 0")
    # Equal sets have equal bands. Once stored, their numbers don't change.
    distinct = known.groupBy("digest").agg(
        F.min(F.struct("doc_id", "version")).alias("own"), *[F.first(c).alias(c) for c in ("short", "long")]
    )
    texts = stored(distinct.withColumn("id", F.monotonically_increasing_id()), folder, "texts")

    keyed = texts.select("id", F.explode("short").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = stored(keyed.join(shared, "bucket"), folder, "buckets")
    compared = buckets.select("id").distinct()
    holders = texts.join(compared, "id", "left_semi").select("id", "own.*")
    sets = stored(full_sets(docs.join(holders, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]), size), folder, "sets")
    alone = buckets.withColumn("component", F.col("id"))
    links = stored(verified(hub_pairs(alone, F.col("id")), sets, percent), folder, "links")
    groups = connected(links, f"{folder}/first")

    finer = texts.join(compared, "id", "left_semi").select("id", F.explode("long").alias("bucket"))
    grouped = with_groups(buckets.unionByName(finer), groups)
    more = verified(hub_pairs(grouped, F.xxhash64("id", "bucket")), sets, percent)
    groups = connected(more.unionByName(group_links(groups)), f"{folder}/second")

    grouped = with_groups(buckets, groups)
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = grouped.join(mixed_buckets.filter("low <> high").select("bucket"), "bucket").select("id", "component").distinct()
    open_sets = stored(sets.join(apart, "id"), folder, "open-sets")
    rest = verified(possible_pairs(open_sets, percent, folder), open_sets, percent)
    final = connected(rest.unionByName(group_links(groups)), f"{folder}/final")
    members = with_groups(texts.select("id", "digest", "own"), final)
    first = members.groupBy("component").agg(F.min("own").alias("first"))
    members = members.join(first, "component").select("digest", "first")
    named = F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    return rows.withColumn("digest", named).join(members, "digest", "left").select("doc_id", "version", "n_shingles", "first")


def _versioned(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by shingle sets of at least `percent` similarity.

    Takes doc_id (an integer) and text. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id of its group) and kept (whether
    that is its own). Null and empty texts have no shingles and are linked with
    nothing. Rows that share an id are judged by their own texts; a row without an id
    is linked with nothing, has no component and is kept.
    """
    component = F.coalesce("first.doc_id", "doc_id")
    return similar_texts(_versioned(docs), size, percent).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of near-duplicates, with all columns; rows without an id all stay.

    Different texts stay even where they share an id; rows that repeat an id and its text are one.
    """
    own = F.struct("doc_id", "version")
    dropped = similar_texts(_versioned(docs), size, percent).filter(F.col("first") != own).select("doc_id", "version").distinct()
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("version")
    )
    named = rows.filter("doc_id is not null").join(dropped, ["doc_id", "version"], "left_anti").dropDuplicates(["doc_id", "version"])
    return named.select("row.*").unionByName(rows.filter("doc_id is null").select("row.*"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
