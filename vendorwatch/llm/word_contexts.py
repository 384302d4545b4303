"""Which preceding words change what comes next in a corpus, and by how much.

A context is a run of words, and it becomes a state of the language model if the
words after it differ enough from those after the shorter run that it extends.
Runs are known by 64-bit keys. Longer runs are counted only where the shorter
ones within them occur often enough, and everything learned stays in Spark
tables, so the model grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vendorwatch.llm.batches import DistinctTokens, slices, utf8
from vendorwatch.llm.tables import RunTables

#: The end of a text; no word is empty.
END = b""
#: Size of a key filter as a power of two: 32 MB, however many keys it holds.
FILTER_BITS = 28
#: Leading bits of a place in the filter that name the piece it is in; each piece is built by itself.
PIECE_BITS = 6
#: About how many words of text there are for each part of the keys, which bounds what a task holds at once.
PART_WORDS = 1_000_000
#: Runs are counted in so many rounds, each with its share of the keys, so that only these are on disk at once.
ROUNDS = 2


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, then its end."""
    return [*text.lower().split(), END]


class HashedTokens(DistinctTokens):
    """Distinct tokens of a task with their hashes, which equal those of Spark's `xxhash64`."""

    def __init__(self):
        super().__init__()
        self.hashes = np.empty(0, np.int64)

    def fresh(self) -> list:
        new = super().fresh()
        found = np.fromiter((xxh64_intdigest(w, 42) for w in new), np.uint64, len(new)).view(np.int64)
        self.hashes = np.concatenate([self.hashes, found])
        return new


def _turn(length: int) -> int:
    """By how many bits the key of the first `length` words is turned in that of a run one word longer."""
    return 7 + 10 * length


def longer_key(context: Column, rest: Column, length: int) -> Column:
    """The key of a run from those of all its words but the last, and of all but the first; each has `length` words."""
    turn = _turn(length)
    return F.shiftleft(context, turn).bitwiseOR(F.shiftrightunsigned(context, 64 - turn)).bitwiseXOR(rest)


def longer_keys(context: np.ndarray, rest: np.ndarray, length: int) -> np.ndarray:
    """The same for arrays."""
    turn, context = _turn(length), context.view(np.uint64)
    return ((context << np.uint64(turn) | context >> np.uint64(64 - turn)) ^ rest.view(np.uint64)).view(np.int64)


def run_keys(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Keys of the runs of 1 to `longest` words that end at each token; those that begin in an earlier text mean nothing."""
    keys = [hashes]
    for length in range(1, longest):
        keys.append(longer_keys(np.roll(keys[-1], 1), keys[-1], length))
    return keys


def places(lengths: np.ndarray) -> np.ndarray:
    """The position of each token in its own text."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _filter_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places in a filter that belong to each key."""
    keys = keys.view(np.uint64)
    first, second = keys >> np.uint64(64 - FILTER_BITS), keys >> np.uint64(10) & np.uint64(2**FILTER_BITS - 1)
    return first.astype(np.int32), second.astype(np.int32)


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has two bits set for each `key`; the fuller it is, the more other keys pass too."""
    piece = FILTER_BITS - PIECE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.concatenate(_filter_places(np.asarray(batch.column("key"))))
            yield parcels(places.astype(np.int64) << (64 - FILTER_BITS), PIECE_BITS, {"places": places})

    def build(key: tuple[pa.Scalar, ...], part: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2**piece, bool)
        for batch in part:
            found[unpacked(batch, "places", np.int32) & (2**piece - 1)] = True
        bits = np.packbits(found, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    bitmap = np.zeros((2**PIECE_BITS, 2**piece // 8), np.uint8)
    placed = keys.select("key").mapInArrow(run, "part int, places binary")
    for part, bits in placed.groupBy("part").applyInArrow(build, "part int, bits binary").collect():
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of a filter."""
    first, second = (bitmap[place >> 3] >> (place & 7).astype(np.uint8) for place in _filter_places(keys))
    return first & second & 1 == 1


def part_bits(words: int) -> int:
    """How many leading bits of a key name its part, so that parts stay equally large as a corpus grows."""
    return max(1, (words // PART_WORDS).bit_length())


def parcels(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """One row for each part with any of the `keys`: part int, and as binary what each column holds for these keys.

    Columns are numbers, or Arrow arrays of binary values, which are joined.
    """
    parts = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int32)
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    bounds = np.append(starts, len(keys))
    packed = []
    for column in columns.values():
        if isinstance(column, pa.Array):
            _, ends, values = column.take(pa.array(order)).buffers()
            ends = np.frombuffer(ends, np.int32)[bounds]
        else:
            ends, values = (bounds * column.itemsize).astype(np.int32), pa.py_buffer(column[order])
        packed.append(pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), values]))
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *packed], ["part", *columns])


def unpacked(table: pa.Table | pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    """The numbers that the rows of a binary column hold together."""
    return np.frombuffer(b"".join(table.column(column).drop_null().to_pylist()), kind)


def coded_texts(docs: DataFrame) -> DataFrame:
    """Texts as numbers of their words, so that they are cut into words once: n long; words, hashes, codes and lengths binary.

    A row holds several texts: how many words they have, their distinct words, one a
    line, and the hashes of these, which of them each word is, and how many words each
    text has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            table = HashedTokens()
            texts = [words_of(t) for t in utf8(batch.column("text"))]
            codes = table.codes([w for t in texts for w in t]).astype(np.uint32)
            words = b"\n".join(table.fresh())
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            row = [words, table.hashes.tobytes(), pa.compress(codes.tobytes(), "zstd", asbytes=True), lengths.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(codes)]), *(pa.array([c], pa.binary()) for c in row)], ["n", "words", "hashes", "codes", "lengths"]
            )

    return docs.select("text").mapInArrow(run, "n long, words binary, hashes binary, codes binary, lengths binary")


def word_counts(texts: DataFrame, bits: int) -> DataFrame:
    """How often each word, and the end, occurs in coded texts: key long, token binary, n long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, words, hashes, codes in zip(*(batch.column(c).to_pylist() for c in ("n", "words", "hashes", "codes"))):
                keys, words = np.frombuffer(hashes, np.int64), words.split(b"\n")
                counts = np.bincount(np.frombuffer(pa.decompress(codes, 4 * n, "zstd"), np.uint32), minlength=len(keys))
                sizes = np.fromiter(map(len, words), np.int32, len(words))
                yield parcels(keys, bits, {"key": keys, "n": counts, "size": sizes, "letters": pa.array(words, pa.binary())})

    def add_up(part: pa.Table) -> pa.Table:
        keys, n, sizes = (unpacked(part, *c) for c in (("key", np.int64), ("n", np.int64), ("size", np.int32)))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        letters = b"".join(part.column("letters").to_pylist())
        words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        counts = np.bincount(which, weights=n, minlength=len(keys)).astype(np.int64)
        return pa.table({"key": keys, "token": words.take(pa.array(first)).cast(pa.binary()), "n": counts})

    counted = texts.select("n", "words", "hashes", "codes").mapInArrow(run, "part int, key binary, n binary, size binary, letters binary")
    return counted.groupBy("part").applyInArrow(add_up, "key long, token binary, n long")


def successor_runs(
    texts: DataFrame, length: int, often: np.ndarray | Broadcast, least_count: int, bits: int, turn: int = 0, turns: int = 1
) -> DataFrame:
    """How often each context of `length` words is followed by each word: context long, rest long, n long.

    `texts` are coded, and `rest` is the key of the run without its first word. Only
    runs seen `least_count` times are returned, so only those are counted whose
    context and rest both pass the filter `often`. Of several `turns`, each counts its
    own share of the runs.
    """
    sent = often if isinstance(often, Broadcast) else texts.sparkSession.sparkContext.broadcast(often)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes, codes, lengths = (batch.column(c)[row].as_py() for c in ("hashes", "codes", "lengths"))
                lengths = np.frombuffer(lengths, np.int64)
                codes = np.frombuffer(pa.decompress(codes, 4 * int(lengths.sum()), "zstd"), np.uint32)
                *_, shorter, keys = run_keys(np.frombuffer(hashes, np.int64)[codes], length + 1)
                passed = passes(sent.value, shorter)
                ends = np.flatnonzero(passed & np.roll(passed, 1) & (places(lengths) >= length))
                ends = ends[keys[ends] % turns == turn]
                _, first, n = np.unique(keys[ends], return_index=True, return_counts=True)
                ends = ends[first]
                # Runs of one context side by side compress better on their way to other tasks.
                order = np.argsort(shorter[ends - 1])
                ends, n = ends[order], n[order].astype(np.int32)
                yield parcels(keys[ends], bits, {"context": shorter[ends - 1], "rest": shorter[ends], "n": n})

    def add_up(part: pa.Table) -> pa.Table:
        context, rest, n = unpacked(part, "context", np.int64), unpacked(part, "rest", np.int64), unpacked(part, "n", np.int32)
        keys = longer_keys(context, rest, length)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        n = np.add.reduceat(n[order], starts, dtype=np.int64)
        first = order[starts[n >= least_count]]
        return pa.table({"context": context[first], "rest": rest[first], "n": n[n >= least_count]})

    counted = texts.select("hashes", "codes", "lengths").mapInArrow(run, "part int, context binary, rest binary, n binary")
    return counted.groupBy("part").applyInArrow(add_up, "context long, rest long, n long")


def learn_contexts(
    texts: DataFrame, tokens: DataFrame, total_words: int, tables: RunTables, longest: int, least_count: int, least_gain: float
) -> DataFrame:
    """What runs of words add to the log10 probability of a text that holds them: key long, n long, value double.

    `texts` are coded, and `tokens` has the key, count n and probability `chance` of
    each single token. A successor counts if it was seen `least_count` times after its
    context; half a count of each is left, with all rarer ones, to the next shorter
    context. A context is kept if it makes the training texts more likely by
    `least_gain` nats.

    The probability of a word is that after its longest context, so what a longer
    context changes can be told apart from what shorter ones gave. Values are these
    changes, and a text's score is the sum over all runs in it. A run may have several
    rows, whose values add up.
    """
    known, values, bits = tokens, [], part_bits(total_words)
    for length in range(1, longest + 1):
        often = texts.sparkSession.sparkContext.broadcast(key_filter(known.filter(F.col("n") >= least_count)))
        names = [f"counts-{length}-{turn}" for turn in range(ROUNDS)]
        # Counts are stored before anything is joined to them, so that Spark can delete what tasks exchanged.
        counts = [
            tables.stored(successor_runs(texts, length, often, least_count, bits, turn, ROUNDS), name) for turn, name in enumerate(names)
        ]
        often.destroy()
        if length == longest:
            tables.remove("texts")
        shorter = known.select(F.col("key").alias("rest"), F.col("chance").alias("before"))
        total = known.select(F.col("key").alias("context"), F.col("n").alias("total"))
        runs = reduce(DataFrame.unionByName, counts).join(shorter, "rest").join(total, "context")
        runs = tables.stored(runs, f"runs-{length}")
        tables.remove(*names)
        share = (F.col("n") - 0.5) / F.col("total")
        rest = runs.groupBy("context").agg((1 - F.sum(share)).alias("left"), F.sum("n").alias("listed"))
        after = runs.join(rest, "context").withColumn("after", share + F.col("left") * F.col("before"))
        gain = F.sum(F.col("n") * F.log(F.col("after") / F.col("before"))) + F.max(
            (F.col("total") - F.col("listed")) * F.log("left")
        )
        gains = after.groupBy("context").agg(F.max("left").alias("left"), F.max("total").alias("total"), gain.alias("gain"))
        states = tables.stored(gains.filter(F.col("gain") >= least_gain).select("context", "left", "total"), f"states-{length}")
        chance = F.coalesce(share + F.col("left") * F.col("before"), F.col("before"))
        known = runs.join(states.select("context", "left"), "context", "left").select(
            longer_key(F.col("context"), F.col("rest"), length).alias("key"),
            "n",
            chance.alias("chance"),
            F.log10(chance / (F.col("left") * F.col("before"))).alias("value"),
        )
        if length == longest:
            known = known.filter("value IS NOT NULL").drop("chance")
        known = tables.stored(known, f"known-{length}")
        tables.remove(f"runs-{length}")
        values.append(known.filter("value IS NOT NULL").select("key", "n", "value"))
        values.append(states.select(F.col("context").alias("key"), F.col("total").alias("n"), F.log10("left").alias("value")))
    nothing = tokens.select("key", "n", F.lit(0.0).alias("value")).filter(F.lit(False))
    return reduce(DataFrame.unionByName, values, nothing)
