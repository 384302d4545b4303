"""A language model over probabilistic suffix trees, learned from the whole corpus.

Texts are sequences of words and an end. What comes next is predicted from the
longest run of preceding words that is a state (see `word_contexts`). Without such
a run, a word's frequency counts, smoothed with its spelling in bytes, for which a
second tree predicts the next byte from the longest suffix of the word so far that
it holds as a state. A suffix becomes a state if it is frequent enough and its
next-byte distribution diverges enough from that of the state it extends. So every
word has a probability, seen or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.batches import joined, segment_sums, slices, utf8
from vendorwatch.llm.tables import RunTables, brief_shuffles, read_columns
from vendorwatch.llm.word_contexts import (
    HashedTokens,
    coded_texts,
    key_filter,
    learn_contexts,
    parcels,
    part_bits,
    passes,
    places,
    run_keys,
    unpacked,
    word_counts,
    words_of,
)

#: A word's first context and last symbol, and the symbol that ends a text. No word holds either.
SPACE, STOP = 0x20, 0x0A
#: Share of a word's probability that comes from its spelling; the rest is its frequency.
SPELLING = 0.1
#: How many of the most frequent words and runs of words are sent to all tasks, at most.
FREQUENT = 1_000_000


@dataclass(frozen=True)
class TreeOptions:
    """For spellings: longest suffix, least share of all bytes for a suffix or a successor, least gain in nats.

    The share bounds this tree whatever the corpus holds: at most 1 / share
    suffixes and successors of each length can reach it. For preceding words, which
    have no such bound: the longest run, least count of a successor, least gain.
    """

    depth: int = 6
    least_share: float = 5e-6
    least_gain: float = 20.0
    words: int = 2
    least_count: int = 2
    least_word_gain: float = 2.0


def spelled(words: list[bytes], depth: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The symbols of each word, their suffix codes by length (-1 where the word is shorter), and symbol counts.

    A code holds the suffix in its lower bytes and the suffix's length above them.
    """
    buffer = np.frombuffer(b"".join(b" " + w + b" " if w else b" \n" for w in words), np.uint8).astype(np.int64)
    sizes = np.fromiter((len(w) + 1 if w else 1 for w in words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    place = np.arange(len(buffer)) - np.repeat(starts, sizes + 1)
    at = np.flatnonzero(place > 0)
    codes, code = [np.zeros(len(at), np.int64)], np.zeros(len(at), np.int64)
    for d in range(1, depth + 1):
        code = code | (buffer[np.maximum(at - d, 0)] << (8 * (d - 1)))
        codes.append(np.where(place[at] >= d, code | (d << 48), -1))
    return buffer[at], codes, sizes


def successor_counts(tokens: DataFrame, depth: int, least: float, bits: int) -> DataFrame:
    """How often each byte follows each suffix of up to `depth` bytes, and any byte does: suffix, symbol, n and total long.

    Only successors seen `least` times are returned, and all those of the empty suffix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "token", 2 << 20):
            symbols, codes, sizes = spelled(batch.column("token").to_pylist(), depth)
            times, found = np.repeat(np.asarray(batch.column("n")), sizes), []
            for code in codes:
                used = code >= 0
                keys, which = np.unique(code[used] << 8 | symbols[used], return_inverse=True)
                found.append((keys, np.bincount(which, weights=times[used], minlength=len(keys)).astype(np.int64)))
            keys, n = map(np.concatenate, zip(*found))
            yield parcels(_spread(keys >> 8).view(np.int64), bits, {"key": keys, "n": n})

    def add_up(part: pa.Table) -> pa.Table:
        keys, which = np.unique(unpacked(part, "key", np.int64), return_inverse=True)
        n = np.bincount(which, weights=unpacked(part, "n", np.int64), minlength=len(keys))
        _, owner = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(owner, weights=n)[owner]
        often = (n >= least) | (keys >> 8 == 0)
        columns = [keys >> 8, keys & 255, n.astype(np.int64), total.astype(np.int64)]
        return pa.table([pa.array(c[often]) for c in columns], ["suffix", "symbol", "n", "total"])

    counted = tokens.select("token", "n").mapInArrow(run, "part int, key binary, n binary")
    return counted.groupBy("part").applyInArrow(add_up, "suffix long, symbol long, n long, total long")


def _spread(codes: np.ndarray) -> np.ndarray:
    """Codes, which are numbers with zeros in front, spread over all 64-bit numbers."""
    return codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """States with their parents, what each leaves to its parent, and smoothed successor probabilities."""

    def __init__(self, codes=None, parents=None, left=None, keys=None, chances=None):
        self.codes = np.zeros(1, np.int64) if codes is None else codes
        self.parents = np.zeros(1, np.int64) if parents is None else parents
        self.left = np.zeros(1) if left is None else left
        self.keys = np.arange(256) if keys is None else keys
        self.chances = np.full(256, 1 / 256) if chances is None else chances
        # Most suffixes are no state, which this small table tells sooner than a search.
        self._slots = np.zeros(2**16, bool)
        self._slots[_spread(self.codes) >> np.uint64(48)] = True

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.codes, self.parents, self.left, self.keys, self.chances

    def states(self, codes: list[np.ndarray]) -> np.ndarray:
        """The longest suffix that is a state, for each position."""
        found = np.zeros(len(codes[0]), np.int64)
        for code in codes[:0:-1]:
            open_ = np.flatnonzero((found == 0) & self._slots[_spread(code) >> np.uint64(48)])
            wanted = code[open_]
            at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
            hit = self.codes[at] == wanted
            found[open_[hit]] = at[hit]
        return found

    def chance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The probability of each symbol after each state."""
        result, share = np.zeros(len(states)), np.ones(len(states))
        open_, state = np.arange(len(states)), states
        while len(open_):
            wanted = state << 8 | symbols[open_]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            result[open_[hit]] = share[open_[hit]] * self.chances[at[hit]]
            open_, state = open_[~hit], state[~hit]
            share[open_] *= self.left[state]
            state = self.parents[state]
        return result


def grow(successors: list[tuple[int, int, int]], totals: dict[int, int], options: TreeOptions) -> SuffixTree:
    """Build the tree from short suffixes to long ones; a suffix that adds too little is no state."""
    suffix, symbol, n = (np.array(c, np.int64) for c in (zip(*successors) if successors else ((), (), ())))
    root = suffix == 0
    base = np.bincount(symbol[root], weights=n[root], minlength=256) + 0.5
    tree = SuffixTree(chances=base / base.sum())
    for depth in range(1, options.depth + 1):
        rows = np.flatnonzero(suffix >> 48 == depth)
        if not len(rows):
            continue
        own, which = np.unique(suffix[rows], return_inverse=True)
        total = np.array([totals.get(int(c), 0) for c in own], np.float64)
        shorter = [np.zeros(len(own), np.int64)]
        shorter += [(own & ((1 << 8 * d) - 1)) | (d << 48) for d in range(1, depth)]
        parent = tree.states(shorter)
        share = (n[rows] - 0.5) / np.maximum(total, 1)[which]
        left = np.maximum(1 - np.bincount(which, weights=share, minlength=len(own)), 0)
        before = tree.chance(parent[which], symbol[rows])
        chance = share + left[which] * before
        gain = np.bincount(which, weights=n[rows] * np.log(chance / before), minlength=len(own))
        keep = (gain >= options.least_gain) & (total > 0)
        # New states sort behind all shorter ones, since codes start with their length.
        number = len(tree.codes) + np.cumsum(keep) - 1
        kept = keep[which]
        keys = number[which[kept]] << 8 | symbol[rows][kept]
        order = np.argsort(keys)
        tree = SuffixTree(
            np.concatenate([tree.codes, own[keep]]),
            np.concatenate([tree.parents, parent[keep]]),
            np.concatenate([tree.left, left[keep]]),
            np.concatenate([tree.keys, keys[order]]),
            np.concatenate([tree.chances, chance[kept][order]]),
        )
    return tree


def learn(tokens: DataFrame, total_bytes: int, bits: int, options: TreeOptions = TreeOptions()) -> SuffixTree:
    """Grow a tree from token counts. What reaches the driver is bounded by the least share."""
    often = successor_counts(tokens, options.depth, options.least_share * total_bytes, bits).toArrow()
    suffixes, symbols, n, totals = (often.column(c).to_pylist() for c in ("suffix", "symbol", "n", "total"))
    return grow(list(zip(suffixes, symbols, n)), dict(zip(suffixes, totals)), options)


def token_chances(tokens: DataFrame, tree: SuffixTree, depth: int, total: int) -> DataFrame:
    """The probability of each counted token where no context is known: key long, n long, chance double, value double.

    The value is what having been counted adds to the log10 probability of its spelling alone.
    """
    sent = tokens.sparkSession.sparkContext.broadcast(tree.arrays())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SuffixTree(*sent.value)
        for batch in slices(batches, "token", 2 << 20):
            spelling = spelling_scores(model, batch.column("token").to_pylist(), depth)
            chance = (1 - SPELLING) * np.asarray(batch.column("n")) / total + 10**spelling
            columns = [batch.column("key"), batch.column("n"), pa.array(chance), pa.array(np.log10(chance) - spelling)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "chance", "value"])

    return tokens.mapInArrow(run, "key long, n long, chance double, value double")


def spelling_scores(tree: SuffixTree, words: list[bytes], depth: int) -> np.ndarray:
    """The log10 probability of each word where only its spelling counts."""
    symbols, suffixes, sizes = spelled(words, depth)
    return segment_sums(np.log10(tree.chance(tree.states(suffixes), symbols)), sizes) + np.log10(SPELLING)


def frequent_from(model: DataFrame) -> int:
    """The least count at which words and runs of words are among the most frequent."""
    sizes = model.groupBy("n").agg(F.count("*").alias("rows")).toArrow().sort_by([("n", "descending")])
    fitting = sizes.column("n").to_numpy()[np.cumsum(sizes.column("rows").to_numpy()) <= FREQUENT]
    return int(fitting[-1]) if len(fitting) else 2**62


def packed_model(model: DataFrame, bits: int) -> DataFrame:
    """A row for each part of the keys: part int, and as binary its sorted keys with the count and value of each."""
    columns = {"key": np.int64, "count": np.int64, "value": np.float64}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in joined(batches):
            found = {c: table.column(c).to_numpy() for c in columns}
            yield parcels(found["key"], bits, found)

    def add_up(part: pa.Table) -> pa.Table:
        keys, count, value = (unpacked(part, c, t) for c, t in columns.items())
        keys, which = np.unique(keys, return_inverse=True)
        count, value = (np.bincount(which, weights=w, minlength=len(keys)) for w in (count, value))
        packed = [pa.array([c.tobytes()], pa.binary()) for c in (keys, count.astype(np.int64), value)]
        return pa.table([part.column("part").slice(0, 1), *packed], ["part", *columns])

    schema = "part int, key binary, count binary, value binary"
    return model.select(*columns).mapInArrow(run, schema).groupBy("part").applyInArrow(add_up, schema)


def matched(known: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which keys are among the known ones, which are sorted, and the count and value of each, or zeros."""
    own, counts, values = known
    if not len(own):
        return np.zeros(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
    hit = own[at] == keys
    return hit, np.where(hit, counts[at], 0), np.where(hit, values[at], 0.0)


def log_probabilities(docs: DataFrame, training: DataFrame, options: TreeOptions = TreeOptions()) -> DataFrame:
    """Score every whole text with suffix trees, and with plain token frequencies as a base, learned from `training`.

    Both take doc_id (an integer) and text. Returns one row per row of `docs`,
    repeated rows and null ids included: doc_id, n_tokens, n_known, train_tokens,
    base_score and score, both in log10. Null and empty texts are an end alone. An
    empty training table leaves every token equally unlikely.

    The most frequent tokens and runs of words, at most a million, are sent to all tasks; the others are looked up in parts of the key space, so no task needs
    the whole model, and parts stay equally large as the texts grow. A filter of fixed
    size keeps most words and runs that the model doesn't hold out of that join.
    """
    spark = docs.sparkSession
    depth, longest = options.depth, options.words
    with brief_shuffles(spark):
        tables = RunTables(spark, "suffix-tree")
        texts = tables.stored(coded_texts(training), "texts")
        n_words = texts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
        total, bits = max(n_words, 1), part_bits(n_words)
        tokens = tables.stored(word_counts(texts, bits), "tokens")
        # Each word has its bytes and an end; the end of a text is one symbol.
        symbols = F.sum(F.col("n") * (F.octet_length("token") + 1))
        size = tokens.agg(F.count("*").alias("words"), F.coalesce(symbols, F.lit(0)).alias("symbols")).first()
        tree = learn(tokens, size.symbols, bits, options)
        chances = tables.stored(token_chances(tokens, tree, depth, total), "chances")
        tables.remove("tokens")
        changes = learn_contexts(texts, chances, n_words, tables, longest, options.least_count, options.least_word_gain)
        counted = chances.select("key", F.col("n").alias("count"), "n", "value")
        # A key may have several rows, all with the same n, whose values add up.
        changes = counted.unionByName(changes.withColumn("count", F.lit(0).cast("long")))
        often = F.col("n") >= frequent_from(changes)
        head = changes.filter(often).groupBy("key").agg(F.sum("count").alias("count"), F.sum("value").alias("value"))
        head = head.toArrow().sort_by("key")
        looked_up = key_filter(changes)
        size_of_texts = docs.agg(F.sum(F.octet_length(F.col("text").cast("string"))).alias("n")).first().n or 0
        # Only some of the words, about one in 6 bytes, are rare, so a part takes those of more text than in learning.
        bits = part_bits(max(n_words, size_of_texts // 16))
        model = tables.stored(packed_model(changes.filter(~often), bits), "model")
        tables.remove("chances", *(f"{kind}-{length}" for kind in ("known", "states") for length in range(1, longest + 1)))
        if not longest:
            tables.remove("texts")
    floor = np.log10(n_words + 0.1 * (size.words + 1))
    heads = [head.column(c).to_numpy() for c in ("key", "count", "value")]
    sent = spark.sparkContext.broadcast((tree.arrays(), heads, looked_up))
    fields = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"]
    names = ["part", "row", "key", "texts"]
    texts_type = pa.list_(pa.struct(list(zip(fields, [pa.int64()] * 4 + [pa.float64()] * 2))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, frequent, in_model = sent.value
        spelling_tree = SuffixTree(*arrays)

        def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The count and value of frequent keys, zeros for others, and which of these may be in the model."""
            count, value, unsure = np.zeros(len(keys)), np.zeros(len(keys)), passes(in_model, keys)
            at = np.flatnonzero(unsure)
            hit, count[at], value[at] = matched(frequent, keys[at])
            unsure[at[hit]] = False
            return count, value, unsure

        table = None
        for batch in slices(batches, "text", 4 << 20):
            if table is None or table.full():
                table, words = HashedTokens(), [np.empty(0), np.empty(0), np.empty(0, bool)]
            texts = [words_of(t) for t in utf8(batch.column("text"))]
            codes = table.codes([w for t in texts for w in t])
            if new := table.fresh():
                count, value, unsure = look_up(table.hashes[-len(new) :])
                value += spelling_scores(spelling_tree, new, depth)
                words = [np.concatenate(c) for c in zip(words, (count, value, unsure))]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            count, score, unsure = (c[codes] for c in words)
            rows, place = np.asarray(batch.column("row")), places(lengths)
            keys = np.stack(run_keys(table.hashes[codes], longest + 1), axis=1)
            asked = np.zeros(keys.shape, bool)
            asked[:, 0] = unsure
            for length in range(1, longest + 1):
                ends = np.flatnonzero(place >= length)
                _, value, asked[ends, length] = look_up(keys[ends, length])
                score[ends] += value
            # Each word or run of words that may be a rare one of the model, text by text.
            packed = parcels(keys[asked], bits, {"row": np.repeat(np.repeat(rows, lengths), asked.sum(axis=1)), "key": keys[asked]})
            yield pa.RecordBatch.from_arrays([*packed.columns, pa.nulls(packed.num_rows, texts_type)], names)
            base = np.log10(count + 0.1) - floor
            sums = [segment_sums(count > 0, lengths).astype(np.int64), segment_sums(base, lengths), segment_sums(score, lengths)]
            summary = pa.StructArray.from_arrays([pa.array(rows), batch.column("doc_id"), pa.array(lengths), *map(pa.array, sums)], fields)
            part = pa.array([crc32(rows[:1].tobytes()) % 2**bits], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part, *[pa.nulls(1, pa.binary())] * 2, pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), summary)], names
            )

    def add_up(part: pa.Table, known: pa.Table) -> pa.Table:
        """What the words and runs of a part add to each text, and the texts' own rows that came with it."""
        owners, keys = unpacked(part, "row", np.int64), unpacked(part, "key", np.int64)
        rare = [unpacked(known, c, t) for c, t in (("key", np.int64), ("count", np.int64), ("value", np.float64))]
        _, count, score = matched(rare, keys)
        # Until now these words counted as unseen ones.
        base = np.log10(count + 0.1) - np.log10(0.1)
        rows, which = np.unique(owners, return_inverse=True)
        n_known, base, score = (np.bincount(which, weights=w, minlength=len(rows)) for w in (count > 0, base, score))
        none = pa.nulls(len(rows), pa.int64())
        sums = pa.table([pa.array(rows), none, none, *(pa.array(n.astype(t)) for n, t in ((n_known, int), (base, float), (score, float)))], fields)
        texts = [c.flatten() for c in part.column("texts").chunks]
        sums = pa.concat_tables([sums, *(pa.Table.from_struct_array(t) for t in texts if len(t))])
        packed = {c: sums.column(c).fill_null(0).to_numpy() for c in fields}
        packed["no_id"] = sums.column("doc_id").is_null().to_numpy()
        return pa.Table.from_batches([parcels(_spread(packed["row"]).view(np.int64), bits, packed)])

    def finish(part: pa.Table) -> pa.Table:
        """Each text's own row and what all parts add to it."""
        rows, which = np.unique(unpacked(part, "row", np.int64), return_inverse=True)
        n_tokens, n_known, doc_id = (unpacked(part, c, np.int64) for c in ("n_tokens", "n_known", "doc_id"))
        # Only a text's own row tells how many tokens it has, which is one at least.
        own, ids, no_id = np.flatnonzero(n_tokens), np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
        ids[which[own]], no_id[which[own]] = doc_id[own], unpacked(part, "no_id", bool)[own]
        counts = [np.bincount(which, weights=n, minlength=len(rows)).astype(np.int64) for n in (n_tokens, n_known)]
        scores = [np.bincount(which, weights=unpacked(part, c, np.float64), minlength=len(rows)) for c in ("base_score", "score")]
        return pa.table([pa.array(ids, mask=no_id), *map(pa.array, counts + scores)], fields[1:])

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row")
    )
    result = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"
    parts = rows.mapInArrow(run, f"part int, row binary, key binary, texts array<struct<{result}>>")
    packed = ", ".join(f"{c} binary" for c in (*fields, "no_id"))
    sums = parts.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(add_up, f"part int, {packed}")
    scores = sums.groupBy("part").applyInArrow(finish, result.removeprefix("row long, "))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(n_words).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of all those outside fold 0 of 10, which is held out."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10, F.lit(1))
    scores = log_probabilities(docs, docs.filter(fold != 0))
    return scores.select("doc_id", (fold == 0).alias("held_out"), *scores.columns[1:])
