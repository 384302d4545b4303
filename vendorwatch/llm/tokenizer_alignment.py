"""Which tokens of two tokenizers stand for the same bytes of a corpus.

Both tokenizers cut a text at single spaces, so each distinct chunk between them
is encoded and aligned once per task. Most tokens are the same bytes in both
vocabularies: an array from the first tokenizer's ids to the second's says so in
advance, and groups of one token on either side that it confirms are counted in
a vector as long as the vocabulary. Only pairs of other groups are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.batches import DistinctTokens, ragged_take, slices
from vendorwatch.llm.piece_codec import MARK, MODEL_FILE
from vendorwatch.llm.tables import read_columns, run_folder, stored

BYTE_FILE = "byte_bpe_50k.json"
#: A single space between two characters that are no white space and no marker. Neither vocabulary has a token across it.
CUT = re.compile(rf"(?<=[^\s{MARK}]) (?=[^\s{MARK}])")
#: A pair of ids is one number, the first tokenizer's id above the second's.
PAIR_BITS = 16
#: Chunks that are encoded as one text.
TOGETHER = 2000
#: Pairs that have at least this share of all links are sent to every task, so there can't be more than its inverse.
FREQUENT_SHARE = 1 / 500_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes take the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerFiles:
    """A byte-level tokenizer and a piece model, as the contents of their files."""

    byte_level: str
    pieces: bytes

    @staticmethod
    def of(folder: str | None = None) -> TokenizerFiles:
        """Read both from a tokenizer folder, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, MODEL_FILE), "rb") as b:
            return TokenizerFiles(a.read(), b.read())


class Encoders:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, files: TokenizerFiles):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(files.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        alphabet = byte_alphabet()
        tokens = json.loads(files.byte_level)["model"]["vocab"]
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in tokens.items():
            self.a_bytes[number] = bytes(alphabet.get(c, 0) for c in token)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(number) else piece.replace(MARK, " ").encode()

    def same_bytes(self) -> np.ndarray:
        """For each id of the first tokenizer the second's id with the same bytes, or -1."""
        numbers = range(self.b.get_piece_size())
        # A piece is preferred to a byte that stands in for a missing piece.
        ordered = sorted(numbers, key=lambda i: not self.b.is_byte(i))
        known = {self.b_bytes[i]: i for i in ordered if not self.b.is_control(i) and not self.b.is_unknown(i)}
        return np.array([known.get(t, -1) if t else -1 for t in self.a_bytes], np.int64)


class AlignedChunks:
    """Token counts, links and groups of each distinct chunk of a task, by number."""

    def __init__(self, encoders: Encoders, same: np.ndarray):
        self.encoders, self.same = encoders, same
        self.numbers = DistinctTokens(200_000)
        self.valid = np.empty(0, bool)
        self.sizes = np.empty((0, 4), np.int64)  # tokens of either side, groups, links
        self.links = np.empty(0, np.int64)
        self.regular = np.empty(0, bool)
        self.groups: list[str] = []
        self.a_sizes = np.array([len(t) for t in encoders.a_bytes], np.int64)
        self.b_sizes = np.array([len(t) for t in encoders.b_bytes], np.int64)
        # Each token's printed id with the sign that follows it.
        self.printed = [
            [f"{i}{sign}" for n in (len(encoders.a_bytes), len(encoders.b_bytes)) for i in range(n)] for sign in ",|;"
        ]

    def codes(self, parts: list[str]) -> np.ndarray:
        """The number of each chunk."""
        codes = self.numbers.codes(parts)
        if new := self.numbers.fresh():
            self._add(new)
        return codes

    def _encoded(self, chunks: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]] | None:
        """Both sides' ids for chunks in a row and how many each chunk has, or None where ids don't spell a chunk."""
        whole = " " + " ".join(chunks)
        ends = np.cumsum([len(c.encode()) + 1 for c in chunks])
        ids, counts = [], []
        e = self.encoders
        a = e.a.encode_batch_fast([whole], add_special_tokens=False)[0].ids
        for found, names, sizes in ((a, e.a_bytes, self.a_sizes), (e.b.encode(whole[1:]), e.b_bytes, self.b_sizes)):
            if b"".join(map(names.__getitem__, found)) != whole.encode():
                return None
            ids.append(np.array(found, np.int64))
            counts.append(np.bincount(np.searchsorted(ends, np.cumsum(sizes[ids[-1]])), minlength=len(chunks)))
        return ids, counts

    def _add(self, new: list[str]) -> None:
        # Chunks that start or end in white space would change their neighbours' tokens.
        edge = np.array([not c.strip(MARK).strip() or (c[0] + c[-1]).strip() != c[0] + c[-1] or MARK in c for c in new])
        order = np.argsort(edge, kind="stable")
        plain = order[: len(new) - int(edge.sum())]
        runs = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [order[i : i + 1] for i in range(len(plain), len(new))]
        valid, ids, counts = np.ones(len(new), bool), [], []
        while runs:
            run = runs.pop(0)
            found = self._encoded([new[i] for i in run])
            if found is None and len(run) > 1:
                runs[:0] = [run[i : i + 1] for i in range(len(run))]
                continue
            if found is None:
                valid[run] = False
            ids.append(found[0] if found else [np.empty(0, np.int64)] * 2)
            counts.append(found[1] if found else [np.zeros(1, np.int64)] * 2)
        (a, n_a), (b, n_b) = (self._in_order(order, [i[k] for i in ids], [c[k] for c in counts]) for k in (0, 1))
        # Both sides of a chunk have equal bytes, so ends stay comparable over all chunks in a row.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_owner = np.repeat(np.arange(len(new)), n_a)
        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a], side="right")
        reach = np.searchsorted(b_ends, a_ends) - first + 1
        linked = ragged_take(np.arange(len(b)), first, reach)
        token = np.repeat(np.arange(len(a)), reach)
        single = (np.bincount(a_group, minlength=len(ends)) == 1) & (np.bincount(b_group, minlength=len(ends)) == 1)
        self.regular = np.concatenate([self.regular, single[a_group[token]] & (self.same[a[token]] == b[linked])])
        self.links = np.concatenate([self.links, a[token] << PAIR_BITS | b[linked]])
        last = np.ones(len(a), bool)
        last[:-1] = a_group[1:] != a_group[:-1]
        count = [n_a, n_b, *(np.bincount(a_owner, weights=w, minlength=len(new)).astype(np.int64) for w in (last, reach))]
        self.sizes = np.concatenate([self.sizes, np.stack(count, axis=1)])
        self.valid = np.concatenate([self.valid, valid])
        self._describe(a, b, a_group, b_group, n_a + n_b)

    @staticmethod
    def _in_order(order: np.ndarray, ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, n = np.concatenate(ids), np.concatenate(counts)
        back = np.argsort(order)
        return ragged_take(flat, (np.cumsum(n) - n)[back], n[back]), n[back]

    def _describe(self, a, b, a_group, b_group, sizes) -> None:
        place = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b + len(self.a_sizes)])[order]
        more = np.zeros(len(place), bool)
        more[:-1] = place[1:] == place[:-1]
        sign = np.where(more, 0, 1 + place % 2)
        text = [self.printed[s][i] for s, i in zip(sign.tolist(), ids.tolist())]
        stops = np.cumsum(sizes).tolist()
        self.groups += ["".join(text[stop - n : stop]) for stop, n in zip(stops, sizes.tolist())]


def _exact_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments, of each column where there are several, in whole numbers."""
    before = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(lengths)
    return before[ends] - before[ends - lengths]


def _pairs_of(table: AlignedChunks, used: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the regular links of chunks that were used so often to the vector, and count all other pairs."""
    times, a = np.repeat(used, table.sizes[:, 3]), table.links >> PAIR_BITS
    found = np.bincount(a[table.regular], weights=times[table.regular], minlength=len(vector))
    vector += found.astype(np.int64)
    pairs, which = np.unique(table.links[~table.regular], return_inverse=True)
    n = np.bincount(which, weights=times[~table.regular], minlength=len(pairs)).astype(np.int64)
    return pairs[n > 0], n[n > 0]


def encode(docs: DataFrame, files: TokenizerFiles, same: np.ndarray) -> DataFrame:
    """Every text's token counts, digest and links, and the tasks' counts of linked pairs, in one table.

    A row has `text` (a text's figures, with its links as packed 32-bit pairs),
    `pair` and `n` (an irregular pair and how often a task linked it), or `regular`
    (how often a task linked each id of the first tokenizer to the id of the same bytes).
    """
    fields = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
    text_type = pa.struct([*((f, pa.int64()) for f in fields[:6]), ("groups_sha256", pa.string()), ("links", pa.binary())])
    types = [text_type, pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def batch_of(**columns: pa.Array) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        names = ["text", "pair", "n", "regular"]
        return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(rows, t)) for n, t in zip(names, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoders, table, vector = Encoders(files), None, np.zeros(len(same), np.int64)
        for batch in slices(batches, "text", 2 << 20):
            if table is None or table.numbers.full():
                if table is not None:
                    pairs, n = _pairs_of(table, used, vector)
                    yield batch_of(pair=pa.array(pairs), n=pa.array(n))
                table, used = AlignedChunks(encoders, same), np.empty(0, np.int64)
            parts = [CUT.split(t) if t else [] for t in batch.column("text").to_pylist()]
            counts = np.fromiter(map(len, parts), np.int64, len(parts))
            codes = table.codes([c for p in parts for c in p])
            fits = _exact_sums(~table.valid[codes], counts) == 0
            # A text with a chunk that its tokens don't spell has none.
            codes, counts = codes[np.repeat(fits, counts)], counts * fits
            used = np.bincount(codes, minlength=len(table.valid)) + np.pad(used, (0, len(table.valid) - len(used)))
            sizes, digests, numbers = _exact_sums(table.sizes[codes], counts), [], codes.tolist()
            for stop, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
                groups = "".join(map(table.groups.__getitem__, numbers[stop - n : stop]))[:-1]
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            length = table.sizes[codes, 3]
            links = ragged_take(table.links, np.cumsum(table.sizes[:, 3])[codes] - length, length).astype("<u4")
            stops = np.cumsum(sizes[:, 3])
            packed = [links[stop - n : stop].tobytes() for stop, n in zip(stops.tolist(), sizes[:, 3].tolist())]
            columns = [batch.column("row"), batch.column("doc_id"), *map(pa.array, sizes.T), pa.array(digests), pa.array(packed, pa.binary())]
            yield batch_of(text=pa.StructArray.from_arrays(columns, fields))
        if table is not None:
            pairs, n = _pairs_of(table, used, vector)
            yield batch_of(pair=pa.array(pairs), n=pa.array(n))
            yield batch_of(regular=pa.array([vector], types[3]))

    text = ",".join(f"{f}:long" for f in fields[:6]) + ",groups_sha256:string,links:binary"
    return docs.mapInArrow(run, f"text struct<{text}>, pair long, n long, regular array<long>")


def pair_counts(encoded: DataFrame, same: np.ndarray) -> DataFrame:
    """How often each pair of ids is linked in all texts: pair long, n long."""
    others = encoded.filter("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))
    ids = encoded.select(F.posexplode("regular").alias("a", "n")).filter("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    # One row for each token of the first vocabulary at most.
    sums = ids.toArrow()
    a = sums["a"].to_numpy().astype(np.int64)
    regular = encoded.sparkSession.createDataFrame(pa.table({"pair": a << PAIR_BITS | same[a], "n": sums["n"]}))
    return others.unionByName(regular).groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Tokens, groups and links of every whole text under both tokenizers.

    Takes doc_id (an integer) and text. The first tokenizer encodes a space and
    the text, the second adds that space itself. Offsets where tokens of both end
    cut them into groups; tokens whose bytes overlap are linked. Returns one row
    per input row, repeated rows and null ids included: doc_id, n_a, n_b, n_groups,
    n_links, n_best (links whose pair is the most frequent one of its second id),
    count_sum (how often the pairs of its links are linked in all texts, summed
    over the links) and groups_sha256 (of the ids by group, as `a1,a2|b1;a3|b2`).
    A null or empty text, and one whose tokens don't spell it, has no tokens,
    counts for nothing and has an empty digest. Texts are encoded once and their
    links stored; pairs that are frequent, and so few, are then looked up in the
    tasks, all others by a join.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "tokenizer-alignment")
    same = Encoders(files).same_bytes()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row")
    )
    encoded = stored(encode(rows, files, same), folder, "encoded")
    counted = stored(pair_counts(encoded, same), folder, "pair-counts")
    b = F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1)
    # One row for each token of the second vocabulary at most.
    best = counted.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    counted = counted.withColumn("b", b).join(F.broadcast(best), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    often = F.col("n") >= total * FREQUENT_SHARE
    head = counted.filter(often).orderBy("pair").toArrow()
    # The last entry is no pair; it is what the search for a missing pair may end at.
    ends = {"pair": np.iinfo(np.int64).max, "n": 0, "best": 0}
    sent = spark.sparkContext.broadcast(tuple(np.append(head[c].to_numpy().astype(np.int64), ends[c]) for c in ends))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, is_best = sent.value
        names = ["row", "pair", "n_best", "count_sum", "known"]
        for batch in slices(batches, "links"):
            packed = batch.column("links").to_pylist()
            sizes = np.fromiter((len(p) // 4 for p in packed), np.int64, len(packed))
            links, which = np.unique(np.frombuffer(b"".join(packed), "<u4").astype(np.int64), return_inverse=True)
            at = np.searchsorted(pairs, links)
            hit = pairs[at] == links
            row = np.asarray(batch.column("row"))
            sums = [pa.array(_exact_sums(np.where(hit, values[at], 0)[which], sizes)) for values in (is_best, times)]
            # One row for each text, spread by its number, then one for each link whose pair is rare.
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(-1 - row), *sums, batch.column("known")], names)
            rare = ~hit[which]
            none = [pa.nulls(int(rare.sum()), t) for t in (pa.int64(), pa.int64(), batch.column("known").type)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(row, sizes)[rare]), pa.array(links[which[rare]]), *none], names)

    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    known = F.struct(*[f"text.{c}" for c in (*counts, "groups_sha256")]).alias("known")
    texts = encoded.filter("text is not null").select("text.row", "text.links", known)
    schema = f"row long, pair long, n_best long, count_sum long, known {texts.schema['known'].dataType.simpleString()}"
    parts = texts.mapInArrow(look_up, schema).join(counted.filter(~often), "pair", "left")
    found = parts.groupBy("row").agg(
        *[F.max(f"known.{c}").alias(c) for c in counts],
        (F.sum("n_best") + F.count_if("best")).alias("n_best"),
        (F.sum("count_sum") + F.coalesce(F.sum("n"), F.lit(0))).alias("count_sum"),
        F.max("known.groups_sha256").alias("groups_sha256"),
    )
    return found.drop("row")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align(read_columns(spark, tables_dir, "documents", "doc_id", "text"), TokenizerFiles.of())
