"""A quality classifier over learned subword embeddings.

Every word, and every run of 3 to 5 bytes in it, has a vector in a hashed table.
So has one marker, which counts words that only repeat the word before them.
A document is the average of its vectors, and a softmax over two linear outputs
gives the probability of good quality. The average is linear, so once the
vectors are trained each bucket of the table contributes one fixed number to the
difference of the two outputs; scoring sums those over a document's words, and
works them out once per distinct word of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.batches import DistinctTokens, ragged_take, segment_sums, slices, utf8
from vendorwatch.llm.tables import read_columns


@dataclass(frozen=True)
class TrainingOptions:
    """Bounds and settings of the training, which runs on the driver.

    The classifier is fitted on at most `max_documents` labelled documents and
    `max_bytes` of their whole texts; every document is scored.
    """

    max_documents: int = 2500
    max_bytes: int = 8 << 20
    buckets: int = 1 << 17
    dimensions: int = 8
    epochs: int = 4
    batch: int = 32
    rate: float = 0.5


#: Stands for a repeated word; no word holds a space.
REPEAT = b" "


def tokens(text: bytes) -> list[bytes]:
    """Words cut at ASCII white space, and the marker once for each word equal to the one before it."""
    words = text.split()
    return words + [REPEAT] * sum(map(eq, words, islice(words, 1, None)))


def subwords(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each word and its byte runs, flat, and how many each word has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    text = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    prime = np.uint64(0x100000001B3)
    powers = np.cumprod(np.full(int(sizes.max()), prime, np.uint64))
    # The whole word: a polynomial of its bytes, summed per word.
    place = np.arange(len(text)) - starts[owner]
    found, owners = [np.add.reduceat((text + np.uint64(1)) * powers[place], starts)], [np.arange(len(words))]
    for n in (3, 4, 5):
        if len(text) < n:
            break
        run = np.zeros(len(text) - n + 1, np.uint64)
        for k in range(n):
            run = run * prime + text[k : len(text) - n + 1 + k] + np.uint64(1)
        inside = owner[: len(run)] == owner[n - 1 :]
        found.append(run[inside] + np.uint64(n))
        owners.append(owner[: len(run)][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    mixed = np.concatenate(found)[order] * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - int(buckets).bit_length() + 1)).astype(np.int64), np.bincount(
        np.concatenate(owners), minlength=len(words)
    )


@dataclass
class Model:
    """What each bucket adds to the log-odds of good quality, before averaging, and the offset."""

    weights: np.ndarray
    offset: float


def train(texts: list[bytes], labels: list[int], options: TrainingOptions) -> Model:
    """Stochastic gradient descent on the vectors and the softmax output, each document whole."""
    table = DistinctTokens(1 << 62)
    counted = [np.unique(table.codes(tokens(t)), return_counts=True) for t in texts]
    words = table.fresh()
    if not words:
        share = (sum(labels) + 1) / (len(labels) + 2)
        return Model(np.zeros(options.buckets, np.float32), float(np.log(share / (1 - share))))
    runs, lengths = subwords(words, options.buckets)
    first = np.cumsum(lengths) - lengths
    chance = np.random.default_rng(7)
    vectors = chance.uniform(-1, 1, (options.buckets, options.dimensions)).astype(np.float32) / options.dimensions
    output = np.zeros((options.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    seen = np.full((options.buckets, 1), 1e-6, np.float32)  # squared steps so far, as in AdaGrad
    seen_out = np.full_like(output, 1e-6)
    wanted = np.eye(2, dtype=np.float32)[np.asarray(labels)]
    for _ in range(options.epochs):
        order = chance.permutation(len(texts))
        for at in range(0, len(order), options.batch):
            rows = [r for r in order[at : at + options.batch] if len(counted[r][0])]
            if not rows:
                continue
            codes = np.concatenate([counted[r][0] for r in rows])
            times = np.repeat(np.concatenate([counted[r][1] for r in rows]), lengths[codes]).astype(np.float32)
            buckets = ragged_take(runs, first[codes], lengths[codes])
            sizes = np.array([lengths[counted[r][0]].sum() for r in rows])
            starts = np.cumsum(sizes) - sizes
            times /= np.repeat(np.add.reduceat(times, starts), sizes)
            average = np.add.reduceat(vectors[buckets] * times[:, None], starts, axis=0)
            scores = average @ output + bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = chances / chances.sum(axis=1, keepdims=True) - wanted[rows]
            slope = average.T @ error / len(rows)
            back = error @ output.T / len(rows)
            used, places = np.unique(buckets, return_inverse=True)
            owner = np.repeat(np.arange(len(rows)), sizes)
            mass = np.bincount(places * len(rows) + owner, weights=times, minlength=len(used) * len(rows))
            step = (mass.reshape(len(used), len(rows)).astype(np.float32)) @ back
            seen[used] += (step**2).mean(axis=1, keepdims=True)
            seen_out += slope**2
            vectors[used] -= options.rate * 0.1 * step / np.sqrt(seen[used])
            output -= options.rate * 0.1 * slope / np.sqrt(seen_out)
            bias -= options.rate * 0.1 * error.mean(axis=0)
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, options: TrainingOptions = TrainingOptions()) -> Model:
    """Fit on a bounded sample of labelled documents, chosen by a hash of their ids.

    `docs` has doc_id and text, `labels` doc_id and quality (0 or 1). Labels that
    are null or name no document are passed over, and of several for one document
    the lowest holds. Without any usable label every score is 0.5.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(options.max_documents)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    texts, marks, room = [], [], options.max_bytes
    for row in rows.toLocalIterator():
        text = (row.text or "").encode()
        if len(text) <= room:
            room -= len(text)
            texts.append(text)
            marks.append(int(row.quality))
    return train(texts, marks, options)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Probability of good quality for every whole text.

    Takes doc_id and text; other columns are ignored. Returns one row per input
    row, repeated rows included: doc_id, score double. A text without words,
    null included, gets the score of the model's offset alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float64), model.offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = sent.value
        table, totals, sizes = DistinctTokens(), np.empty(0), np.empty(0)
        for batch in slices(batches, "text"):
            if table.full():
                table, totals, sizes = DistinctTokens(), np.empty(0), np.empty(0)
            texts = [tokens(t) for t in utf8(batch.column("text"))]
            codes = table.codes([w for t in texts for w in t])
            if new := table.fresh():
                runs, lengths = subwords(new, len(weights))
                totals = np.concatenate([totals, segment_sums(weights[runs], lengths)])
                sizes = np.concatenate([sizes, lengths])
            counts = np.fromiter(map(len, texts), np.int64, len(texts))
            mean = segment_sums(totals[codes], counts) / np.maximum(segment_sums(sizes[codes], counts), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-(mean + offset))))], ["doc_id", "score"]
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of fold 2 of 4 are held out from the training."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "quality").filter(fold("doc_id", 4) != 2)
    return score(docs, fit(docs, labels)).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
