"""SentencePiece encoding and decoding through a table of distinct chunks.

The white-space marker only ever opens a piece, so no piece crosses from one
marked word into the next and each distinct marked word has one segmentation.
A task segments every distinct word it meets once with the sentencepiece
library and joins the ids, and the words' decoded forms, back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.batches import DistinctTokens, ragged_take, slices
from vendorwatch.llm.tables import read_columns

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# A run of markers or spaces, then everything up to the next one.
CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")


def chunks(text: str) -> list[str]:
    """The marked words of a text, each without its first marker.

    The library puts a marker before a text, so that is the marker each chunk lacks.
    """
    if not text:
        return []
    if MARK in text or "  " in text or text[0] == " ":
        return [c[1:] for c in CHUNK.findall(" " + text)]
    return text.split(" ")


class ChunkTable:
    """What each distinct chunk of a task is encoded and, where asked for, decoded to, by number.

    The ids of all chunks stand one after another in `ids`; `starts` has where each
    chunk's begin, and one more number, where the next chunk's will.
    """

    def __init__(self, processor, decodes: bool = True):
        self.processor = processor
        self.decodes = decodes
        self.numbers = DistinctTokens()
        self.ids = array("i")
        self.starts = array("q", [0])
        self.decoded: list[str] = []

    def codes(self, parts: list[str]) -> np.ndarray:
        codes = self.numbers.codes(parts)
        for new in batched(self.numbers.fresh(), 10_000):
            # A marker with nothing behind it is a piece of its own.
            ids = [i or [self.processor.piece_to_id(MARK)] for i in self.processor.encode(list(new), num_threads=1)]
            for i in ids:
                self.ids.extend(i)
                self.starts.append(len(self.ids))
            if self.decodes:
                self.decoded += [" " + d for d in self.processor.decode(ids, num_threads=1)]
        return codes

    def ids_of(self, code: int) -> array:
        return self.ids[self.starts[code] : self.starts[code + 1]]


def check_model(processor) -> None:
    """Reject a model with pieces that cross from one marked word into the next."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    crossing = next((p for p in pieces if MARK in p.lstrip(MARK)), None)
    if crossing is not None:
        raise ValueError(f"piece {crossing!r} crosses a white-space marker; its texts can't be cut into chunks")


def _coded(docs: DataFrame, model_path: str, columns: str, finish: Callable[..., list[pa.Array]], decodes: bool = True) -> DataFrame:
    """Run the chunk table over all texts; `finish` turns a slice's chunk numbers into columns."""
    import sentencepiece

    with open(model_path, "rb") as f:
        model = f.read()
    check_model(sentencepiece.SentencePieceProcessor(model_proto=model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        table = ChunkTable(processor, decodes)
        for batch in slices(batches, "text", 1 << 20):
            if table.numbers.full():
                del table  # so that there are never two tables in memory
                table = ChunkTable(processor, decodes)
            parts = [chunks(t) for t in batch.column("text").to_pylist()]
            codes = table.codes([c for p in parts for c in p])
            counts = np.fromiter(map(len, parts), np.int64, len(parts))
            out = [batch.column("doc_id"), *finish(table, codes, counts)]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", *[c.split()[0] for c in columns.split(", ")]])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")


def _per_text(codes: np.ndarray, counts: np.ndarray) -> Iterator[list[int]]:
    stops = np.cumsum(counts).tolist()
    numbers = codes.tolist()
    return (numbers[stop - n : stop] for stop, n in zip(stops, counts.tolist()))


def _decoded(table: ChunkTable, numbers: list[int]) -> str:
    return "".join(map(table.decoded.__getitem__, numbers))[1:]


def _joined_ids(table: ChunkTable, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, with an end id behind each text, and where each text starts and ends."""
    # The end id follows each text's chunks as one more chunk.
    flat = np.append(np.asarray(table.ids), np.int32(table.processor.eos_id()))
    starts = np.asarray(table.starts)
    order = np.insert(codes, np.cumsum(counts), len(starts) - 1)
    sizes = np.diff(starts, append=len(flat))[order]
    ids = ragged_take(flat, starts[order], sizes)
    before = np.concatenate([[0], np.cumsum(sizes)])
    return ids, before[np.concatenate([[0], np.cumsum(counts + 1)])]


def encode_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every whole text, with an end id, and the text that those ids decode to.

    Takes doc_id and text; other columns are ignored. Returns one row per input
    row, repeated rows included: doc_id, ids array<int>, decoded string. A null
    or empty text has the end id alone and decodes to the empty text. The model
    is a file of a bounded vocabulary that is read once and sent to the tasks.
    """

    def finish(table: ChunkTable, codes: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        ids, offsets = _joined_ids(table, codes, counts)
        texts = [_decoded(table, numbers) for numbers in _per_text(codes, counts)]
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(texts, pa.string())]

    return _coded(docs, model_path, "ids array<int>, decoded string", finish)


def packed_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every whole text as little-endian 16-bit numbers in one binary value, as flat token files hold them.

    Codes texts as `encode_decode` does, with the same rows and defined results,
    but decodes nothing and leaves out the end id: doc_id, data binary. The
    model may have no more than 65,536 pieces.
    """

    def finish(table: ChunkTable, codes: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        if table.processor.get_piece_size() > 1 << 16:
            raise ValueError("the model has more pieces than 16-bit numbers can tell apart")
        ids, offsets = _joined_ids(table, codes, counts)
        ids = ids.astype("<u2")
        return [pa.array([ids[a : b - 1].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())]

    return _coded(docs, model_path, "data binary", finish, decodes=False)


def coding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """The token count of every whole text and digests of its ids and its decoded text.

    Codes texts as `encode_decode` does, with the same rows and defined results,
    but returns doc_id, n_tokens long, and as lower-case hex SHA-256 of the
    decimal ids joined by one space and of the decoded UTF-8 text ids_sha256 and
    decoded_sha256, so that the ids themselves never leave the task.
    """

    def finish(table: ChunkTable, codes: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        used, codes_in_use = np.unique(codes, return_inverse=True)
        printed = [" ".join(map(str, table.ids_of(c))) + " " for c in used.tolist()]
        end = str(table.processor.eos_id())
        lines = ["".join(map(printed.__getitem__, n)) + end for n in _per_text(codes_in_use, counts)]
        texts = (_decoded(table, n) for n in _per_text(codes, counts))
        return [
            pa.array([line.count(" ") + 1 for line in lines], pa.int64()),
            pa.array([hashlib.sha256(line.encode()).hexdigest() for line in lines]),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts]),
        ]

    return _coded(docs, model_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", finish)


def model_in(folder: str | None = None) -> str:
    """The model's path in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return coding_digests(read_columns(spark, tables_dir, "documents", "doc_id", "text"), model_in())
