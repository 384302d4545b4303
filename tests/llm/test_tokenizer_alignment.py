"""The alignment of two tokenizers, against a plain version that encodes whole texts and compares all tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import takewhile

import pytest

from vendorwatch.llm import tokenizer_alignment
from vendorwatch.llm.tokenizer_alignment import Encoders, TokenizerFiles, align, aligned_documents

#: White space of all kinds, markers, control characters, and strings that name special tokens or bytes.
ODD = [
    " a  b ", "a\n\n b\t c \n", "▁x y", "a b  c d", "<|endoftext|> </s> <0x41> <s>", "\x00 \x1c x\x1c \x85 y", "don't we'll 's x's",
    "日本語の テキスト　です", "😀 é é", "   ", " ", "\n", "1234567 8,900.10", "aaaaaaaaaaaa aaaa", "x" * 3000, "a b " * 400, None, "",
]


def spans(ids, names):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(names[i]), i))
        at += len(names[i])
    return found


def plain(texts: list[str | None], encoders: Encoders) -> list[tuple]:
    """Every figure of every text, by comparing all tokens of a group with each other."""
    cut, links = [], []
    for text in texts:
        whole = " " + (text or "")
        a = encoders.a.encode(whole, add_special_tokens=False).ids if text else []
        b = encoders.b.encode(text) if text else []
        if not text or not whole.encode() == b"".join(encoders.a_bytes[i] for i in a) == b"".join(encoders.b_bytes[i] for i in b):
            cut.append([]), links.append([])
            continue
        a, b = spans(a, encoders.a_bytes), spans(b, encoders.b_bytes)
        ends = sorted({x[1] for x in a} & {x[1] for x in b})
        groups, linked = [], []
        for end in ends:
            one, other = [[*takewhile(lambda x: x[0] < end, side)] for side in (a, b)]
            a, b = a[len(one) :], b[len(other) :]
            groups.append(([x[2] for x in one], [y[2] for y in other]))
            linked += [(x[2], y[2]) for x in one for y in other if x[0] < y[1] and y[0] < x[1]]
        cut.append(groups), links.append(linked)
    times = Counter(pair for found in links for pair in found)
    most: dict[int, int] = {}
    for (_, b), n in times.items():
        most[b] = max(most.get(b, 0), n)
    rows = []
    for groups, found in zip(cut, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
            sum(times[p] == most[p[1]] for p in found), sum(times[p] for p in found),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.mark.parametrize("share", [tokenizer_alignment.FREQUENT_SHARE, 1e-3, 1.0])
def test_alignment_equals_a_plain_version(spark, monkeypatch, share):
    """With a larger share, more pairs are looked up by the join instead of in the tasks."""
    monkeypatch.setattr(tokenizer_alignment, "FREQUENT_SHARE", share)
    chance = random.Random(9)
    words = ["the", "colour", "Straße,", "tokenization", "antidisestablishment", "l'été", "x=3;", "\n\nNew", "  gap", "ünï", "\t", "▁"]
    texts = ODD + [" ".join(chance.choices(words, [9, 9, 4, 4, 2, 2, 2, 1, 1, 1, 1, 0.02], k=60)) for _ in range(60)] + ODD[:5]
    docs = spark.createDataFrame([(i if i % 7 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found = sorted(map(tuple, align(docs.repartition(3), TokenizerFiles.of()).collect()), key=repr)
    assert found == sorted(((i if i % 7 else None, *r) for i, r in enumerate(plain(texts, Encoders(TokenizerFiles.of())))), key=repr)


def test_alignment_of_a_table_without_rows(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string"), TokenizerFiles.of()).count() == 0


def test_alignment_of_all_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((d.doc_id, *r) for d, r in zip(docs, plain([d.text for d in docs], Encoders(TokenizerFiles.of()))))
    assert sorted(map(tuple, aligned_documents(spark, odd_dir).collect())) == expected
