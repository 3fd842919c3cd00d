"""Tokens: byte-pair codes against tiktoken, piece counts against plain search, packed files round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from legible.llm import bpe, packing, queries, wordpiece
from legible.llm.arrays import HashTable, offsets

# Made-up texts, odd ones included.
ODD = ["", None, " ", "\n\n \t x", "it's 12 o'clock!", "a" * 700, "ab " * 300, "日本語" * 90, "é́x\x1c\x85y", "🎉<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.rank_file())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n: int, letters: str) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(n)]


def test_hash_table_finds_all_keys_and_no_others():
    keys = np.random.default_rng(1).choice(10**9, 5000, replace=False)
    table = HashTable(keys[:4000], np.arange(4000))
    assert table.get(keys[:4000]).tolist() == list(range(4000))
    assert (table.get(keys[4000:]) == -1).all()


def test_bpe_equals_tiktoken(ranks, reference):
    texts = [t or "" for t in ODD] + random_texts(300, "theringa é\n'.s12") + random_texts(50, "tionhe")
    codec = bpe.BytePairCodec(ranks)
    counts, ids = codec.encode(texts)
    ends = offsets(counts)
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == reference.encode_ordinary(text)
    assert codec.decode(ids)[1].tobytes() == "".join(texts).encode()
    with pytest.raises(ValueError):
        codec.decode(np.array([10**7]))


def test_bpe_columns(spark, reference):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    ids = df.select("doc_id", "text", bpe.encode(F.col("text"), bpe.rank_file()).alias("ids"))
    rows = ids.select("text", "ids", bpe.decode(F.col("ids"), bpe.rank_file()).alias("data")).collect()
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.data) == (row.text or "").encode()
    assert df.limit(0).select(bpe.encode(F.col("text"), bpe.rank_file())).count() == 0


def greedy(word: bytes, pieces: set[bytes], mark: bytes = b"") -> int:
    at = count = 0
    while at < len(word):
        prefix = mark if at else b""
        fits = lambda piece: piece in pieces and (at > 0 or not mark or not piece.startswith(mark))
        end = next((e for e in range(len(word), at, -1) if fits(prefix + word[at:e])), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


@pytest.mark.parametrize("mark", [b"", b"##"])
def test_piece_counts_equal_greedy_search(mark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("ab#") for _ in range(rng.randint(1, n))).encode()
    for _ in range(30):
        pieces = {word(5) for _ in range(12)} | {mark + word(4) for _ in range(12)}
        words = [word(12) for _ in range(300)]
        counted = wordpiece.PieceCounter(pieces, mark).count_words([w.decode() for w in words])
        assert counted.tolist() == [greedy(w, pieces, mark) for w in words]


def test_piece_counts_of_texts(spark, ranks):
    import regex

    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in df.select("text", wordpiece.count_pieces(F.col("text"), bpe.rank_file()).alias("c")).collect():
        words = regex.findall(bpe.PATTERN, row.text or "")
        assert row.c.n_words == len(words)
        assert row.c.n_tokens == sum(greedy(word.encode(), set(ranks)) for word in words)


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 999, dtype=np.uint32)
    payload = packing.pack(ids, bits)
    assert len(payload) == (999 * bits + 7) // 8
    assert (packing.unpack(payload, bits, 0, 999) == ids).all()
    assert (packing.unpack(payload, bits, 123, 456) == ids[123:456]).all()
    assert packing.width(1 << bits) == bits


def test_packed_files(spark, scratch):
    texts = ODD + random_texts(50, "theringa É\n'.s12")
    rows = [(7 * i % 61, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    df.write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    start = 0
    got = {row.doc_id: row for row in queries.packed_tokens(spark, scratch).collect()}
    assert len(got) == len(rows)
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
