"""Token ids as fixed-width bit-packed files.

Every id takes the fewest bits that hold the vocabulary, so the n-th id of a
block lies at bit ``n * bits`` and any stretch can be read alone, for all ids at
once. A file set is a Parquet table whose rows are blocks: whole documents in
ascending ``doc_id`` order, with the ids packed in ``payload``.

- ``shard``, ``block``: place in the order; ``first``: ids of the shard before this block
- ``doc_ids``, ``n_tokens``: the documents of the block and their numbers of ids
- ``bits``: width of an id; ``payload``: the packed ids
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from legible.llm.arrays import PieceMemo, offsets, ranges, text_chunks

# A block is closed at the first document end after so many ids.
BLOCK_IDS = 1 << 20
# Each call of the tokenizer library costs much, so it gets more text at once, and more words are kept.
CHUNK_BYTES = 4 << 20
MEMO_WORDS = 1_000_000
END_ID = 2
BLOCKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("bits", pa.int32()),
        ("payload", pa.binary()),
    ]
)
BLOCKS_DDL = (
    "shard int, block int, first bigint, doc_ids array<bigint>, n_tokens array<bigint>, bits int, payload binary"
)


def width(vocabulary: int) -> int:
    """Bits that hold every id of a vocabulary of this size."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids end to end, ``bits`` bits each, lowest bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None].astype(np.int64) >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, without reading the others."""
    low, high = start * bits // 8, (stop * bits + 7) // 8
    data = np.frombuffer(payload[low:high] + bytes(8), np.uint8).astype(np.uint64)
    at = np.arange(start, stop, dtype=np.int64) * bits - low * 8
    out = np.zeros(stop - start, np.uint64)
    for byte in range((bits + 14) // 8):
        out |= data[(at >> 3) + byte] << np.uint64(8 * byte)
    return ((out >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _lower(text: str) -> str:
    """Latin text in lower case, as the library makes it too; other text as it is."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


class WordEncoder:
    """A tokenizer file whose pieces never cross blanks, run once for each distinct word.

    Latin words go through the library joined in one string. The library cuts
    that into parts by the file's split pattern, and the last token of a part
    carries the vocabulary's end mark, so counting each word's parts tells
    which tokens are its own. Words with other letters, whose parts can change
    when the library normalises them, are encoded one by one.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        settings = json.loads(self._tokenizer.to_str())
        self._parts = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary = len(vocabulary)
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(settings["model"]["end_of_word_suffix"])]] = True
        self._memo = PieceMemo(self._words, MEMO_WORDS)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((not word or max(word) < "\u0100" for word in words), bool, len(words))
        lengths = np.zeros(len(words), np.int64)
        joined = [word for word, one in zip(words, plain) if one]
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(joined)], add_special_tokens=False)[0].ids, np.int32)
        parts = np.fromiter((len(self._parts(word.lower())) for word in joined), np.int64, len(joined))
        ends = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])
        lengths[plain] = np.diff(ends[offsets(parts)])
        others = [word for word, one in zip(words, plain) if not one]
        other_ids = [each.ids for each in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        lengths[~plain] = np.fromiter(map(len, other_ids), np.int64, len(others))
        out = np.empty(int(lengths.sum()), np.int32)
        starts = offsets(lengths)[:-1]
        out[ranges(starts[plain], lengths[plain])] = ids
        out[ranges(starts[~plain], lengths[~plain])] = np.fromiter(chain.from_iterable(other_ids), np.int32)
        return lengths, out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts end to end."""
        return self._memo.get([_lower(text).replace("\n", " ").split(" ") for text in texts])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordEncoder(path)


def write_packed(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids at ``path``.

    ``end_id`` follows each document's ids. Null and empty texts have that id
    alone. Documents with a null id come first; repeated ids are kept.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        bits = width(max(encoder.vocabulary, end_id + 1))
        shard, number, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        counts: list[np.ndarray] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            lengths, ids = np.concatenate(counts), np.concatenate(parts)
            row = [shard, number, first, doc_ids, lengths, bits, pack(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCKS.types)], schema=BLOCKS)

        for batch in batches:
            ids_of_batch, done = batch.column("doc_id").to_pylist(), 0
            for texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                lengths, ids = encoder.encode(texts)
                ends = np.cumsum(lengths)
                doc_ids += ids_of_batch[done : done + len(texts)]
                done += len(texts)
                counts.append(lengths + 1)
                parts.append(np.insert(ids, ends, end_id))
                if sum(map(len, parts)) >= BLOCK_IDS:
                    yield block()
                    number, first = number + 1, first + sum(map(len, parts))
                    doc_ids, counts, parts = [], [], []
        if parts:
            yield block()

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS_DDL).write.parquet(path)


def read_packed(spark: SparkSession, path: str, schema: str, rows_of) -> DataFrame:
    """Map every document of a packed file set.

    ``rows_of(doc_ids, starts, lengths, ids)`` gets the documents of one block,
    with each one's place among the ids of all documents, and returns the
    columns of ``schema``.
    """
    blocks = spark.read.parquet(path)
    # One row for each shard, as many as the write had tasks.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = np.asarray(block["n_tokens"].values, np.int64)
                starts = offsets(lengths)
                ids = unpack(block["payload"].as_py(), block["bits"].as_py(), 0, int(starts[-1]))
                place = block["base"].as_py() + block["first"].as_py()
                columns = rows_of(block["doc_ids"].values, starts[:-1] + place, lengths, ids)
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.join(F.broadcast(base), "shard").mapInArrow(documents, schema)
