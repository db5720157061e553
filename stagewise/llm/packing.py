"""Token ids of documents, packed into as few fixed-length sequences as best fit allows."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.bpe import codec
from stagewise.llm.numbering import numbered
from stagewise.session import run_dir

#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_encoding(path: str):
    """A byte-level tokenizers file as a tiktoken encoding, which gives the same ids faster."""
    import tiktoken

    with open(os.path.expandvars(path), encoding="utf-8") as file:
        told = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    byte = {chr(b): b for b in shown}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of at most `capacity` ids: key, piece, start, length, ids (little-endian unsigned 32-bit).

    Every document ends with `end_id`; a null text counts as empty. Of a longer
    document all pieces but the first are full.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for name, whole in zip(batch.column(0), batch.column(1), strict=True):
                try:
                    ids = encoding.encode_to_numpy(whole.as_py() or "", allowed_special="all")
                except ValueError:  # white space too long for its pattern
                    ids = codec(tokenizer).encode(whole.as_py())
                ids = np.append(ids, end_id).astype("<u4")
                ends = np.arange(len(ids), 0, -capacity)[::-1]
                for i, end in enumerate(ends):
                    start = ends[i - 1] if i else 0
                    rows.append((name.as_py(), i, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held > 1 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    kind = docs.schema[key].dataType.simpleString()
    names = ("key", "piece", "start", "length", "ids")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (None, pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64() if i == 0 and kind == "bigint" else types[i])
             for i, column in enumerate(zip(*rows, strict=True))], names)

    return docs.select(key, text).mapInArrow(
        cut, f"key {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("key", key)


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where items go, given how many there are of each length.

    Rows (length, first item of that length, first bin, offset, items): item
    first + i lies in bin + i at the offset. Items over a third of the capacity go
    first, the longest with the longest partner that fits, at most two to a bin.
    Smaller ones follow in falling length, each into the fullest bin that holds it.
    Rows depend on the number of lengths, not of items.
    """
    left, used, rows, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(length: int, start: int, offset: int, n: int) -> None:
        if n:
            rows.append((length, used[length], start, offset, n))
            used[length] += n
            left[length] -= n

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for other in [n for n in large if n <= min(length, capacity - length)]:
            pairs = left[length] // 2 if other == length else min(left[length], left[other])
            if pairs:
                put(length, bins, 0, pairs)
                put(other, bins, length, pairs)
                gaps[capacity - length - other].append((bins, pairs))
                bins += pairs
        if left[length]:
            gaps[capacity - length].append((bins, n := left[length]))
            put(length, bins, 0, n)
            bins += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                new = -(-left[length] // (capacity // length))
                gaps[capacity].append((bins, new))
                bins, gap = bins + new, capacity
            start, there = gaps[gap].pop()
            n = min(there, left[length])
            put(length, start, capacity - gap, n)
            gaps[gap - length].append((start, n))
            if there > n:
                gaps[gap].append((start + n, there - n))
            gap = max(length, gap - length) if gap - length >= length else gap
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Adds sequence_id and offset to rows with a length from 1 to `capacity`.

    Only the count of each length reaches the driver: `capacity` numbers at most.
    `pieces` is checkpointed by the caller, since it is read twice.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    plan = plan_bins(counts, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        row = plan[np.searchsorted(keys, (lengths << 48) + ranks, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + ranks - row[:, 1]), pa.array(row[:, 3])], ["bin", "at"])

    placed = F.arrow_udf(place, "struct<bin:bigint,at:bigint>")(F.col(length).cast("long"), F.col("_rank").cast("long"))
    return numbered(pieces, [length], "_rank").withColumn("_place", placed).withColumns(
        {"sequence_id": F.col("_place.bin"), "offset": F.col("_place.at")}).drop("_place", "_rank")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Each piece of each document with its ids and its place in a sequence. No documents give no rows.

    The pieces of a sequence, in the order of their offsets, are its ids. Places
    are planned without the ids, which are joined back.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, capacity, key=key, text=text).withColumn(
        "_id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    places = pack(pieces.drop("ids").checkpoint(), capacity)
    return places.join(pieces.select("_id", "ids"), "_id").drop("_id")
