"""Packing documents into training sequences along a space-filling curve.

Documents that share vocabulary should share a sequence. The token ids of a
document are hashed to signs and averaged into a vector of few dimensions; the
vector's place on a Hilbert curve is a single number, and near numbers mean near
vectors. Sorting by that number and cutting the line of all tokens every
``SEQUENCE`` ids leaves padding only at the end of the line.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import whole_text, written
from revlens.sources.tables import read_table

SEQUENCE = 1024
END_ID = 0
DIMENSIONS = 3
# Bits of each dimension on the curve; all together fit a signed 64-bit key.
CURVE_BITS = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
# Split pattern of the byte-level BPE vocabulary, with possessive repeats.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special strings of a byte-level BPE tokenizer file, with their ids.

    The file writes each byte as a printable character: itself where it is one,
    otherwise the next free character from U+0100 on. Ids follow the order of merges.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", []) if t.get("special")}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return ranks, special


def sign_vectors(vocabulary_size: int, dimensions: int) -> np.ndarray:
    """A fixed random sign for every id and dimension."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (vocabulary_size, dimensions))


def tokenize(docs: DataFrame, tokenizer: str, id_col: str, dimensions: int) -> DataFrame:
    """``row, id, length, vector, ids`` of every document; ``ids`` are compressed 32-bit numbers."""
    ranks, special = read_vocabulary(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        signs = sign_vectors(max(*ranks.values(), *special.values(), END_ID) + 1, dimensions)
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            lengths, vectors, blobs = [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.array([*encoding.encode(text, allowed_special="all"), END_ID], "<u4")
                lengths.append(len(ids))
                vectors.append(signs[ids].mean(axis=0, dtype=np.float64))
                blobs.append(pack(by_byte(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(lengths, pa.int64()), pa.array(vectors, pa.list_(pa.float64())), pa.array(blobs, pa.binary())],
                ["row", "id", "length", "vector", "ids"],
            )

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), whole_text().alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"row bigint, id {kind}, length bigint, vector array<double>, ids binary")


def by_byte(ids: np.ndarray) -> bytes:
    """32-bit ids with all their lowest bytes first, then the next: that compresses better."""
    return ids.view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows of coordinates below ``2 ** bits``).

    Skilling's transform: from the highest bit down, each coordinate tells how
    the smaller cube is turned; the turned coordinates, read as a Gray code bit
    by bit, are the key.
    """
    x = points.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key


def along_curve(tokens: DataFrame, dimensions: int) -> DataFrame:
    """``row`` and the number of tokens before it (``before``) when documents follow the curve."""
    part = [F.col("vector")[i] for i in range(dimensions)]
    spread = tokens.agg(*(F.avg(c) for c in part), *(F.stddev_pop(c) for c in part)).first()
    mean = np.array([v or 0.0 for v in spread[:dimensions]])
    scale = np.array([v or 1.0 for v in spread[dimensions:]])
    top = (1 << CURVE_BITS) - 1

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            # The logistic curve spreads bell-shaped values evenly over the cube.
            even = 1 / (1 + np.exp(np.clip(-1.7 * (flat - mean) / scale, -50, 50)))
            key = hilbert_key((even * top).astype(np.int64), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("length"), pa.array(key)], ["row", "length", "key"])

    keyed = tokens.select("row", "length", "vector").mapInArrow(place, "row bigint, length bigint, key bigint")
    ranged = keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            ends = total + np.cumsum(batch.column("length").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(ends - batch.column("length").to_numpy()), pa.array(ends), batch.column("task")],
                ["row", "start", "end", "task"],
            )
            total = int(ends[-1]) if len(ends) else total

    counted = written(
        ranged.select("row", "length", F.spark_partition_id().alias("task")).mapInArrow(
            count, "row bigint, start bigint, end bigint, task int"
        )
    )
    # One row per task of the sort.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("task").agg(F.max("end").alias("sum")).select(
        "task", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset")
    )
    return counted.join(F.broadcast(offsets), "task").select("row", (F.col("start") + F.col("offset")).alias("before"))


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", sequence: int = SEQUENCE, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``sequence`` tokens.

    A document's tokens are those of the byte-level BPE file ``tokenizer``,
    followed by the id 0; a null or empty text is that one id. Documents are
    lined up along the curve and the line is cut every ``sequence`` tokens, so
    only the last sequence is shorter. Returns one row per piece: ``id, start,
    length, doc_tokens, sequence_id, offset, ids`` with ``ids`` as little-endian
    unsigned 32-bit numbers. Rows with equal or null ids are documents of their own.
    """
    tokens = written(tokenize(docs, tokenizer, id_col, dimensions))
    placed = tokens.select("row", "id", "ids").join(along_curve(tokens, dimensions), "row")
    kind = placed.schema["id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows, pieces = [], []
            for row, (content, before) in enumerate(
                zip(batch.column("ids").to_pylist(), batch.column("before").to_pylist(), strict=True)
            ):
                ids = from_bytes(unpack(content))
                ends = [*range(sequence - before % sequence, len(ids), sequence), len(ids)]
                for start, end in zip([0, *ends], ends, strict=False):
                    rows.append(row)
                    place = before + start
                    pieces.append((start, end - start, len(ids), place // sequence, place % sequence, ids[start:end].tobytes()))
            columns = list(zip(*pieces, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int32())), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return placed.mapInArrow(
        cut, f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    )


def training_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of every sequence, unpadded, as little-endian 32-bit numbers."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all corpus documents, with a checksum of their token ids.

    Reads the tokenizer file from the folder named by ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
