"""Token ids on disk in patched frame-of-reference blocks.

Ids are stored in blocks of ``BLOCK`` values. A block keeps its least id once and packs every
id's distance to it at a bit width that fits ``PACKED_SHARE`` of the distances; the few larger
ones are patched in from an exception list of places and values. Blocks are grouped into chunks
of whole documents, one row each, with an index of where every block starts, so a reader opens
only the blocks that a document or a token range touches.

The chunks are rows of Parquet files, so Spark writes and commits them on any storage, survives
lost executors, and finds the chunk of a document from the file statistics. Their order is that
of ``doc_id``; ``chunk_starts`` gives the tokens before each chunk.

Defined results: null and empty texts hold just the end token; rows without an id come first;
repeated ids are kept, in an order that doesn't change between writes of equal rows; an empty table gives an empty store.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import read_documents
from strata.llm.token_ids import token_ids
from strata.sinks.workspace import new_workspace

BLOCK = 256
#: What follows a block's least id: packed width, number of exceptions, number of ids.
HEAD_REST = struct.Struct("<BHH")
HEAD_BYTES = 4 + HEAD_REST.size
#: Share of a block's distances that the packed width must hold.
PACKED_SHARE = 0.95
#: A chunk is closed once it holds so many tokens; a longer document is a chunk of its own.
CHUNK_TOKENS = 1 << 17
#: Documents in one written file, about.
DOCS_PER_FILE = 20_000
CHUNK_SCHEMA = ("part int, chunk int, n_tokens bigint, doc_ids array<bigint>, "
                "doc_tokens array<bigint>, block_starts binary, blocks binary")
CHUNKS = pa.schema({"part": pa.int32(), "chunk": pa.int32(), "n_tokens": pa.int64(),
                    "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64()),
                    "block_starts": pa.binary(), "blocks": pa.binary()})


def _holding(width: int) -> np.dtype:
    """The smaller of two integer types that holds ``width`` bits."""
    return np.dtype("<u2" if width <= 16 else "<u4")


def _packed_rows(ids: np.ndarray) -> list[bytes]:
    """One packed block for each row of ``ids``; rows of equal width are packed together."""
    size = ids.shape[1]
    least = ids.min(axis=1).astype("<u4")
    distance = (ids - least[:, None]).astype("<u4")
    cut = np.partition(distance, k := int(np.ceil(PACKED_SHARE * size)) - 1, axis=1)[:, k]
    width = np.frexp(cut.astype(float))[1]
    patched = distance >= (1 << width.astype("u8"))[:, None]
    n_patched = patched.sum(axis=1)
    row_ends = np.cumsum(n_patched)
    place, outlier = np.nonzero(patched)[1].astype("<u2"), distance[patched]
    distance[patched] = 0
    blocks = [b""] * len(ids)
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        values = distance[rows].astype(_holding(bits))
        packed = np.packbits(
            np.unpackbits(values.view(np.uint8).reshape(len(rows), size, -1), axis=2,
                          bitorder="little")[:, :, :bits].reshape(len(rows), -1),
            axis=1, bitorder="little")
        for row, data in zip(rows, packed):
            n, end = n_patched[row], row_ends[row]
            blocks[row] = b"".join((
                least[row].tobytes(), HEAD_REST.pack(bits, n, size), data.tobytes(),
                place[end - n:end].tobytes(), outlier[end - n:end].tobytes()))
    return blocks


def encode_blocks(ids: np.ndarray) -> tuple[bytes, bytes]:
    """(block starts, packed blocks) of unsigned 32-bit ids.

    A block is: least id (4 bytes), packed width in bits (1), number of exceptions (2), number of
    ids (2), the packed distances, then the exceptions' places (2 each) and distances (4 each).
    """
    full = len(ids) // BLOCK * BLOCK
    blocks = _packed_rows(ids[:full].reshape(-1, BLOCK)) if full else []
    if full < len(ids):
        blocks += _packed_rows(ids[full:].reshape(1, -1))
    ends = np.cumsum([len(block) for block in blocks], dtype="<u8")
    return np.append(0, ends[:-1]).astype("<u8").tobytes() if blocks else b"", b"".join(blocks)


def decode_blocks(blocks: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at the bytes ``starts``; only the last may be short."""
    data, starts = np.frombuffer(blocks, np.uint8), starts.astype(np.int64)
    heads = data[starts[:, None] + np.arange(HEAD_BYTES)]
    least, width = heads[:, :4].copy().view("<u4"), heads[:, 4].astype(int)
    n_patched, size = heads[:, 5:].copy().view("<u2").astype(int).T
    ids = np.zeros((len(starts), BLOCK), "<u4")
    for bits, n in set(zip(width.tolist(), size.tolist())):
        rows = np.flatnonzero((width == bits) & (size == n))
        if bits:
            packed = data[starts[rows, None] + HEAD_BYTES + np.arange((bits * n + 7) // 8)]
            whole = np.zeros((len(rows), n, 8 * _holding(bits).itemsize), np.uint8)
            whole[:, :, :bits] = np.unpackbits(packed, axis=1, count=bits * n, bitorder="little"
                                               ).reshape(len(rows), n, bits)
            ids[rows, :n] = np.packbits(whole, axis=2, bitorder="little").view(
                _holding(bits))[:, :, 0]
    for row in np.flatnonzero(n_patched):
        at, n = starts[row] + HEAD_BYTES + (width[row] * size[row] + 7) // 8, n_patched[row]
        ids[row, np.frombuffer(blocks, "<u2", n, at)] = np.frombuffer(blocks, "<u4", n, at + 2 * n)
    return (ids + least).ravel()[:size.sum()]


def decode_range(block_starts: bytes, blocks: bytes, first: int, n: int) -> np.ndarray:
    """Ids ``first`` to ``first + n`` of a chunk, opening only the blocks that hold them."""
    if n <= 0:
        return np.array([], "<u4")
    starts = np.frombuffer(block_starts, "<u8")[first // BLOCK:(first + n - 1) // BLOCK + 1]
    return decode_blocks(blocks, starts)[first % BLOCK:first % BLOCK + n]


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str,
                      end_token: int) -> None:
    """Tokenize every text, end it with ``end_token`` and store the ids in order of ``doc_id``."""
    n_files = max(1, -(-documents.count() // DOCS_PER_FILE))
    ordered = (documents.select("doc_id", "text").repartitionByRange(n_files, "doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = token_ids(tokenizer_file), np.array([end_token], "<u4").tobytes()
        held: list[tuple[int | None, bytes]] = []
        size = number = part = 0

        def chunk() -> pa.RecordBatch:
            starts, blocks = encode_blocks(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "chunk": number, "n_tokens": size,
                "doc_ids": [doc_id for doc_id, _ in held],
                "doc_tokens": [len(ids) // 4 for _, ids in held],
                "block_starts": starts, "blocks": blocks}], CHUNKS)

        for rows in batches:
            for part, doc_id, text in zip(*(rows[name].to_pylist()
                                            for name in ("part", "doc_id")), rows["text"]):
                held.append((doc_id, ids_of(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    held, size, number = [], 0, number + 1
        if held:
            yield chunk()

    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.parquet(path)


def chunk_starts(store: DataFrame) -> DataFrame:
    """(part, chunk, start): the tokens of the whole store before each chunk.

    Chunks are numbered within their file; only one number per file goes through a single task.
    """
    parts = (store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                     .alias("before")))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("chunk"))
    return (store.select("part", "chunk", (within - F.col("n_tokens")).alias("start"))
            .join(parts, "part").select("part", "chunk", (F.col("start") + F.col("before"))
                                        .alias("start")))


def read_documents_of(store: DataFrame) -> DataFrame:
    """(part, chunk, doc_id, offset, ids): every stored document, decoded.

    ``offset`` counts the tokens before it within its chunk; ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                chunk = {name: rows[name][i] for name in rows.schema.names}
                ids = decode_range(chunk["block_starts"].as_py(), chunk["blocks"].as_py(), 0,
                                   chunk["n_tokens"].as_py())
                doc_tokens = np.asarray(chunk["doc_tokens"].values)
                ends = np.cumsum(doc_tokens)
                n = len(ends)
                yield pa.record_batch({
                    "part": pa.repeat(chunk["part"], n), "chunk": pa.repeat(chunk["chunk"], n),
                    "doc_id": chunk["doc_ids"].values, "offset": ends - doc_tokens,
                    "ids": [x.tobytes() for x in np.split(ids, ends[:-1])]})

    return store.mapInArrow(decode, "part int, chunk int, doc_id bigint, offset bigint, "
                                    "ids binary")


def stored_token_ids(spark: SparkSession, tables_dir: str,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to a token store, read it back and describe what it holds.

    One row per document, in the order of ``doc_id``: ``start`` (ids of all documents before
    it), ``n_tokens`` (its end token included) and the CRC-32 of its ids.
    """
    path = new_workspace(spark, "token-store")
    write_token_store(read_documents(spark, tables_dir), path, tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_token=2)
    store = spark.read.parquet(path)
    crc = F.crc32("ids")
    return (read_documents_of(store)
            .select("part", "chunk", "doc_id", "offset", (F.length("ids") / 4).cast("bigint")
                    .alias("n_tokens"), crc.alias("ids_crc32"))
            .join(chunk_starts(store), ["part", "chunk"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens",
                    "ids_crc32"))
