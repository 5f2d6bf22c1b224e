"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank in the corpus (0 for the most frequent), so that
most take one byte.  Each value is stored in 1 to 4 bytes, and the lengths, two
bits a value, stand in separate control bytes.  A control byte thus says where
four values lie, and one numpy table turns all control bytes of a document into
byte positions at once.

The files are Parquet tables of such binary columns, one row per document, in
ascending document order; a second table holds the ids by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.rows import keyed, stored, texts
from trendlens.llm.tokens import binary_rows, encoder, flat_rows, in_slices

# Byte lengths (1 to 4) of the four values that a control byte describes, lowest bits first.
LENGTHS = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1).astype(np.uint8)


def encode_rows(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control, data) rows of unsigned 32-bit values, ``counts`` of them in each row."""
    values = np.ascontiguousarray(values, "<u4")
    sizes = np.ones(len(values), np.uint8)
    widest = 1
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        if (larger := values > limit).any():
            sizes += larger
            widest += 1
    codes = np.zeros(4 * int(_control_bytes(counts).sum()), np.uint8)
    codes[_code_places(counts)] = sizes - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = values.view(np.uint8).reshape(-1, 4)[:, :widest][np.arange(widest, dtype=np.uint8) < sizes[:, None]]
    reached = np.append(0, np.cumsum(sizes, dtype=np.int64))
    ends = np.cumsum(counts)
    return binary_rows(control, _control_bytes(counts)), binary_rows(data, reached[ends] - reached[ends - counts])


def decode_rows(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The values behind rows of control and data bytes, one row's after the other's."""
    sizes = LENGTHS[flat_rows(control, np.uint8)[0]].reshape(-1)[_code_places(counts)]
    widest = int(sizes.max(initial=1))
    out = np.zeros((len(sizes), 4), np.uint8)
    out[:, :widest][np.arange(widest, dtype=np.uint8) < sizes[:, None]] = flat_rows(data, np.uint8)[0]
    return out.view("<u4").reshape(-1)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) bytes of unsigned 32-bit values."""
    control, data = encode_rows(values, np.array([len(values)]))
    return control[0].as_py(), data[0].as_py()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    return decode_rows(pa.array([control], pa.binary()), pa.array([data], pa.binary()), np.array([n]))


def _control_bytes(counts: np.ndarray) -> np.ndarray:
    return (counts + 3) // 4


def _code_places(counts: np.ndarray) -> np.ndarray:
    """Where each value's length stands, as every row starts a new control byte."""
    padded = 4 * _control_bytes(counts)
    return np.arange(counts.sum()) + np.repeat(np.cumsum(padded - counts) - (padded - counts), counts)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the files under ``path``.

    Texts are encoded once.  Their plain ids are kept in a work table, in two
    bytes each where the vocabulary allows it, which is counted and then dealt in
    document order.  Null and empty texts hold the end id only.  Null document
    ids come first and repeated ids each keep their row.  An empty table gives
    empty files.
    """
    largest = max(end_id, *encoder(tokenizer_file).tokenizer.get_vocab().values())
    plain = np.dtype("<u2" if largest < 1 << 16 else "<u4")

    def tokens(batches):
        encode = encoder(tokenizer_file)
        for b in in_slices(batches, 1024):  # the more texts, the fewer distinct pieces each has
            ids, counts = encode.flat(b.column("text"))
            ended = np.insert(ids.astype(plain), np.cumsum(counts), end_id)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), binary_rows(ended, counts + 1)], ["doc_id", "ids"])

    def count(batches):
        total = np.zeros(largest + 1, np.int64)
        for b in in_slices(batches):
            total += np.bincount(flat_rows(b.column("ids"), plain)[0], minlength=len(total))
        seen = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    encoded = stored(texts(keyed(docs)).select("doc_id", "text").mapInArrow(tokens, "doc_id bigint, ids binary"), "token-ids")
    counts = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry in use, so this table is bounded by the tokenizer.
    counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id").write.parquet(f"{path}/ids")
    by_rank = _ids_by_rank(docs.sparkSession, path)
    rank_of = np.zeros(largest + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = docs.sparkSession.sparkContext.broadcast(rank_of)

    def code(batches):
        shard, start = TaskContext.get().partitionId(), 0
        for b in in_slices(batches):
            ids, sizes = flat_rows(b.column("ids"), plain)
            starts = start + np.cumsum(sizes) - sizes
            start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(sizes), pa.int32()), pa.array(starts), b.column("doc_id"), pa.array(sizes), *encode_rows(ranks.value[ids], sizes)],
                ["shard", "start", "doc_id", "n_tokens", "control", "data"])

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(code, "shard int, start bigint, doc_id bigint, n_tokens bigint, control binary, data binary").write.parquet(f"{path}/documents")


def _ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/ids").orderBy("rank").select("id").collect()
    return np.array([r.id for r in rows], np.uint32)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``ids`` as little-endian unsigned 32-bit bytes, ``start`` counted over all documents before."""
    ids = spark.sparkContext.broadcast(_ids_by_rank(spark, path))

    def decode(batches):
        for b in in_slices(batches):
            sizes = b.column("n_tokens").to_numpy()
            found = binary_rows(ids.value[decode_rows(b.column("control"), b.column("data"), sizes)], sizes)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("start"), b.column("n_tokens"), found], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/documents")
    # Starts are counted inside a shard; one row per shard says what lies before it.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    placed = files.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("start"))
    return placed.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
