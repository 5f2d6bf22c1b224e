"""Packing documents into training sequences of a fixed length, with certified counts.

Documents are spread over partitions small enough for one task, and each is
packed by best-fit decreasing.  Dual-feasible functions give a lower bound on the
sequences a partition needs.  Where the packing meets the bound it is optimal:
its sequences are settled, but for the loosest one.  Elsewhere only completely
full sequences are settled.  What is left is exchanged between partitions,
several of which join, and packed again; the last round settles everything.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import keyed, stored, texts
from trendlens.llm.tokens import encoder, in_slices

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# Pieces that one task packs at once; a few hundred bytes each.
PIECES_PER_TASK = 100_000


def lower_bound(lengths: list[int], size: int) -> int:
    """A number of sequences that no packing of ``lengths`` can beat.

    For a threshold t, lengths above size - t count as whole sequences, those
    below t as nothing and the rest by their length.  This map is dual feasible:
    lengths that fit together never count as more than one sequence, so the
    rounded-up total is a bound for every t up to half the size.
    """
    count = np.bincount(np.asarray(lengths, np.int64), minlength=size + 1)[:size + 1]
    tokens = np.append(0, np.cumsum(count * np.arange(size + 1)))
    number = np.append(0, np.cumsum(count))
    t = np.arange(size // 2 + 1)
    whole = number[-1] - number[size - t + 1]
    between = tokens[size - t + 1] - tokens[t]
    return int((whole + -(-between // size)).max())


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``; each length goes where the least room remains."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a sequence has room r
    packed: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = size, len(packed)
            packed.append([])
        packed[k].append(i)
        by_room.setdefault(room - n, []).append(k)
        rooms |= 1 << (room - n)
    return packed


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Each document's token ids with ``end_id``, cut into pieces of ``size`` only where longer."""
    def cut(batches):
        encode = encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for b in in_slices(batches):
            found = [
                (doc_id, k, at // 4, len(ids[at:at + 4 * size]) // 4, zlib.crc32(ids[at:at + 4 * size]))
                for doc_id, text in zip(b.column("doc_id").to_pylist(), encode(b.column("text").to_pylist()))
                for ids in [text + end] for k, at in enumerate(range(0, len(ids), 4 * size))
            ]
            columns = zip(*found) if found else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in PIECES.split(", ")])

    return texts(keyed(docs)).select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, size: int, per_task: int = PIECES_PER_TASK, rounds: int = 4) -> DataFrame:
    """Place pieces (any columns with ``length`` from 1 to ``size``) in sequences.

    Adds ``sequence_id`` and ``offset``, the place in the sequence, gapless from
    0.  Null ids and repeated rows are packed like any other piece.  An empty
    table gives an empty result.
    """
    columns = pieces.columns

    def settle(last: bool, round_: int):
        def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].tolist()
            packed = best_fit_decreasing(lengths, size)
            before = group["sequence_id"].nunique() if round_ else len(packed) + 1
            if before < len(packed):  # the exchange did not help, so the old sequences stay
                packed = [*group.reset_index(drop=True).groupby("sequence_id").indices.values()]
            room = [size - sum(lengths[i] for i in one) for one in packed]
            loosest = max(range(len(packed)), key=room.__getitem__)
            certified = len(packed) == lower_bound(lengths, size)
            order, sequence, offset, settled = [], [], [], []
            for k, one in enumerate(packed):
                at = 0
                done = last or room[k] == 0 or certified and k != loosest
                for i in one:
                    order.append(i), sequence.append((round_ << 56) + (int(key[0]) << 24) + k), offset.append(at), settled.append(done)
                    at += lengths[i]
            return group[columns].iloc[order].assign(sequence_id=sequence, offset=offset, settled=settled)
        return run

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint, settled boolean"
    # The first round deals single pieces; later ones move whole sequences, so that none is torn apart for nothing.
    left = pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"))
    n, done = left.count(), []
    for round_ in range(rounds):
        parts = max(1, -(-n // per_task))
        last = round_ == rounds - 1 or parts == 1 and round_ > 0
        part = F.pmod(F.xxhash64("sequence_id", F.lit(round_)), F.lit(parts)).alias("part")
        grouped = left.select(*columns, "sequence_id", part).groupBy("part")
        packed = stored(grouped.applyInPandas(settle(last, round_), schema), "packed")
        done.append(packed.where("settled").drop("settled"))
        left = packed.where("not settled").drop("settled", "offset")
        n = 0 if last else left.count()
        if n == 0:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionAll(more)
    return result


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``size`` tokens.

    Null and empty texts hold the end id alone.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, size), "pieces")
    return pack(pieces, size)
