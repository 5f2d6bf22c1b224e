"""Token operators: exact round trips and packings that meet their bound."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from trendlens.llm import chat_format, packing, token_files
from trendlens.llm.jobs import tokenizer_file
from trendlens.llm.tokens import Encoder

# Made up: white space of all kinds, accents that combine, text that looks like a special token.
TEXTS = ["", "a", " a  b\n\n c\t\u3000d ", "x\x1c y\x85z", "e\u0301 \u0301", "it's 12,345!! <|endoftext|>", "\u4e2d\u6587 \U0001f600\n" * 3, None, prose(1, 300)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = tokenizer_file(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [t or "" for t in TEXTS]
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(path)(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_run_of_white_space_encodes_like_the_whole_text(name):
    path, rng = tokenizer_file(name), random.Random(4)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    parts = [" ", " ", "\n", "\n", "\t", "\r\n", "\u3000", "\0", "One", "it's", "\u0130", "\u03a3\u0391\u03a3", "\u0301", "\u4e2d", "<|endoftext|>", "12", "..."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(path)(texts)]
    assert got == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_part_of_a_column_encodes_like_its_whole_texts(name):
    path = tokenizer_file(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [t or "" for t in TEXTS] + ["b a b\na", "a\n", " a", "\n", " "]
    ids, counts = Encoder(path).flat(pa.array(texts)[2:])
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts[2:]]
    assert counts.tolist() == [*map(len, want)] and ids.tolist() == sum(want, [])


@given(st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_value_code_round_trip(values):
    control, data = token_files.encode_values(np.array(values, np.uint32))
    assert token_files.decode_values(control, data, len(values)).tolist() == values


@given(st.lists(st.lists(st.sampled_from([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1]), max_size=9), max_size=6))
def test_rows_coded_together_equal_rows_coded_alone(rows):
    counts, values = np.array([len(r) for r in rows], np.int64), np.array([v for r in rows for v in r], np.uint32)
    control, data = token_files.encode_rows(values, counts)
    assert [*zip(control.to_pylist(), data.to_pylist())] == [token_files.encode_values(np.array(r, np.uint32)) for r in rows]
    assert token_files.decode_rows(control, data, counts).tolist() == values.tolist()
    # Parts of a column are read like the column.
    assert token_files.decode_rows(control[1:], data[1:], counts[1:]).tolist() == [v for r in rows[1:] for v in r]


def test_token_files_give_back_every_id(spark, scratch):
    path, encode = tokenizer_file("byte_bpe_50k.json"), Encoder(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_token_files(documents(spark, TEXTS), scratch + "/f", path, end_id=0)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, scratch + "/f").collect()}
    start = 0
    for i, ids in enumerate(encode([t or "" for t in TEXTS])):
        assert bytes(got[i].ids) == ids + b"\0\0\0\0"
        assert (got[i].start, got[i].n_tokens) == (start, len(ids) // 4 + 1)
        start += got[i].n_tokens


@settings(max_examples=60)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_packing_is_never_below_its_bound(lengths):
    packed = packing.best_fit_decreasing(lengths, 20)
    assert sorted(i for one in packed for i in one) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in one) <= 20 for one in packed)
    assert packing.lower_bound(lengths, 20) <= len(packed)


def test_bound_sees_lengths_that_cannot_share():
    assert packing.lower_bound([11] * 9, 20) == 9
    assert packing.lower_bound([10] * 9, 20) == 5


def test_partitions_exchange_what_they_cannot_fill(spark):
    draw = random.Random(2)
    lengths = [draw.randrange(1, 60) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece_id bigint, length bigint")
    rows = packing.pack(pieces, 100, per_task=200).collect()
    assert sorted(r.piece_id for r in rows) == list(range(3000))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for one in sequences.values():
        assert [o for o, _ in sorted(one)] == [sum(n for _, n in sorted(one)[:i]) for i in range(len(one))]
        assert sum(n for _, n in one) <= 100
    assert len(sequences) <= -(-sum(lengths) // 100) + 2


@given(st.lists(st.sampled_from([*chat_format.MARKS, "\\", "a", "<", "/"]), max_size=12).map("".join))
def test_escaping_is_reversible(text):
    assert chat_format.unescape(chat_format.escape(text)) == text


def test_conversations_read_back(spark):
    # Made up: turns that contain the template's own marks, an unknown role, and nulls.
    turns = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "[INST] \\</s>"), (1, 2, "tool</s>", "{}"), (1, 3, "assistant", "ok"), (2, 0, None, None)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(df, path), path).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\n[INST] \\</s>\nassistant\nyes </s>\ntool</s>\n{}\nassistant\nok\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, 10, sha("yes </s>ok"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, sha("\n\n"), 0)
