"""Chat conversations as token sequences with a loss mask.

Every text is encoded by itself and framed with reserved ids that no text can
produce, so a turn's tokens never depend on its neighbours.  Control strings
inside texts are escaped with a backslash, which reading back removes, so the
written-out form is as unambiguous as the tokens.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.tokens import encoder, in_slices

# The template's marks; their ids follow the tokenizer's own in this order.
MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "[/TURN]")
# Opening and closing mark of the known roles.  Any other role is written out between its own marks.
FRAMES = {"assistant": ("<s>", "</s>"), "user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>")}
_MARK = "|".join(map(re.escape, MARKS))
_escape, _unescape = re.compile(rf"(\\*)({_MARK})"), re.compile(rf"\\(\\*)({_MARK})")

FORMATTED = "conv_id bigint, n bigint, ids array<int>, loss array<boolean>"
READ = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return _escape.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _unescape.sub(r"\1\2", text)


def loss_mask(ids: np.ndarray, first_mark: int) -> np.ndarray:
    """Tokens after an opened assistant frame, its closing mark included, by prefix sums over the marks."""
    start, end = ids == first_mark + MARKS.index("<s>"), ids == first_mark + MARKS.index("</s>")
    return (np.cumsum(start) - start - np.cumsum(end) + end) > 0


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per turn, in order: (conv_id, n, ids, loss); a conversation is the sequence of its rows.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows stay.  Null roles and texts count as empty, and rows without a
    ``conv_id`` form one conversation.  Turns pass through a task one after the
    other, so a very long conversation needs no more memory than a short one.
    """
    def assemble(batches):
        encode = encoder(tokenizer_file)
        first = encode.tokenizer.get_vocab_size()
        mark = {m: np.array([first + i], "<u4") for i, m in enumerate(MARKS)}
        conversation, n = None, 0
        for b in in_slices(batches):
            roles, texts = b.column("role").to_pylist(), b.column("text").to_pylist()
            others = encode([escape(r) for r in roles])
            found, numbers = [], []
            for conv_id, role, name, text in zip(b.column("conv_id").to_pylist(), roles, others, encode([escape(t) for t in texts])):
                n = n + 1 if conv_id == conversation else 0
                conversation = conv_id
                numbers.append(n)
                text = np.frombuffer(text, "<u4")
                start, end = FRAMES.get(role, (None, None))
                found.append(np.concatenate(
                    [mark[start], text, mark[end]] if start else
                    [mark["[ROLE]"], np.frombuffer(name, "<u4"), mark["[/ROLE]"], text, mark["[/TURN]"]]))
            ends = pa.array(np.append(0, np.cumsum([len(x) for x in found])), pa.int32())
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).astype(np.int32)))
            loss = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([loss_mask(x, first) for x in found])))
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), pa.array(numbers, pa.int64()), ids, loss], ["conv_id", "n", "ids", "loss"])

    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(assemble, FORMATTED)


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Summary of each formatted conversation, from its tokens and mask alone.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` are over the text under the loss mask;
    ``formatted_chars`` is the length of the written-out form.
    """
    def parse(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        first = tokenizer.get_vocab_size()
        role_of = {start: role for role, (start, _) in FRAMES.items()}
        state = None  # of the conversation being read: id, turns, digests, sums

        def summary():
            conv_id, n, turns, loss_chars, loss, chars = state
            return conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for b in in_slices(batches):
            done = []
            for conv_id, ids, loss in zip(b.column("conv_id").to_pylist(), b.column("ids"), b.column("loss")):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                at = np.flatnonzero(ids >= first)
                marks = [MARKS[i] for i in ids[at] - first]
                # Between two marks stands one text.
                written = tokenizer.decode_batch([ids[a + 1:z].tolist() for a, z in zip(at, at[1:])], skip_special_tokens=False)
                plain = [unescape(x) for x in written]
                role = role_of.get(marks[0], plain[0])
                learned = plain[-1] if loss[at[-2] + 1:at[-1] + 1].any() else ""
                if state is None or state[0] != conv_id:
                    if state is not None:
                        done.append(summary())
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{plain[-1]}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += sum(map(len, marks)) + sum(map(len, written))
            if done:
                yield rows(done)
        if state is not None:
            yield rows([summary()])

    def rows(found):
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], [c.split()[0] for c in READ.split(", ")])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "n").mapInArrow(parse, READ)
