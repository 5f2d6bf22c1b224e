"""Encoding texts with a public tokenizer file inside Spark tasks."""

from __future__ import annotations

import re
import sys
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space.  A tokenizer's words never run from a character outside this set into it.
_RARE_WHITE = "\t\x0b-\r\x85\xa0  -     　"
_WHITE = " \n" + _RARE_WHITE


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Texts are cut where white space follows another character, which is always
    a word boundary for the tokenizer, and each distinct piece is encoded once.
    The result equals encoding the text in one go; ``max_pieces`` only bounds
    the memory that remembered pieces take.

    A remembered piece has a key: a word behind a blank goes by the word, a piece
    that starts with a line feed by itself, and any other by a blank and its text.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        self.pieces = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+").findall
        # A longer run of white space is one token but for its last character, so it isn't cut at blanks.
        self.uneven = f"[{_RARE_WHITE}]|[ \n]{{2}}(?:[ \n]|\\z)"
        # Bytes of text behind each token: byte-level vocabularies write one character a byte.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token.removesuffix(suffix))
        self.keeps_blanks = self.token_bytes[np.frombuffer(self._ids([" a"])[0], "<u4")].sum() == 2

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str]:
        """The keys of a text's pieces."""
        return [p[1:] if p[0] == " " and p[1:].isalnum() else " " + p for p in self.pieces(text)]

    def _learn(self, new: list[str], batch: int = 200) -> None:
        """Remember the ids of new pieces."""
        words = [k for k in new if k and k[0] not in " \n"]
        lines = [k for k in new if k[:1] == "\n" and k != "\n"]
        alone = [k for k in new if not k or k[0] == " " or k == "\n"]
        for keys, before in ((words, " "), (lines, "")):
            for at in range(0, len(keys), batch):
                some = keys[at:at + batch]
                if not self._learn_together(some, before + before.join(some)):
                    self.known.update(zip(some, self._ids([before + k for k in some])))
        for at in range(0, len(alone), batch):
            some = alone[at:at + batch]
            self.known.update(zip(some, self._ids([k[1:] if k[:1] == " " else k or " " for k in some])))

    def _learn_together(self, keys: list[str], text: str) -> bool:
        """Encode pieces as one text and deal out its tokens by the bytes they stand for.

        Each piece starts with the only white space in it.  False if the bytes don't
        add up, as with a vocabulary that isn't one of bytes.
        """
        ids = self._ids([text])[0]
        tokens = np.frombuffer(ids, "<u4")
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        raw = np.frombuffer(text.encode(), np.uint8)
        starts = np.flatnonzero((raw == 32) | (raw == 10))
        if len(starts) != len(keys):
            return False
        wanted = np.append(starts[1:], len(raw)) - (0 if self.keeps_blanks else np.arange(1, len(keys) + 1))
        reached = np.cumsum(self.token_bytes[tokens])
        if not len(reached) or reached[-1] != wanted[-1]:
            return False
        ends = np.searchsorted(reached, wanted)
        if (reached[ends] != wanted).any():
            return False
        start = 0
        for key, end in zip(keys, (4 * ends + 4).tolist()):
            self.known[key] = ids[start:end]
            start = end
        return True

    def flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a string column, one text's after the other's, and how many each has."""
        if len(self.known) > self.max_pieces:
            self.known.clear()
        # Most texts can be cut at plain blanks, all at once; only distinct pieces are looked up.
        uneven = pc.match_substring_regex(texts, self.uneven)
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(uneven, "", texts), "\n", " \n"), " ")
        ends = cut.offsets.to_numpy()
        pieces = cut.flatten().dictionary_encode()
        # No key has a blank inside, and cutting one long string is the fastest way to get them all.
        keys = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary), " ")[0].as_py().split(" ")
        places = pieces.indices.to_numpy().copy()
        # No blank stands before the first piece of a text.  The other texts are cut one by one and stand there whole.
        first = [[" " + keys[place]] for place in places[ends[:-1]].tolist()]
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            first[i] = self._cut(texts[i].as_py())
        found = [*map(self.known.get, keys)]
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([*{keys[i] for i in new}.union(*first).difference(self.known)])
        get = self.known.__getitem__
        for i in new:
            found[i] = get(keys[i])
        found = pa.array(found + [b"".join(map(get, some)) for some in first], pa.large_binary())
        places[ends[:-1]] = len(keys) + np.arange(len(first))
        ids, sizes = flat_rows(found.take(pa.array(places)), np.dtype("<u4"))
        return ids, np.diff(np.append(0, np.cumsum(sizes))[ends])

    def __call__(self, texts: list[str]) -> list[bytes]:
        ids, counts = self.flat(pa.array(texts, pa.string()))
        return binary_rows(ids, counts).to_pylist()


def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this Python worker for a file; the tasks a worker runs one after another share it."""
    kept = vars(sys.modules.setdefault("trendlens_worker_encoders", ModuleType("trendlens_worker_encoders")))
    if tokenizer_file not in kept:
        kept[tokenizer_file] = Encoder(tokenizer_file)
    return kept[tokenizer_file]


def in_slices(batches, rows: int = 256):
    """Arrow batches cut so small that one slice of texts and its tokens fit in memory with ease."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column with the bytes of ``counts`` values in each row."""
    ends = np.append(0, np.cumsum(counts, dtype=np.int64)) * values.itemsize
    rows = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])
    return rows.cast(pa.binary())


def flat_rows(column: pa.Array, kind: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a binary column without nulls, and how many each row has."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(kind)
    return values, np.diff(ends) // values.itemsize
