"""Training sequences that never mix documents.

Each tokenised document, closed by an end token, is cut into pieces whose lengths are powers of two: as many
of the full length as fit, then one for each binary digit of the rest. Every piece is a sequence of its own,
so there is no padding, and sequences of one length form a bucket from which equal-sized batches are drawn.

Words are tokenised once per piece of text, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

TEXT_BYTES = 4 << 20
CACHED_WORDS = 400_000
ENCODED_AT_ONCE = 20_000


class WordTokens:
    """Token ids of words, for tokenizers that fold case, drop blanks and end each run of letters with ``</w>``.

    Keeps the ids of up to ``CACHED_WORDS`` words; when full, it starts again.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.closes = np.zeros(1 + max(self.tokenizer.get_vocab().values()), dtype=bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self):
        self.number: dict[str, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, words: list[str]) -> None:
        """Words of letters only are encoded together: each gives one closing token, its last."""
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        lengths, ids = [self.lengths], [self.ids]
        for i in range(0, len(letters), ENCODED_AT_ONCE):
            part = letters[i : i + ENCODED_AT_ONCE]
            found = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.closes[found]) + 1
            if len(ends) == len(part):
                ids.append(found)
                lengths.append(np.diff(ends, prepend=0))
            else:
                self._encode_each(part, lengths, ids)
        self._encode_each(others, lengths, ids)
        for w in letters + others:
            self.number[w] = len(self.number)
        self.lengths, self.ids = np.concatenate(lengths), np.concatenate(ids)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _encode_each(self, words: list[str], lengths: list, ids: list) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths.append(np.array([len(f) for f in found], np.int64))
        ids.append(np.array([x for f in found for x in f], np.uint32))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each closed by ``end``; offsets of each text in them)."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # a special token is told by its case
            # Neither changes a token, and both leave fewer distinct words.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,!])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.number]
        if new and len(self.number) + len(new) > CACHED_WORDS:
            self.clear()
            new = distinct
        if new:
            self.add(new)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        at = numbers[coded.indices.to_numpy(zero_copy_only=False)] if distinct else np.zeros(0, np.int64)
        lengths = self.lengths[at]
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.starts[at] - before[:-1], lengths) + np.arange(before[-1])] if len(at) else self.ids[:0]
        ends = before[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]
        return np.insert(ids, ends, end), np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length(), -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: the id column, start, length (its bucket), tokens, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file, read by the driver; ``tokens`` holds little-endian
    unsigned 32-bit ids. A null or empty text gives one piece with the end token alone; repeated rows are
    packed as often as they occur.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = StructType([rows.schema[0], *[StructField(n, LongType()) for n in numbers], StructField("tokens", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = WordTokens(model.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            i = 0
            while i < len(batch):
                j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + TEXT_BYTES, "right")))
                part = batch.slice(i, j - i)
                ids, offsets = encoder.encode(part.column(1).fill_null(""), end)
                raw = memoryview(ids.astype("<u4").tobytes())
                owner, columns, tokens = [], {n: [] for n in numbers}, []
                for d in range(len(part)):
                    first, n = int(offsets[d]), int(offsets[d + 1] - offsets[d])
                    start = 0
                    for length in piece_lengths(n, longest):
                        owner.append(d)
                        for name, value in zip(numbers, (start, length, n, sequence, 0)):
                            columns[name].append(value)
                        tokens.append(bytes(raw[4 * (first + start) : 4 * (first + start + length)]))
                        start, sequence = start + length, sequence + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())), *[pa.array(columns[n], pa.int64()) for n in numbers],
                     pa.array(tokens, pa.binary())], names=schema.names)
                i = j

    return rows.mapInArrow(run, schema)
