"""Packing of similar documents into training sequences, along a Hilbert curve.

Each document becomes a hashed token vector, projected to a few dimensions and
placed on a Hilbert curve.  Sorting by curve position puts similar documents
side by side; each partition holds one stretch of the curve and fills sequences
with the documents in that order, cutting them where a sequence is full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuvee.session import stage_table

SEQUENCE_LENGTH = 4096
END_ID = 2
DIMENSIONS = 3
BITS = 16
BUCKETS = 256

# Runs of letters or marks whose token ids a task remembers, and the longest one worth it.
CACHED_RUNS = 250_000
CACHED_LENGTH = 64

# Runs in one line when many are encoded together, and bytes of text that are encoded at once.
LINE_RUNS = 1000
SLICE_BYTES = 4_000_000

LETTERS_THEN_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class WordEncoder:
    """Token ids of whole texts, for tokenizers that split at spaces and drop them.

    A word is encoded once and remembered, which changes no id: a space or line
    break always ends a token, and letters are encoded apart from the punctuation
    after them.  Text that spells a special token is that token.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def splits_words(self) -> bool:
        """Whether the tokenizer drops spaces and encodes each word, and the marks after it, by itself."""
        parts = self._encode(["ab", "cd", ",", "ef", "."])
        whole = "ab  cd,\nef. "
        return bool(self.ends_word.any()) and self._encode([whole])[whole] == b"".join(parts.values())

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        codes = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(c.ids, "<u4").tobytes() for w, c in zip(words, codes)}

    def _encode_runs(self, runs: list[str]) -> dict[str, bytes]:
        """Like ``_encode``, for runs of letters or of marks: many as one line, which takes half the time.

        The line is cut after each token that ends a word.  A tokenizer without such tokens gets each run by itself.
        """
        lines = [" ".join(runs[i:i + LINE_RUNS]) for i in range(0, len(runs), LINE_RUNS)]
        codes = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False) if self.ends_word.any() else []
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(c.ids, "<u4") for c in codes]])
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(runs):
            return self._encode(runs)
        content = ids.tobytes()
        return {run: content[start:end] for run, start, end in zip(runs, [0, *ends], ends)}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each; null is empty."""
        lines = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        places = lines.flatten().dictionary_encode()
        words = places.dictionary
        parts = pc.extract_regex(words, LETTERS_THEN_MARKS)
        whole = words.filter(parts.is_null()).to_pylist()
        letters, marks = (pc.struct_field(parts, name) for name in ("letters", "marks"))
        runs = pa.concat_arrays([pc.coalesce(letters, words), pc.coalesce(marks, "")]).dictionary_encode()
        listed = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.known
        fresh = self._encode([w for w in whole if w not in known])
        fresh |= self._encode_runs([r for r in listed if r not in known and r not in fresh])
        ids = pa.array([known[r] if r in known else fresh[r] for r in listed], pa.binary())
        # Frequent words are met early, so a full memory takes no new ones.
        for run, code in fresh.items():
            if len(known) >= CACHED_RUNS:
                break
            if len(run) <= CACHED_LENGTH:
                known[run] = code
        of_word = pc.binary_join_element_wise(
            ids.take(runs.indices[:len(words)]), ids.take(runs.indices[len(words):]), b"")
        found = of_word.take(places.indices)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(found).to_numpy(), dtype=np.int64))) // 4
        return (np.frombuffer(b"".join([found.buffers()[2] or b""]), "<u4")[:ends[-1]],
                np.diff(ends[np.concatenate(([0], np.cumsum(pc.list_value_length(lines).to_numpy())))]))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers below 2**bits.

    Uses Skilling's transform: undo the excess rotations bit by bit, apply the
    Gray code, then interleave the bits of the dimensions.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn = np.where(axes[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def curve_positions(vectors: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Hilbert key of each hashed count vector: length and direction are separated first."""
    weights = np.sqrt(vectors)
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    projection = np.random.default_rng(7).standard_normal((vectors.shape[1], dimensions))
    # Spreads the projections, which are roughly normal, evenly over 0 to 1.
    spread = 1 / (1 + np.exp(-1.702 * (weights @ projection)))
    return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1))


def token_ids(docs: DataFrame, id_column: str, text: str, tokenizer_file: str, end_id: int,
              on_curve: bool = True) -> DataFrame:
    """(id, key, ids, width): each document's token ids and end, ``width`` bytes an id, and curve position."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has its own: a worker process lives on, and other stages need the memory.
        encoder = WordEncoder(definition.value)
        width = 2 if max(len(encoder.ends_word) - 1, end_id) < 1 << 16 else 4
        for part in (part for batch in batches for part in _slices(batch)):
            ids, sizes = encoder.encode(part["text"])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            keys = np.zeros(len(sizes), np.int64)
            if on_curve:
                bucket = ids * np.uint32(2_654_435_761) >> np.uint32(24)
                row = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)
                keys = curve_positions(np.bincount(row + bucket, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS))
            content, ends = ids.astype(f"<u{width}").tobytes(), (width * np.cumsum(sizes)).tolist()
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(keys), pa.array([content[a:b] for a, b in zip([0, *ends], ends)], pa.binary()),
                 pa.array(np.full(len(sizes), width, np.int32))], ["id", "key", "ids", "width"])
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, key long, ids binary, width int")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about SLICE_BYTES of text."""
    before = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(before)]
    return (batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:]) if end > start)


def _fill(length: int):
    """Cuts one partition's documents, in order, into full sequences."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 33
        open_pieces: list[tuple] = []
        used = 0
        for batch in batches:
            done: list[tuple] = []
            for doc, raw, width in zip(batch["id"], batch["ids"], batch["width"]):
                ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                at = 0
                while at < len(ids):
                    size = min(length - used, len(ids) - at)
                    open_pieces.append((doc, at, size, ids[at:at + size].tobytes(), len(ids), sequence, used))
                    at, used = at + size, used + size
                    if used == length:
                        done += open_pieces
                        open_pieces, used, sequence = [], 0, sequence + 1
            yield _frame(done)
        # What is left is cut at powers of two, which need no padding.
        done, room, filled = [], 0, 0
        for doc, start, size, ids, total, _, _ in open_pieces:
            at = 0
            while at < size:
                if filled == room:
                    room, filled, sequence = 1 << used.bit_length() - 1, 0, sequence + 1
                    used -= room
                part = min(room - filled, size - at)
                done.append((doc, start + at, part, ids[4 * at:4 * (at + part)], total, sequence, filled))
                at, filled = at + part, filled + part
        yield _frame(done)

    return fill


def _frame(pieces: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(pieces, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                   sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack every document, whole, into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), the
    document's ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there.
    A document's tokens are those of its text, then ``end_id``; a null or empty
    text has the end alone.  Sequences are full, except the last of a partition,
    whose lengths are powers of two.  Rows with equal or null ids are packed
    each on their own; other columns are left out.

    The tokenizer must end tokens at spaces.  Token ids are staged, since the
    range sort reads its input twice.
    """
    encoded = stage_table(token_ids(docs, id_column, text, tokenizer_file, end_id), "tokens")
    ordered = encoded.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    kind = ordered.schema["id"].dataType.simpleString()
    return (ordered.select("id", "ids", "width").mapInPandas(_fill(sequence_length), f"id {kind}, {PIECES}")
            .withColumnRenamed("id", id_column))
