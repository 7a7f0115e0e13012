"""Fixed-width matrices of token ids, packed best-fit decreasing.

Longer documents are placed first, each where it leaves least room.  A segment
tree over the possible amounts of room finds that row in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.packing import END_ID, SEQUENCE_LENGTH, token_ids

PAD_ID = 0


class Rows:
    """Open rows by the room they have left; a tree node counts the rows below it."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room that is enough, and its room."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], width: int) -> list[int]:
    """Row of each piece; lengths come in decreasing order and are at most the width."""
    open_rows, used, placed = Rows(width), 0, []
    for length in lengths:
        row, room = open_rows.take(length) or (used, width)
        used = max(used, row + 1)
        placed.append(row)
        if room > length:
            open_rows.put(row, room - length)
    return placed


def _pack(width: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = []
        for batch in batches:
            for doc, raw, size in zip(batch["id"], batch["ids"], batch["width"]):
                pieces += [(doc, at // size, raw[at:at + width * size], size) for at in range(0, len(raw), width * size)]
        pieces.sort(key=lambda p: -len(p[2]))
        rows: dict[int, list[tuple]] = {}
        for row, piece in zip(best_fit([len(p[2]) // p[3] for p in pieces], width), pieces):
            rows.setdefault(row, []).append(piece)
        first, out = TaskContext.get().partitionId() << 33, []
        for row in sorted(rows):
            parts = [np.frombuffer(ids, f"<u{size}") for _, _, ids, size in rows[row]]
            lengths = [len(p) for p in parts]
            matrix_row = np.full(width, PAD_ID, "<u4")
            matrix_row[:sum(lengths)] = np.concatenate(parts)
            positions = np.zeros(width, "<u4")
            positions[:sum(lengths)] = np.concatenate([np.arange(n) for n in lengths])
            out.append((first + row, matrix_row.tobytes(), positions.tobytes(), [0, *np.cumsum(lengths).tolist()],
                        [p[0] for p in rows[row]], [p[1] for p in rows[row]]))
            if len(out) == 500:
                yield _frame(out)
                out = []
        yield _frame(out)

    return pack


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["row_id", "ids", "positions", "segment_ends", "docs", "starts"])


def token_matrix(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                 width: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Rows of a token matrix that holds every document whole.

    ``ids`` and ``positions`` are ``width`` little-endian unsigned 32-bit
    numbers; positions start again at each segment.  ``segment_ends`` are the
    cumulative segment lengths from 0, ``docs`` the ids of the segments'
    documents, ``starts`` the tokens of the document before each segment.  A
    document longer than a row is cut, without loss.  A null text is its end
    alone.  Each partition is packed on its own, so nothing is shuffled; a
    partition's ids are held in memory.
    """
    encoded = token_ids(docs, id_column, text, tokenizer_file, end_id, on_curve=False)
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids", "width").mapInPandas(
        _pack(width), f"row_id long, ids binary, positions binary, segment_ends array<long>, docs array<{kind}>, starts array<long>")


def write_token_matrix(docs: DataFrame, tokenizer_file: str, path: str, **options) -> DataFrame:
    """Write the matrix as Parquet files under ``path`` (which must not exist) and read it back."""
    token_matrix(docs, tokenizer_file, **options).write.parquet(path)
    return docs.sparkSession.read.parquet(path).withColumn("n_tokens", F.element_at("segment_ends", -1))
