"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks are refined over the whole table in rounds of whole-number arithmetic,
so any partitioning gives the same codes.  The nearest entry is found by slicing and
intersecting: for every dimension the entries are sorted by coordinate, and a mask for
each prefix of that order says which entries it holds.  Two masks give the entries
within a radius along one dimension; all dimensions' masks together leave few entries
to compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import stage_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Beyond this, sums of squared distances could leave 64 bits.
LARGEST = 1 << 27
_GRID = "_grid_vector"


class EntrySlices:
    """Finds the entry of one codebook that is nearest to each point (at most 64 entries)."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.prefixes = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.by_widest = order[:, self.widest]

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries within ``radius`` of each point along every dimension."""
        masks = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
        for d in range(points.shape[1]):
            first = np.searchsorted(self.coordinates[:, d], points[:, d] - radius, "left")
            last = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, "right")
            masks &= self.prefixes[last, d] ^ self.prefixes[first, d]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lowest of equally near ones) and its squared distance."""
        # The distance to any entry bounds that of the nearest; a near one makes the ranges short.
        near = np.searchsorted(self.coordinates[:, self.widest], points[:, self.widest])
        trial = self.entries[self.by_widest[np.minimum(near, len(self.entries) - 1)]]
        radius = np.ceil(np.sqrt(((points - trial) ** 2).sum(axis=1))).astype(np.int64) + 1
        masks = self.candidates(points, radius)
        best = np.full(len(points), np.iinfo(np.int64).max)
        chosen = np.zeros(len(points), np.int64)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks >> np.uint64(number) & np.uint64(1))
            distance = ((points[rows] - entry) ** 2).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]] = distance[closer]
            chosen[rows[closer]] = number
        return chosen, best


def _to_grid(scale: int, parts: int):
    """Arrow function from vectors to the bytes of their scaled whole-number components."""

    @F.arrow_udf("binary")
    def to_grid(vectors: pa.Array) -> pa.Array:
        lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
        if len(lengths) > 1 or len(lengths) and lengths[0] % parts:
            raise ValueError(f"vectors need one length, a multiple of {parts}; found {lengths.tolist()}")
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        if len(values) and np.abs(values).max() > LARGEST:
            raise ValueError(f"vector components must lie within {LARGEST // scale} of 0")
        rows = values.astype("<i4").reshape(len(vectors), -1)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return to_grid


def _points(grid: pa.Array, parts: int) -> np.ndarray:
    """(part, row, position) components of an Arrow column of grid vectors."""
    values = np.frombuffer(b"".join(grid.to_pylist()), "<i4").astype(np.int64)
    return values.reshape(len(grid), parts, -1).transpose(1, 0, 2)


def _refine(grid: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [EntrySlices(book) for book in codebooks]
        sums = np.zeros(codebooks.shape, np.int64)
        sizes = np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, points in enumerate(_points(batch.column(0), parts)):
                    chosen, _ = slices[part].nearest(points)
                    np.add.at(sums[part], chosen, points)
                    sizes[part] += np.bincount(chosen, minlength=entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(np.repeat(sizes.ravel(), width))],
            names=["at", "total", "size"])

    exact = "decimal(38,0)"
    totals = (grid.mapInArrow(add_up, "at long, total long, size long").groupBy("at")
              .agg(F.sum(F.col("total").cast(exact)).alias("total"), F.sum("size").alias("size"))
              .where("size > 0").collect())
    refined = codebooks.copy()
    for row in totals:
        refined.flat[row["at"]] = int(row["total"]) // row["size"]
    return refined


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The rows with a usable vector and its code, and the codebooks (part, entry, position).

    Rows whose vector is null or holds null or non-finite components are left out.
    Components are scaled and floored to whole numbers; each codebook starts with that
    part of the vectors with the smallest ids.  The column ``compressed`` (replaced
    where there is one) holds ``code``, two hexadecimal digits a part, and ``error``,
    the summed squared distance.  All other columns stay, but for ``vector``.  Repeated
    rows are coded each on their own.  Without usable rows the codebooks are empty.

    Vectors have one length, a multiple of ``parts``.  The driver holds codebooks only:
    at most 64 entries a part.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & finite)
    rows = stage_table(usable.withColumn(_GRID, _to_grid(scale, parts)(F.col(vector))).drop(vector), "vectors")
    first = rows.select(id_column, _GRID).orderBy(id_column, _GRID).limit(entries).collect()
    result = "code string, error long"
    if not first:
        return rows.withColumn("compressed", F.lit(None).cast(f"struct<{result}>")).drop(_GRID), np.zeros((parts, 0, 0))
    codebooks = _points(pa.array([bytes(r[_GRID]) for r in first]), parts).copy()
    for _ in range(rounds):
        codebooks = _refine(rows.select(_GRID), codebooks)

    @F.arrow_udf(f"struct<{result}>")
    def encode(grid: pa.Array) -> pa.Array:
        found = [EntrySlices(book).nearest(points) for book, points in zip(codebooks, _points(grid, parts))]
        codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
        errors = np.sum([distance for _, distance in found], axis=0)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                                          names=["code", "error"])

    return rows.withColumn("compressed", encode(F.col(_GRID))).drop(_GRID), codebooks
