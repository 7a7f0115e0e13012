"""How the sources of each language differ, and by which terms.

Terms are counted per source and language; smoothed shares of two sources, or of a
source and its whole language, are compared term by term.  The leading terms of a
source come from a dominance skyband: a term beaten by ``k`` others in count within the
source, rarity in the language and byte order can't be among its first ``k``, so
every partition drops such terms before anything is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import stage_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Terms that a task counts before it passes its counts on.
HELD_TERMS = 500_000
# Rows whose skyband is taken at once.
HELD_ROWS = 200_000
# Sources and terms of one block of the comparison of all sources.
BLOCK_SOURCES = 64
BLOCK_TERMS = 4096

SCALE = 1_000_000_000
GROUP = ("lang", "source")

# The same result, stated for DuckDB over a table or view named documents.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_suffix(".sql").read_text()

# Letters in lower case and all bytes of non-ASCII characters; everything else parts words.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, and one row without a term for each group."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in groups.items():
            terms = [None, *occurrences]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *occurrences.values()], pa.int64()),
                 pa.array([0, *map(documents.__getitem__, occurrences)], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])
        groups.clear()

    held = 0
    for batch in batches:
        langs, sources, texts = (column.to_pylist() for column in batch.columns)
        for lang, source, text in zip(langs, sources, texts):
            words = text.translate(_TERM_BYTES).split()
            occurrences, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            held -= len(occurrences)
            occurrences.update(words)
            documents.update(set(words))
            held += len(occurrences)
            if held > HELD_TERMS:
                yield from counts()
                held = 0
    yield from counts()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) of all texts; a null term stands for the group itself."""
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
            .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(n: str, total: str, terms: str) -> F.Column:
    """Share of a term in billionths, smoothed by two occurrences, exact at any count."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(28,0)) * {SCALE}) div cast(greatest({total} + 2 * {terms}, 1) as decimal(28,0))")


def _distance(p, q):
    """Squared difference of two shares over their sum, floored; for columns and arrays."""
    return (p - q) * (p - q) // (p + q)


def skyband(n: np.ndarray, total: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the points that fewer than ``k`` others dominate.

    A point dominates another with no smaller ``n``, no larger ``total`` and an earlier
    ``order``.  Points are met after all that dominate them, so comparing with the
    points kept so far and those of the same block counts enough.
    """
    met = np.lexsort((order, total, -n))
    kept = met[:0]
    for at in range(0, len(met), 512):
        block = met[at:at + 512]
        others = np.concatenate([kept, block])
        above = ((n[others, None] >= n[block]) & (total[others, None] <= total[block])
                 & (order[others, None] < order[block])).sum(axis=0)
        kept = np.concatenate([kept, block[above < k]])
    return kept


def _keep_skyband(k: int):
    """Function that keeps the skyband of each group of a partition."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        order = rows["term"].rank(method="first").to_numpy()
        n, total = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        kept = [at[skyband(n[at], total[at], order[at], k)] for at in rows.groupby(list(GROUP)).indices.values()]
        return rows.iloc[np.concatenate(kept)] if kept else rows

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        fresh = 0
        for batch in batches:
            held.append(batch)
            fresh += len(batch)
            if fresh >= HELD_ROWS:
                held, fresh = [reduce(pd.concat(held))], 0
        if held:
            yield reduce(pd.concat(held))

    return keep


def leading_terms(shares: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms by which each group stands out most from its language."""
    columns = ["lang", "source", "term", "n", "lang_n", "p", "q"]
    rows = shares.where("n > 0 and p > q").select(*columns)
    keep = _keep_skyband(k)
    merged = rows.mapInPandas(keep, rows.schema).repartition(*GROUP).mapInPandas(keep, rows.schema)
    ranked = merged.select(*GROUP, F.col("term").alias("item"),
                           F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Summed distances of the sources of one block of terms.

    Rows without a term list the sources, with the share of a term they lack; terms
    that no source here has are counted by the first slice, which adds all terms once.
    """
    bare = block[block["term"].isna()].drop_duplicates("source")
    sources, base = bare["source"].to_numpy(), bare["p"].to_numpy()
    found = block[block["term"].notna()]
    terms, names = pd.factorize(found["term"])
    shares = np.repeat(base[None, :], len(names), axis=0)
    shares[terms, pd.Index(sources).get_indexer(found["source"])] = found["p"].to_numpy()
    side, all_terms = bare["side"].to_numpy(), int(bare["all_terms"].iloc[0])
    first, second, values = [], [], []
    for i in range(len(sources)):
        # Within one block of sources all are compared, otherwise those of one block with the other's.
        others = np.flatnonzero((side != side[i]) | (block["i"].iloc[0] == block["j"].iloc[0]))
        others = others[others != i]
        lacking = _distance(base[i], base[others])
        total = (_distance(shares[:, i, None], shares[:, others]) - lacking).sum(axis=0) + all_terms * lacking
        first += [sources[i]] * len(others)
        second += sources[others].tolist()
        values += total.tolist()
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": np.array(first, object),
                         "item": np.array(second, object), "value": np.array(values, np.int64)})


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of each source to every other one of its language, over all kept terms.

    Sources and terms are dealt into blocks of bounded size; each pair of source
    blocks is compared slice by slice of the terms.
    """
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.max("terms") / BLOCK_TERMS)).alias("slices"))
    bare = groups.join(sizes, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total", "terms").alias("p"),
        "blocks", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "terms")
    found = shares.where("n > 0").join(sizes, "lang").select(
        "lang", "source", "term", "p", "blocks", F.pmod(F.xxhash64("term"), "slices").alias("slice"),
        F.lit(0).alias("terms"))
    block = F.pmod(F.xxhash64("source"), "blocks")
    rows = bare.unionByName(found).withColumn("side", block).select(
        "lang", "source", "term", "p", "slice", "side",
        F.when(F.col("slice") == 0, F.col("terms")).otherwise(0).alias("all_terms"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = rows.select("*", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    compared = pairs.groupBy("lang", "i", "j", "slice").applyInPandas(
        _compare_block, "lang string, source string, item string, value long")
    total = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return total.withColumn("rank", F.row_number().over(order))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has the other sources of the language, part ``term`` the ``top`` terms
    that a source uses more than its language does.  Terms are runs of letters and
    non-ASCII characters in at least ``min_documents`` documents of the language.  A
    null lang, source or text is read as empty.  A source without kept terms is compared
    like any other; in a language without any, all distances are 0.  Repeated rows count
    each; an empty table gives no rows.  Other columns are not read.
    """
    counts = stage_table(count_terms(docs), "term-counts")
    per_lang = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    kept = stage_table(counts.join(per_lang.select("lang", "term", "lang_n"), ["lang", "term"]), "kept-terms")
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = stage_table(
        counts.where("term is null").select(*GROUP).join(totals, [*GROUP], "left").join(langs, "lang", "left")
        .select(*GROUP, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]), "groups")
    shares = kept.join(groups, [*GROUP]).select(
        *GROUP, "term", "n", "lang_n", _share("n", "total", "terms").alias("p"),
        _share("lang_n", "lang_total", "terms").alias("q"))
    parts = [rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
             for part, rows in (("pair", source_distances(shares, groups)), ("term", leading_terms(shares, top)))]
    return parts[0].unionByName(parts[1])
