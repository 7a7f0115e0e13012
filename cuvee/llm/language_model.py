"""Log-probabilities of texts under a probabilistic suffix tree over words.

The tree predicts the next word from contexts of variable length.  A kept context
grows by one earlier word as long as the longer one occurs again and predicts
differently enough from the shorter one, so its depth follows the texts.  Its
counts are discounted and smoothed with the shorter context's prediction, and a
word is scored from the longest kept context that the text ends with there.

The tree is a table of runs of words.  The logarithm of a prediction is a sum with
one term for each run that ends at the word or before it, so a text's score is the
sum of the terms of all its runs: a join by run.  Only the most frequent runs are
also looked up in memory, which spares the join most of its rows.

Words are cut at ASCII white space and A-Z is lower-cased.  Words and runs are told
apart by 64-bit hashes.  All words that training has not seen are one event.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.session import StageArea, stage_table

# Occurrences from which a context is tried and a continuation listed.
MIN_COUNT = 2
DISCOUNT = 0.75

# Symbols for the start and the end of a text.
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

# The most frequent runs are looked up in memory, all others by a join.
FREQUENT_RUNS = 1_000_000

# Most bits, as a power of two, of a filter that tells which runs are surely not in a table.
FILTER_BITS = 28

# Bytes of text that are hashed and counted at once, and cut into words at once.
SLICE_BYTES = 6_000_000
BLOCK_BYTES = 1 << 20

# Bytes of text for which one group of runs is merged by itself.
GROUP_BYTES = 6_000_000

PARTS = "struct<n_tokens:long,known:long,base:double,score:double,rare:array<long>>"

SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes; different codes stay different."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


BASE = 0x9E3779B97F4A7C13
BYTE_CODES = _mix(_mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


@cache
def _powers(base: int, power: int) -> np.ndarray:
    """The first 2 ** power powers of a number, modulo 2 ** 64."""
    factors = np.full(1 << power, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _words(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash: a polynomial of its bytes, from running sums over the text."""
    starts, codes, begin = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while begin < len(content):
        gap = SPACE.search(content, begin + BLOCK_BYTES)
        end = gap.end() if gap else len(content)
        block = np.frombuffer(content, np.uint8, end - begin, begin)
        edges = np.flatnonzero(np.diff(~IS_SPACE[block], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        power = len(block).bit_length()
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_CODES[block] * _powers(BASE, power)[:len(block)], out=sums[1:])
        starts.append(first + begin)
        codes.append(_mix((sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), power)[first]))
        begin = end
    return np.concatenate(starts), np.concatenate(codes)


def _symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of one text after the other, each between START and END, and the number of symbols of each."""
    starts, words = _words(b" ".join(texts).lower())
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(starts, bounds))
    sizes = n_words + 2
    ends = np.cumsum(sizes)
    codes = np.empty(ends[-1], np.uint64)
    codes[np.arange(len(words)) + 2 * np.repeat(np.arange(len(texts)), n_words) + 1] = words
    codes[ends - sizes], codes[ends - 1] = START, END
    return codes, sizes


def slices(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The symbols of all texts (see ``_symbols``), a slice of texts at a time."""
    some, length = [], 0
    for text in texts:
        some.append(text or b"")
        length += len(some[-1]) + 1
        if length > SLICE_BYTES:
            yield _symbols(some)
            some, length = [], 0
    if some:
        yield _symbols(some)


def runs(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size from 1: a hash of the run that starts at each place, and whether it is within one text."""
    keys, within = codes, np.ones(len(codes), bool)
    yield keys.astype(np.int64), within
    for size in range(2, longest + 1):
        within = within[:-1] & (codes[size - 2:-1] != END)
        keys = _mix(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:])
        yield keys.astype(np.int64), within


def key_filter(table: DataFrame, key: str = "key") -> np.ndarray:
    """At least eight bits for each key of a table, up to the greatest size; see ``maybe_in``."""
    power = min(max((8 * table.count()).bit_length(), 15), FILTER_BITS)
    slot = F.col(key).bitwiseAND(F.lit((1 << power) - 1))
    rows = (table.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(32767)).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((1 << power - 15, 4096), np.uint8)
    for row in rows:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def maybe_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key is surely not in the filter's table."""
    slot = keys & (8 * len(bits) - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each value of sorted keys stands first."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new)


def _count_runs(texts: DataFrame, groups: int, size: int, least: int = 1, listed=None, kept=None) -> DataFrame:
    """(key, context, suffix, n): runs of a size, with the runs that lack their last and their first word.

    Runs that occur less than ``least`` times are left out.  A run can only occur
    again if both shorter ones do (``listed``).  It is of use if what lies between
    its first and last word, or follows its second, is a kept context (``kept``).
    Each slice of texts sends its runs packed, by ranges of their hashes; a range
    is merged in one piece, and their number (``groups``) grows with the texts.
    """
    bounds = np.array([(i << 64) // groups - (1 << 63) for i in range(1, groups)], np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, _ in slices(text for batch in batches for text in batch["text"]):
            found = list(runs(codes, size))
            keys, within = found[-1]
            shorter = found[-2][0] if size > 1 else keys
            if listed is not None:
                again = maybe_in(listed.value, shorter)
                within = within & again[:-1] & again[1:]
            if kept is not None:
                use = maybe_in(kept.value, found[-3][0])
                within = within & (use[1:-1] | use[2:])
            at = np.flatnonzero(within)
            at = at[np.argsort(keys[at])]
            first = _firsts(keys[at])
            n, at = np.diff(first, append=len(at)), at[first]
            table = np.stack((keys[at], shorter[at], shorter[at + (size > 1)], n))
            pieces = np.split(table, np.searchsorted(table[0], bounds), axis=1)
            yield pd.DataFrame([(i, piece.tobytes()) for i, piece in enumerate(pieces) if piece.size],
                               columns=["range", "runs"])

    def merge(packed: pd.DataFrame) -> pd.DataFrame:
        table = np.concatenate([np.frombuffer(piece, np.int64).reshape(4, -1) for piece in packed["runs"]], axis=1)
        table = table[:, np.argsort(table[0])]
        first = _firsts(table[0])
        n = np.add.reduceat(table[3], first)
        first, n = first[n >= least], n[n >= least]
        return pd.DataFrame({"key": table[0, first], "context": table[1, first], "suffix": table[2, first], "n": n})

    return (texts.mapInPandas(count, "range int, runs binary").groupBy("range")
            .applyInPandas(merge, "key long, context long, suffix long, n long"))


def _grow(texts: DataFrame, groups: int, words: DataFrame, stages: StageArea) -> list[DataFrame]:
    """(key, n, score): the terms of all runs of two and more words and of all contexts, a table for each length.

    A context passes if the log-likelihood that it adds to what follows it in the
    training texts exceeds the number of its listed continuations, which is what
    chance alone can add.
    """
    sc = texts.sparkSession.sparkContext
    counts, shorter, kept, terms = words.where(F.col("n") >= MIN_COUNT), words, None, []
    while True:
        size = len(terms) + 2
        listed = sc.broadcast(key_filter(counts))
        grams = stages.stage(_count_runs(texts, groups, size, MIN_COUNT, listed, kept), f"runs-{size}")
        for used in filter(None, (listed, kept)):
            used.destroy()
        tried = (grams.groupBy("context").agg(F.sum("n").alias("followed"), F.count(F.lit(1)).alias("size"))
                 .join(counts.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
                 .withColumn("left", 1 - (F.col("followed") - DISCOUNT * F.col("size")) / F.col("total")))
        share = (F.col("n") - DISCOUNT) / F.col("total")
        fitted = stages.stage(
            grams.join(tried.select("context", "total", "left"), "context")
            .join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("q")), "suffix")
            .select("key", "context", "n", "total", "left", "q", (share + F.col("left") * F.col("q")).alias("p")),
            f"fitted-{size}")
        contexts = (fitted.groupBy("context", "total", "left")
                    .agg(F.sum(F.col("n") * F.log(F.col("p") / F.col("q"))).alias("gain"), F.sum("n").alias("followed"),
                         F.count(F.lit(1)).alias("size"))
                    .where(F.col("gain") + (F.col("total") - F.col("followed")) * F.log("left") > F.col("size")))
        contexts = stages.stage(contexts.select("context", "total", "left"), f"contexts-{size}")
        stages.release(f"runs-{size - 1}")
        if contexts.isEmpty():
            return terms
        shorter = fitted.join(contexts.select("context"), "context", "left_semi")
        terms.append(shorter.select("key", "n", F.log10(F.col("p") / (F.col("q") * F.col("left"))).alias("score"))
                     .union(contexts.select("context", "total", F.log10("left"))))
        counts, kept = grams, sc.broadcast(key_filter(contexts, "context"))


def _most_frequent(table: DataFrame) -> pd.DataFrame:
    """At most FREQUENT_RUNS rows with the highest counts, by key."""
    level = F.floor(F.log2("n") * 8)
    cut, rows = None, 0
    for row in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        rows += row["count"]
        if rows > FREQUENT_RUNS:
            break
        cut = row["level"]
    return table.where(F.lit(False) if cut is None else level >= cut).drop("n").toPandas().sort_values("key")


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``learn`` holds.

    Returns the columns of ``docs`` but the text, and ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one word counts) and ``score`` (log10 probability
    under the tree); columns of these names are replaced.  Tokens are a text's
    words and its end.  A null text is empty: it has its end only.  Where
    ``learn`` is null the row is not learnt from.
    """
    sc = docs.sparkSession.sparkContext
    content = F.col(text).cast("binary")
    learnt = docs.where(F.coalesce(learn, F.lit(False))).select(content.alias("text"))
    n_bytes = learnt.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + n_bytes // GROUP_BYTES
    stages = StageArea(docs.sparkSession)
    words = stages.stage(_count_runs(learnt, groups, 1).select("key", "n"), "words")
    is_token = F.col("key") != int(START)
    tokens, distinct = words.where(is_token).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # What a token scores that training has not seen; the terms of known ones are added to it.
    unseen = (DISCOUNT * distinct + 1) / (tokens + 1)
    base_unseen = -float(np.log10(tokens + distinct + 1))

    words = words.withColumn("p", (F.col("n") - DISCOUNT) / float(tokens + 1))
    single = words.where(is_token).select("key", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"),
                                          F.log10(F.col("p") / unseen).alias("score"))
    longer = [t.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "score")
              for t in _grow(learnt, groups, words, stages)]
    longest = len(longer) + 1
    terms = stage_table(reduce(DataFrame.union, longer, single).groupBy("key").agg(
        F.max("n").alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base"),
        F.sum("score").alias("score")), "terms")
    stages.release_all()
    top = _most_frequent(terms)
    frequent = sc.broadcast((top["key"].to_numpy(np.int64), top[["known", "base", "score"]].to_numpy(np.float64)))
    listed = sc.broadcast(key_filter(terms))

    @F.pandas_udf(PARTS)
    def parts(contents: pd.Series) -> pd.DataFrame:
        keys, values = frequent.value
        rows = []
        for codes, sizes in slices(contents):
            of_text = np.repeat(np.arange(len(sizes)), sizes)
            sums, rare, owners = np.zeros((3, len(sizes))), [], []
            for found, within in runs(codes, longest):
                at = np.flatnonzero(within & maybe_in(listed.value, found))
                found, owner = found[at], of_text[at]
                # Looking up sorted keys reads the table in order, which is several times faster.
                order = np.argsort(found)
                found, owner = found[order], owner[order]
                place = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                held = keys[place] == found if len(keys) else np.zeros(len(found), bool)
                for i in range(3):
                    sums[i] += np.bincount(owner[held], values[place[held], i], len(sizes))
                rare.append(found[~held])
                owners.append(owner[~held])
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(1, len(sizes)))
            rows.append(pd.DataFrame({"n_tokens": sizes - 1, "known": sums[0].astype(np.int64), "base": sums[1],
                                      "score": sums[2], "rare": np.split(np.concatenate(rare)[order], ends)}))
        return pd.concat(rows, ignore_index=True)

    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c != text and c not in results]
    # The row number ties a text to its rare runs; staging keeps it fixed.
    scored = stage_table(docs.select(*kept, parts(content).alias("_p"))
                         .withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("_row", F.explode("_p.rare").alias("key")).join(terms, "key").groupBy("_row")
            .agg(F.sum("known").alias("_known"), F.sum("base").alias("_base"), F.sum("score").alias("_score")))

    def both(part: str, unknown: float = 0) -> Column:
        return F.col(f"_p.{part}") + F.coalesce(F.col(f"_{part}"), F.lit(0)) + F.col("_p.n_tokens") * F.lit(unknown)

    return scored.join(rare, "_row", "left").select(
        *kept, F.col("_p.n_tokens").alias("n_tokens"), both("known").alias("n_known"),
        F.lit(int(tokens)).cast(T.LongType()).alias("train_tokens"), both("base", base_unseen).alias("base_score"),
        both("score", float(np.log10(unseen))).alias("score"))
