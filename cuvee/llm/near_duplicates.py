"""Near-duplicate documents by a Jaccard join on word n-grams.

The join uses prefixes of token combinations.  The n-grams (tokens) of every
document are put in one global order.  Two sets whose Jaccard similarity
reaches the threshold differ in few tokens, so a short prefix of either must
share something: one token of the rare class, or a pair of tokens of the same
frequent class.  Prefixes are extended until that is certain, their single
tokens and pairs are the join keys, and the full sets of every candidate pair
are then compared exactly.

Only document classes are returned, never all pairs: equal sets are one vertex,
a key's members are first compared with one leader, and only members that are
still in different classes are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.language_model import key_filter, maybe_in
from cuvee.operators.clusters import connected_components
from cuvee.operators.dedup import first_per_key
from cuvee.session import StageArea, stage_table

# Tokens in at least this many different sets are joined as pairs.
FREQUENT = 64

# A frequent class holds about this many tokens of a prefix.
CLASS_TOKENS = 4

CACHED_WORDS = 250_000

# Sets, or join keys of so many sets, that a task holds as Python objects at once.
PART_SETS = 500


class Shingler:
    """64-bit hashes of a text's word n-grams; words are cut at ASCII white space, A-Z lower-cased."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.known: dict[bytes, int] = {}

    def _code(self, word: bytes) -> int:
        code = self.known[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def tokens(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct hashes; a text of fewer words than the width is one n-gram."""
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        codes = np.fromiter((known[w] if w in known else self._code(w) for w in words), np.uint64, len(words))
        width = min(self.width, len(codes))
        total = np.full(len(codes) - width + 1, width, np.uint64)
        for i in range(width):
            total = (total ^ codes[i:len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return np.unique(total)


def spare(size, percent: int):
    """Most tokens a set of this size can have that a similar set lacks."""
    return size * (100 - percent) // 100


def _sets(texts: DataFrame, width: int, percent: int, whole: bool) -> DataFrame:
    """Each row's number of tokens, the hash of its set, and all tokens or the first ones in hash order."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            for at in range(0, len(batch), PART_SETS):
                part = batch.iloc[at:at + PART_SETS]
                sets = [shingler.tokens(t) for t in part["text"]]
                yield pd.DataFrame({
                    "id": part["id"], "text_key": part["text_key"], "size": [len(s) for s in sets],
                    "node": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).astype(np.int64),
                    "tokens": [(s if whole else s[:spare(len(s), percent) * 3 // 2 + 8]).astype(np.int64)
                               for s in sets]})
        # The worker process lives on, and later stages need the memory.
        pa.default_memory_pool().release_unused()

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.select("id", "text_key", F.col("text").cast("binary").alias("text"))
            .mapInPandas(build, f"id {kind}, text_key long, size long, node long, tokens array<long>"))


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """(node, own): sets that lack few enough of their listed tokens to have a partner.

    ``own`` counts the listed tokens that no other set has.  Copies of a set
    count as one, without being brought together.
    """
    own = (sets.select("node", F.explode("tokens").alias("token")).groupBy("token")
           .agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
           .groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    nodes = sets.where("size > 0").groupBy("node").agg(F.first("size").alias("size"), F.min("text_key").alias("text_key"))
    return (nodes.join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
            .where(F.col("own") <= F.floor(F.col("size") * (100 - percent) / 100)))


def _join_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, with, node, size, own, before): single rare tokens and pairs of frequent ones from each prefix.

    ``before`` is how many tokens a similar set must lack to share no earlier key.
    """
    listed = sets.select("node", F.explode("tokens").alias("token"))
    counts = listed.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = (listed.join(counts, "token").groupBy("node")
              .agg(F.collect_list(F.when(F.col("n") < FREQUENT, F.col("token"))).alias("rare"),
                   F.collect_list(F.when(F.col("n") >= FREQUENT, F.col("token"))).alias("often")))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch.iloc[at:at + PART_SETS] for batch in batches for at in range(0, len(batch), PART_SETS)):
            rows = []
            for node, size, own, rare, often in part[["node", "size", "own", "rare", "often"]].itertuples(index=False):
                needed = spare(size, percent) - own + 1
                rows += [(token, 0, node, size, own, own + i) for i, token in enumerate(np.sort(rare)[:needed].tolist())]
                if len(rare) < needed:
                    pairs = frequent_pairs(np.sort(often).tolist(), size, needed - len(rare), percent)
                    rows += [(one, two, node, size, own, own + len(rare) + covered) for one, two, covered in pairs]
            yield pd.DataFrame(rows, columns=["key", "with", "node", "size", "own", "before"])

    return (shared.join(sets.select("node", "size", "own"), "node")
            .mapInPandas(keys, "key long, with long, node long, size long, own long, before long"))


def frequent_pairs(tokens: list[int], size: int, missing: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of frequent tokens that a similar set must share one of, and how much came before.

    Tokens are dealt into classes by their hash; the more tokens a set may
    lack, the more classes.  A class with c prefix tokens costs a similar set
    c - 1 missing tokens before they share no pair of it, so the prefix grows
    until those add up to ``missing``.  Similar sets may differ in size and so
    in their number of classes: a set gives its pairs for each number that a
    similar one can have.
    """
    low, high = size * percent // 100, size * 100 // percent + 1
    for level in range(_level(low, percent), _level(high, percent) + 1):
        count = 1 << level
        classes: dict[int, list[int]] = {}
        covered = 0
        for token in tokens:
            members = classes.setdefault((token >> 7) % count, [])
            for other in members:
                yield other, token ^ (level + 1), covered
            covered += bool(members)
            members.append(token)
            if covered >= missing:
                break


def _level(size: int, percent: int) -> int:
    return (max(1, spare(size, percent) // CLASS_TOKENS)).bit_length() - 1


def _can_link(a: str, b: str, percent: int, lacking: str = "own") -> str:
    """Whether two sets can be similar, by their sizes and the tokens that the other lacks at least."""
    return (f"(100 + {percent}) * least({a}.size - {a}.{lacking}, {b}.size - {b}.{lacking})"
            f" >= {percent} * ({a}.size + {b}.size)")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    one = sets.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"))
    two = sets.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(one, "a").join(two, "b")
            .where((100 + percent) * common >= percent * (F.size("a_tokens") + F.size("b_tokens")))
            .select("a", "b"))


def _linked_texts(docs: DataFrame, id_column: str, text: str, width: int, percent: int) -> DataFrame:
    """(id, text_key, size, component) of every document; texts without words are in no component with others."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    stages = StageArea(docs.sparkSession)
    heads = stages.stage(_sets(texts, width, percent, whole=False), "heads")
    partners = stages.stage(_with_partners(heads, percent).select("text_key"), "partners")
    rows = stages.stage(heads.select("id", "text_key", "size", "node"), "rows")
    stages.release("heads")
    listed = docs.sparkSession.sparkContext.broadcast(key_filter(partners, "text_key"))

    @F.pandas_udf("boolean")
    def may_have_partner(keys: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(listed.value, keys.to_numpy()))

    # One shuffle drops the copies and finds the texts with possible partners; most others are left out before it.
    chosen = texts.where(may_have_partner("text_key")).dropDuplicates(["text_key"]).join(partners, "text_key", "left_semi")
    sets = stages.stage(_sets(chosen, width, percent, whole=True).drop("id"), "sets")
    own = stages.stage(_with_partners(sets, percent).select("node", "own"), "own")
    sets = sets.join(own, "node")
    keys = stages.stage(_join_keys(sets, percent), "keys")

    # Compare the members of each key with the one that has fewest tokens of its own.
    leaders = (keys.groupBy("key", "with")
               .agg(F.min(F.struct("own", "node", "size")).alias("l"), F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("key", "with", "l.*"))
    pairs = (keys.alias("k").join(leaders.alias("l"), ["key", "with"])
             .where("k.node != l.node").where(_can_link("k", "l", percent))
             .select(F.greatest("k.node", "l.node").alias("a"), F.least("k.node", "l.node").alias("b")).distinct())
    links = stages.stage(_verify(pairs, sets, percent), "links")
    classes = connected_components(links)

    # Then compare those members with each other that are still apart.  Two sets of known sizes
    # must share a key from the beginnings of their prefixes that those sizes allow.
    apart = (keys.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    split = (apart.groupBy("key", "with").agg(F.min("component").alias("c1"), F.max("component").alias("c2"))
             .where("c1 != c2").select("key", "with"))
    apart = stages.stage(apart.join(split, ["key", "with"], "left_semi"), "apart")
    rest = (apart.alias("k").join(apart.alias("l"), ["key", "with"])
            .where("k.node > l.node and k.component != l.component").where(_can_link("k", "l", percent, "before"))
            .select(F.col("k.node").alias("a"), F.col("l.node").alias("b")).distinct())
    more = stages.stage(_verify(rest, sets, percent), "more-links")
    if not more.isEmpty():
        classes = connected_components(links.union(more))

    found = stage_table(rows.join(classes, "node", "left")
                        .select("id", "text_key", "size", F.coalesce("component", "node").alias("component")), "classes")
    stages.release_all()
    return found


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                           width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, number of distinct n-grams, and class.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word n-grams is at least ``percent`` / 100; a class is everything
    reachable by links, named by its smallest id.  A text with fewer words is
    one n-gram; null texts and texts without words have none and are classes of
    their own.  Rows with equal ids are kept apart; a null id names a class only
    where no other id does.  Other columns of ``docs`` are left out.

    Sets are told apart by 64-bit hashes.
    """
    found = _linked_texts(docs, id_column, text, width, percent)
    names = found.where("size > 0").groupBy("component").agg(F.min("id").alias("first"))
    named = (found.join(names, (found["component"] == names["component"]) & (found["size"] > 0), "left")
             .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                     F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id")))
    return named


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """Keep exactly one row of each class of ``near_duplicate_classes``, with all its columns.

    It is the one with the smallest id; a row with a null id is kept only where no
    other id is.  An id that stands with several texts loses only those that are
    duplicates.  Rows whose texts have no words all stay.
    """
    found = _linked_texts(docs, id_column, text, width, percent).where("size > 0")
    rows = stage_table(found.groupBy("component", "id", "text_key").agg(F.count(F.lit(1)).alias("copies")), "members")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    members = rows.join(first, "component").select(
        F.col("id").alias("_member_id"), F.col("text_key").alias("_member_text"), (F.col("copies") > 1).alias("_repeated"),
        order.eqNullSafe(F.col("first")).alias("_first"))
    same = F.col(id_column).eqNullSafe(F.col("_member_id")) & (F.xxhash64(text) == F.col("_member_text"))
    kept = docs.join(members.where("_repeated or not _first").select("_member_id", "_member_text"), same, "left_anti")
    repeated = members.where("_repeated and _first").select("_member_id", "_member_text")
    if repeated.isEmpty():
        return kept
    one = first_per_key(docs.join(repeated, same), ["_member_id", "_member_text"], [F.xxhash64(*docs.columns)])
    return kept.union(one.select(*docs.columns))
