"""Token counts, source divergence and vector codes against plain restatements."""

from __future__ import annotations

import hashlib
import os

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuvee.llm import jobs
from cuvee.llm.source_divergence import SOURCE_DIVERGENCE_SQL, compare_sources, skyband
from cuvee.llm.token_counts import adds_spaces, count_texts, cut_text, load_counter, token_count
from cuvee.llm.vector_codes import EntrySlices, compress_vectors

# Made-up texts with accents, contractions, runs of white space and special strings.
TEXTS = [None, "", " ", "\n\n", "Élan vital, it's we'll  see<|endoftext|>after", "é a ́b don 't",
         "ΣΑΣ 12345 ½ 漢字 🙂🙂", "word " * 3000, "a b́ c  d\te 's f " * 700, "x" * 5000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_texts_counted_in_pieces_have_all_their_tokens(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        counted = count_texts(TEXTS, load_counter(path, file.read()), not adds_spaces(path), batch_bytes=2000, piece_length=500)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in TEXTS]
    else:
        tokenizer = Tokenizer.from_file(path)
        expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    assert counted.tolist() == expected


def test_words_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        count = load_counter(path, file.read())
    assert count(["some words, and more"]) == [5]
    monkeypatch.setattr("cuvee.llm.packing.WordEncoder._encode", lambda self, words: {w: 1 / 0 for w in words})
    monkeypatch.setattr("cuvee.llm.packing.WordEncoder._encode_runs", lambda self, runs: {r: 1 / 0 for r in runs})
    assert count(["more words, some", "and", None]) == [4, 1, 0]


def test_long_texts_are_cut_without_loss():
    text = "one two  three, four " * 500
    pieces = list(cut_text(text, 100))
    assert "".join(pieces) == text
    assert max(map(len, pieces)) < 130


def test_token_count_leaves_other_columns_and_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, n_tokens string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = docs.select("*", token_count("text", path).alias("count")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(*r, 2 if r[1] else 0) for r in rows], key=str)
    assert docs.where("id > 5").select(token_count("text", path)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_source_divergence_matches_statement(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    expected = con.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, jobs.compare_document_sources(spark, path).collect())) == sorted(expected)


def test_source_divergence_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("cuvee.llm.source_divergence.BLOCK_SOURCES", 3)
    monkeypatch.setattr("cuvee.llm.source_divergence.BLOCK_TERMS", 4)
    monkeypatch.setattr("cuvee.llm.source_divergence.HELD_TERMS", 20)
    random = np.random.default_rng(3)
    # Made-up words; one source has no text, one language no frequent term.
    rows = [("en", f"s{i % 9}", " ".join(f"w{'abcdefghijklmnop'[w]}É" for w in random.zipf(1.5, 12) % 16))
            for i in range(300)] + [("en", "empty", None), (None, None, "once"), ("xx", "a", "rare"), ("xx", "b", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = con.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, compare_sources(docs).collect())) == sorted(expected)
    assert compare_sources(docs.where("lang = 'none'")).count() == 0


def test_skyband_keeps_terms_dominated_by_fewer_than_k():
    random = np.random.default_rng(5)
    n, total, order = random.integers(1, 30, 2000), random.integers(1, 60, 2000), random.permutation(2000)
    above = ((n[:, None] >= n) & (total[:, None] <= total) & (order[:, None] < order)).sum(axis=0)
    assert sorted(skyband(n, total, order, 10)) == np.flatnonzero(above < 10).tolist()


def brute_force_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    points = np.floor(vectors.astype(float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = points[:, :entries].copy()

    def nearest(part):
        return ((points[part][:, None] - books[part]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for part in range(parts):
            chosen = nearest(part).argmin(axis=1)
            for entry in set(chosen):
                books[part, entry] = points[part][chosen == entry].sum(axis=0) // (chosen == entry).sum()
    distances = [nearest(part) for part in range(parts)]
    codes = np.stack([d.argmin(axis=1) for d in distances], axis=1)
    return codes, np.sum([d.min(axis=1) for d in distances], axis=0), books


def test_vector_codes_match_brute_force(spark):
    random = np.random.default_rng(11)
    vectors = np.round(random.standard_normal((400, 24)) * 3, 1).astype("f4")
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist(), None if i % 3 else 1, "kept") for i, v in enumerate(vectors)]
    bad = [(900, None, 1, "x"), (901, [float("nan")] * 24, 1, "x"), (902, [None] * 24, 1, "x"),
           (-5, [float("inf")] * 24, 1, "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int, compressed string")
    coded, books = compress_vectors(table.repartition(5))
    codes, errors, expected = brute_force_codes(vectors, 8, 16, 6)
    got = {r["vec_id"]: (r["compressed"]["code"], r["compressed"]["error"]) for r in coded.collect()}
    assert got == {i: (bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert (books == expected).all()


def test_vector_codes_of_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = compress_vectors(spark.createDataFrame([(1, [0.5] * 8), (2, [0.5] * 8)], schema))
    assert [r["compressed"]["code"] for r in coded.collect()] == ["00" * 8] * 2 and books.shape == (8, 2, 1)
    coded, books = compress_vectors(spark.createDataFrame([(1, None)], schema))
    assert coded.count() == 0 and books.size == 0


def test_nearest_entries_lie_in_the_candidate_mask():
    random = np.random.default_rng(2)
    entries, points = random.integers(-50, 50, (64, 3)), random.integers(-60, 60, (500, 3))
    chosen, distance = EntrySlices(entries).nearest(points)
    all_distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (chosen == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_embedding_job_sums_errors_by_label(spark, data_root):
    rows = jobs.compress_embeddings(spark, os.path.join(data_root, "sf0.001")).collect()
    labels = {r["vec_id"]: r["label"] for r in
              spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet")).collect()}
    sums = {}
    for r in rows:
        sums[labels[r["vec_id"]]] = sums.get(labels[r["vec_id"]], 0) + r["error"]
    assert len(rows) == len(labels)
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] for r in rows)
    assert all(len(r["codebooks_sha256"]) == len(hashlib.sha256().hexdigest()) for r in rows)
