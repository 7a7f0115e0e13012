"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuvee.llm.decontamination import find_leaks, leaked_words, remove_leaks
from cuvee.llm.fingerprints import PrefixHashes, fingerprint, likeness, likeness_of
from cuvee.llm.language_model import score_texts
from cuvee.llm.licenses import find_licenses
from cuvee.llm.main_text import extract_main_text, main_text
from cuvee.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from cuvee.llm.packing import WordEncoder, hilbert_keys, pack_documents
from cuvee.llm.personal_data import find_personal_data, remove_personal_data
from cuvee.llm.token_matrices import best_fit, token_matrix
from cuvee.llm.toxicity import ToxicityModel, beginnings, best_segment, drop_toxic, maximal_segments, word_odds
from cuvee.session import SHUFFLE_CLEANUP_CONF, ensure_checkpoint_dir

ODD = [None, "", "   \n\t", "one", "one", "é ñ 漢字 \U0001f600", "long " * 30_000]


def sentence(seed: int, size: int, words: int = 400) -> list[str]:
    made = random.Random(seed)
    return [f"w{made.randrange(words)}" for _ in range(size)]


def letters(words: list[str]) -> list[str]:
    """The same words without digits."""
    return ["".join(chr(97 + int(d)) for d in w[1:]) + "o" for w in words]


def frame(spark, texts):
    """Documents with a null column and a column named like a result."""
    return spark.createDataFrame([(i, t, None, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_tokens string")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_leaks_match_brute_force_in_one_block_or_many(spark):
    items = [(str(i), " ".join(sentence(i, n))) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [("7", None), ("0", None)]
    texts = [" ".join([*sentence(90 + i, 20), *sentence(i % 6, 30)[i:i + 14], *sentence(80 + i, 15)]) for i in range(12)]
    texts += [*ODD, "Prefix, " + items[3][1].upper() + "!"]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall((t or "").lower())
    for block in (50_000, 15):
        found = find_leaks(frame(spark, texts), bench, block_words=block)
        for row in found.select("doc_id", "leaks", leaked_words(F.col("leaks")).alias("n")).collect():
            words, hit, ids = cut(texts[row.doc_id]), set(), set()
            for item, text in items:
                of = cut(text)
                size = min(10, len(of))
                windows = {tuple(of[i:i + size]) for i in range(len(of) - size + 1)} if of else set()
                for i in range(len(words) - size + 1):
                    if size and tuple(words[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        ids.add(item)
            assert (row.leaks["n_words"], row.n, row.leaks["items"]) == (len(words), len(hit), sorted(ids))


def test_leaked_passages_are_cut_and_clean_texts_stay(spark):
    passage = " ".join(sentence(1, 12))
    texts = [f"é Before. {passage} after {passage}, " + "x y z " * 30, "Clean é text.", passage, *ODD]
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in remove_leaks(frame(spark, texts), bench).collect()}
    assert kept == {0: "é Before.  after , " + "x y z " * 30, 1: "Clean é text.", **dict(enumerate(ODD, 3))}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicate_classes_match_brute_force(spark, width, percent):
    made = random.Random(5)
    texts = list(ODD)
    for base in range(6):
        words = sentence(base, made.choice([12, 40, 150]))
        for _ in range(80 if base == 0 else 8):
            copy = list(words)
            for _ in range(made.randrange(4)):
                copy[made.randrange(len(copy))] = f"w{made.randrange(400)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = frame(spark, texts)
    found = near_duplicate_classes(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}
    if width == 5:
        assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(root)


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    one, two, three = (" ".join(sentence(seed, 40)) for seed in (1, 2, 3))
    rows = [(1, one, "a"), (2, one, "b"), (2, two, "c"), (3, three, "d"), (3, three, "d"), (3, three, "e"),
            (None, one, "f"), (None, None, "g"), (None, None, "g"), (4, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string")
    kept = sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str)
    texts = [row[1] for row in kept if row[1]]
    assert sorted(texts) == sorted([one, two, three])
    assert (1, one, "a") in kept and (2, two, "c") in kept
    assert len(kept) == 6


def test_packing_and_matrices_hold_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = [*ODD, *[" ".join(sentence(i, 50 * i)) for i in range(20)], "It's <|endoftext|> Größe,,, 12"]
    direct = Tokenizer.from_file(tokenizer)
    wanted = [direct.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    pieces = pack_documents(frame(spark, texts), tokenizer, sequence_length=256).collect()
    rows = [(p.doc_id, p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces]
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & n - 1 == 0 for n in used.values())
    matrix = token_matrix(frame(spark, texts), tokenizer, width=256).collect()
    cells = []
    for row in matrix:
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        for doc, start, a, b in zip(row.docs, row.starts, row.segment_ends, row.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            cells.append((doc, start, ids[a:b].tolist()))
    for found in (rows, cells):
        joined: dict[int, list[int]] = {}
        for doc, start, ids in sorted(found, key=lambda r: r[:2]):
            assert start == len(joined.setdefault(doc, []))
            joined[doc] += ids
        assert joined == dict(enumerate(wanted))


def test_new_words_reach_the_tokenizer_many_at_a_time(tokenizer):
    from tokenizers import Tokenizer

    class Counting:
        def __init__(self, inner):
            self.inner, self.inputs = inner, 0

        def encode_batch_fast(self, texts, **options):
            self.inputs += len(texts)
            return self.inner.encode_batch_fast(texts, **options)

    direct = Tokenizer.from_file(tokenizer)
    texts = [" ".join(letters(sentence(i, 200, 5000))) for i in range(20)]
    texts += ["Été, \u212a ÀÖ!? it's a<|endoftext|> <|endoftext|> ### x_y\r\nz 12.5% \u0130", "", None, "a  b\n\nc"]
    with open(tokenizer, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.tokenizer = Counting(encoder.tokenizer)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts))
        expected = [direct.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert sizes.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
    assert encoder.tokenizer.inputs < 40


def test_hilbert_neighbours_touch_and_best_fit_leaves_least_room():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(hilbert_keys(grid, 3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()
    made = random.Random(3)
    lengths = sorted((made.randrange(1, 101) for _ in range(500)), reverse=True)
    room: list[int] = []
    for length, row in zip(lengths, best_fit(lengths, 100)):
        fits = [r for r in room if r >= length]
        if row == len(room):
            assert not fits
            room.append(100)
        else:
            assert room[row] == min(fits)
        room[row] -= length


def test_personal_data_matches_plain_patterns(spark):
    texts = ["a@b.c_d@e.f me@x.org", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255", "\U0001f600é a@b.co 4111 1111 1111 1111",
             "+1 (202) 555-0100 and +12 or 4111111111111112", *ODD]
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.personal]
             for r in find_personal_data(frame(spark, texts)).collect()}
    assert found[0] == ["email:0:5", "email:5:11", "email:12:20"]
    assert found[1] == ["ip:0:7", "ip:8:15", "ip:26:38"]
    assert found[2] == ["email:3:9", "card:10:29"] and found[3] == ["phone:0:17"]
    assert not any(found[i] for i in range(4, len(texts)))
    clean = {r.doc_id: r.text for r in remove_personal_data(frame(spark, texts)).collect()}
    assert clean[2] == "\U0001f600é <email> <card>" and [clean[i] for i in range(4, len(texts))] == ODD


def test_a_word_that_only_stands_beside_one_value_is_removed(spark):
    texts = [f"{' '.join(letters(sentence(i, 9)))} Zorblax wrote from z@example.org today {' '.join(letters(sentence(50 + i, 9)))}"
             for i in range(5)] + [f"today {' '.join(sentence(i, 60))} today" for i in range(60)]
    clean = [r.text for r in remove_personal_data(frame(spark, texts)).orderBy("doc_id").collect()]
    assert all("<term>" in t and "Zorblax" not in t for t in clean[:5]) and clean[5:] == texts[5:]


def test_disclosing_words_are_found_in_copied_texts(spark):
    # A made-up name and address, in texts that are each stored 100 times.
    texts = [f"{' '.join(letters(sentence(i, 9)))} Zorblax wrote from z@example.org today" for i in range(5)]
    other = [" ".join(letters(sentence(i, 60))) for i in range(100, 160)]
    clean = [r.text for r in remove_personal_data(frame(spark, texts * 100 + other)).orderBy("doc_id").collect()]
    assert all("<term>" in t and "Zorblax" not in t for t in clean[:500]) and clean[500:] == other


def test_disclosing_words_are_found_far_from_the_value(spark):
    # A made-up name and address, and the name again far from the address.
    texts = [f"{' '.join(letters(sentence(i, 9)))} Zorblax wrote from z@example.org today "
             f"{' '.join(letters(sentence(50 + i, 40)))} ZORBLAX, again" for i in range(5)]
    other = [" ".join(letters(sentence(i, 60))) for i in range(100, 160)]
    clean = [r.text for r in remove_personal_data(frame(spark, texts + other)).orderBy("doc_id").collect()]
    assert all(t.count("<term>") >= 2 and "zorblax" not in t.lower() for t in clean[:5]) and clean[5:] == other


def test_toxic_documents_are_dropped_and_clean_ones_stay(spark):
    made = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words = letters(sentence(i, 60))
        toxic = i % 5 == 0
        for at in range(0, 60, 12):
            words[at] = made.choice(["vilestuff", "nastyword"]) if toxic else words[at]
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame(labels[:300] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(frame(spark, texts + ODD), known).collect()}
    assert kept == {i for i in range(400 + len(ODD)) if i >= 400 or i % 5}


def test_toxicity_model_holds_only_beginnings_that_change_the_odds():
    counts = {"a": (900, 100), "v": (50, 90), "ab": (400, 45), "vi": (2, 88), "vil": (1, 80), "ab$": (9, 0), "vil$": (0, 50)}
    features = sorted(counts, key=len)
    odds = word_odds(features, beginnings(features), np.array([counts[f] for f in features], float), 0.1)
    assert set(odds) == {"v", "vi", "vil", "vil$"}
    model = ToxicityModel(odds)
    assert model.weight("vil") > model.weight("vile") > model.weight("vi") > model.weight("v") > 0
    assert model.weight("ab") == model.weight("abc") == model.weight("other") < 0


def test_segments_are_maximal():
    weights = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert [(a, b) for a, b, _ in maximal_segments(weights)] == [(0, 1), (2, 3), (4, 11)]
    assert best_segment(weights) == 7.0 and best_segment(np.zeros(0)) == 0.0


def test_language_model_counts_exactly_and_predicts_better(spark):
    texts = ["the cat sat on the mat and the dog " * 3 + " ".join(sentence(i, 10, 3000)) for i in range(60)] + ODD
    held = F.col("doc_id") % 5 == 0
    rows = score_texts(frame(spark, texts), ~held).collect()
    trained = [w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").split(), None]]
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in set(trained) for t in set(tokens) for _ in range(
            tokens.count(t))), len(trained))
    tested = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 60]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)


def test_language_model_learns_long_contexts_and_rare_words(spark):
    made = random.Random(5)
    # The fourth word follows from the first, through two words that are always drawn anew.
    far = [" ".join(f"{a} {made.choice('xy')} {made.choice('xy')} {a}{a}" for a in made.choices("abcd", k=50))
           for _ in range(60)]
    # 6,000 words, each seen a few times, that name the next word.
    pairs = [" ".join(f"l{i} r{i}" for i in made.sample(range(6000), 1000)) for _ in range(60)]
    docs = frame(spark, far + pairs)
    rows = {r.doc_id: r.score / r.n_tokens for r in score_texts(docs, F.col("doc_id") % 10 > 0).collect()}
    assert all(rows[i] > -0.4 for i in range(0, 60, 10))
    assert all(rows[i] > -2.4 for i in range(60, 120, 10))


def test_language_model_cuts_words_anywhere_and_keeps_no_run_tables(spark):
    # Made-up texts: all kinds of white space, an empty text and one that is cut into words in several blocks.
    texts = ["  The\tcat\x0bsat\r\n", None, "", "\x1fthe CAT sat ", "lorem ipsum " * 200_000 + "x" * 1_500_000]
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/stages/*"))
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True)).collect()
    expected = [len((t or "").encode().split()) + 1 for t in texts]
    assert [r["n_tokens"] for r in sorted(rows)] == [r["n_known"] for r in sorted(rows)] == expected
    assert {r["train_tokens"] for r in rows} == {sum(expected)}
    left = {os.path.basename(p).rsplit("-", 1)[0] for p in set(glob.glob(f"{folder}/stages/*")) - before}
    assert left == {"terms", "scored"}


def test_fingerprints_follow_likeness_and_prefix_hashes_find_extensions():
    text, other = " ".join(sentence(1, 400)), " ".join(sentence(2, 400, 90_000))
    edited = text[:len(text) * 3 // 4] + other[:len(text) // 4]
    assert fingerprint(text) == fingerprint(str(text)) and likeness(fingerprint(""), fingerprint("")) == 1
    assert likeness(fingerprint(text), fingerprint(edited)) > 0.5 > 0.2 > likeness(fingerprint(text), fingerprint(other))
    a, b = PrefixHashes("xx hello world"), PrefixHashes("hello word")
    assert a.common_extension(3, b, 0) == 9 and a.span(3, 8) == b.span(0, 5)


def test_likeness_columns_match_the_function(spark):
    texts = ["", "", "a", "short text here", *[" ".join(sentence(i // 3, 80 + 40 * (i % 3))) for i in range(12)]]
    marks = [fingerprint(t) for t in texts]
    pairs = [(a, b) for a in marks for b in marks] + [(None, marks[0]), (marks[0], None)]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness_of("a", "b").alias("x")).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        assert r.x == (None if r.a is None or r.b is None else pytest.approx(likeness(r.a, r.b)))


def test_main_text_of_odd_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Top</header><nav><ul><li>Menu"
            "</ul></nav><div class='cookie-notice'>c</div><article><h1>Head &amp; line</h1><p>One <b>two</b><br>three"
            "<p>Four{}<form>f</form><div class='comments'><p>no</div></article><footer>f</footer>")
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [
        (6, None, page.format(6)), (7, "http://h.example/7", None), (8, "http://h.example/8", "plain  text")],
        "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert found == {**{i: f"Head & line\n\nOne two three\n\nFour{i}" for i in range(7)}, 7: "", 8: "plain text"}
    assert main_text("<div>" * 300 + "deep") == "deep"


def test_main_text_finds_template_far_down_and_deep_inside_an_article(spark):
    def html(i: int) -> str:
        lines = "".join(f"<p>Line {i}.{k}</p>" for k in range(80))
        deep = "<div>" * 40 + f"<p>Deep {i}</p><div>Printed in Turin</div>" + "</div>" * 40
        return f"<body><article><h1>Head {i}</h1>{lines}<div>All rights reserved</div>{deep}</article></body>"

    pages = spark.createDataFrame([(i, "https://long.example/a", html(i)) for i in range(8)], "id long, url string, html string")
    for row in extract_main_text(pages).collect():
        lines = [f"Line {row.id}.{k}" for k in range(80)]
        assert row.main_text.split("\n\n") == [f"Head {row.id}", *lines, f"Deep {row.id}"]


def test_main_text_keeps_headlines_and_sections_named_after_other_things(spark):
    boxes = ("<div class='ad'>Buy {0}</div><article><div class='article-header'><h1>Headline {0}</h1></div><p>Story {0}</p>"
             "<section class='related-work'><p>Earlier work {0}</p></section><div class='related'>More {0}</div>"
             "<div id='user-comments'>Nice {0}</div></article>")
    # A second layout on the same host: its story stands beside a teaser that uses the first one's element.
    other = ("<form id='page'><main><div class='story'><h1>Title {0}</h1><p>Long text {0} of the story</p></div></main></form>"
             "<article class='teaser'><p>Teaser</p></article>")
    pages = spark.createDataFrame(
        [(i, "https://h.example/", (other if i % 3 == 0 else boxes).format(i)) for i in range(30)], "id int, url string, html string")
    for row in extract_main_text(pages).collect():
        if row.id % 3:
            assert row.main_text == f"Headline {row.id}\n\nStory {row.id}\n\nEarlier work {row.id}"
        else:
            assert row.main_text == f"Title {row.id}\n\nLong text {row.id} of the story"


def test_text_on_nearly_all_pages_of_a_layout_is_template(spark):
    page = "<body><div class='x'>Same on all pages</div><div class='x'>{1}</div><h1>Head {0}</h1><p>Text {0}</p></body>"
    pages = spark.createDataFrame([(i, "http://h.example/", page.format(i, "Half" if i % 2 else f"own {i}"))
                                   for i in range(40)], "id int, url string, html string")
    for row in extract_main_text(pages).collect():
        own = "Half" if row.id % 2 else f"own {row.id}"
        assert row.main_text == f"{own}\n\nHead {row.id}\n\nText {row.id}"


def test_license_notices(spark):
    texts = ["é text. Released under the MIT License.\nMore", "licensed under the\nGNU General  Public License, version 3.",
             "a public license to sing", *ODD]
    found = [r.licenses for r in find_licenses(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["GPL"], *[[]] * (1 + len(ODD))]


def test_similar_licenses_are_told_apart(spark):
    texts = {
        "This library is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
        "It is licensed under the GNU Affero General Public License, version 3.": "AGPL",
        "It is licensed under the GNU General Public License, version 2.": "GPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License": "GPL",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
    }
    found = {r.text: r.licenses for r in find_licenses(frame(spark, list(texts))).collect()}
    assert found == {text: [name] for text, name in texts.items()}


def test_notices_shorter_than_a_window(spark):
    texts = ["Some text. All rights reserved.", "all rights\nRESERVED", "all rights are reserved", "rights reserved all",
             "Released under the MIT License. All rights reserved.", *ODD]
    found = [r.licenses for r in find_licenses(frame(spark, texts)).orderBy("doc_id").collect()]
    own = ["all-rights-reserved"]
    assert found == [own, own, [], [], ["MIT", *own], *[[]] * len(ODD)]


def test_empty_tables(spark, tokenizer):
    empty = frame(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (find_leaks(empty, bench), near_duplicate_classes(empty), pack_documents(empty, tokenizer),
                   token_matrix(empty, tokenizer), find_personal_data(empty), drop_toxic(empty, labels),
                   score_texts(empty, F.lit(True)), find_licenses(empty)):
        assert result.count() == 0


def test_near_duplicates_leave_one_small_stage(spark):
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame(
        [(i, " ".join(words[:i % 7] + ["new"] + words[i % 7 + 1:])) for i in range(40)] + [(40, None), (41, "alone")],
        "doc_id long, text string")
    stages = ensure_checkpoint_dir(spark).removeprefix("file:") + "/stages/*"
    setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    before = set(glob.glob(stages))
    found = near_duplicate_classes(docs)
    left = set(glob.glob(stages)) - before
    assert [os.path.basename(p).split("-")[0] for p in left] == ["classes"]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {**dict.fromkeys(range(40), 0), 40: 40, 41: 41}
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
