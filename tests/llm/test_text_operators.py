"""The text operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.bpe import decode_tokens, encode_texts
from tickerlake.llm.fingerprints import compare_edits, fingerprint_texts, in_hex, likeness, winnow
from tickerlake.llm.language_id import cut_windows, identify_languages, learn_languages, train_network
from tickerlake.llm.language_model import Batch, number_words, score_texts
from tickerlake.llm.licenses import TEMPLATES, scan_licenses
from tickerlake.llm.quality import company, learn_quality, score_quality, train_quality

# Made-up texts: nulls, blanks, repeats, special tokens, combining marks and a long word.
TEXTS = [None, "", "  ", "Hello  world!! it's", "a<|endoftext|>b", "é́x İ-­<", "aaaa" * 500, "x. y. x. y.", "x. y. x. y."]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumn("score", F.lit("own"))


def test_tokens_match_the_tokenizers_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = decode_tokens(encode_texts(texts, "text", path), "token_ids", path).collect()
    for row in found:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.score == "own"
    assert encode_texts(texts.limit(0), "text", path).count() == 0


def test_winnowing_keeps_the_rightmost_least_hash_of_every_window():
    from tickerlake.llm.fingerprints import gram_hashes

    for text in ["abcabcabcabcabcabc", "aaaaaaaaaaaaaaaaaaaa", "a", "The quick brown fox jumps over it. " * 3]:
        codes = np.array([ord(c) for c in text], np.uint32)
        hashes = gram_hashes(codes, 4).tolist()
        width = min(5, len(hashes))
        kept = set()
        for at in range(len(hashes) - width + 1):
            window = hashes[at : at + width]
            kept.add(at + max(place for place, value in enumerate(window) if value == min(window)))
        assert winnow(text, 4, 5)[0].tolist() == sorted(kept)


def test_edits_take_the_next_smaller_key_and_wrap_round(texts):
    rows = {row.id: row for row in compare_edits(texts, "id", "text").collect()}
    assert rows.keys() == set(range(len(TEXTS)))
    assert rows[8].fingerprint == rows[7].fingerprint and rows[8].near_next == 1.0
    assert rows[0].n_chars == 0 and rows[0].fingerprint == ""


def test_fingerprints_of_edits_equal_plain_python(spark):
    # Made-up rows with repeated and missing keys; small ranges put neighbours into different parts.
    draw = np.random.default_rng(4)
    rows = [(int(n), "".join(draw.choice(list("abcdé𝄞 "), draw.integers(0, 90)))) for n in draw.integers(-40, 40, 120)]
    rows += [(None, "no key"), (None, None), (2**62 + 1, "large key"), (-(2**63), "smallest key")]
    order = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] or ""))
    want = []
    for (key, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        places, marks = winnow(text)
        near = [likeness(marks, winnow(other)[1]) for other in (edited, after)]
        want.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest(), in_hex(marks), *near, places.tolist()))
    found = compare_edits(spark.createDataFrame(rows, "id long, text string").repartition(5), "id", "text")
    names = ("id", "n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next", "positions")
    assert sorted((tuple(row[name] for name in names) for row in found.collect()), key=str) == sorted(want, key=str)


def test_a_shared_passage_leaves_a_common_entry_at_its_place(spark):
    passage = "every run of this passage has a hash"
    rows = spark.createDataFrame([(1, "before it " + passage), (2, passage + " and after"), (3, None)], "id long, text string")
    one, two, none = ({e.hash: e.position for e in r.fingerprint} for r in fingerprint_texts(rows, "text").orderBy("id").collect())
    shared = one.keys() & two.keys()
    assert shared and all(one[value] - two[value] == len("before it ") for value in shared) and none == {}


def test_short_texts_stay_alike_when_their_second_half_changes(spark):
    draw = np.random.default_rng(3)
    rows = [(n, "".join(draw.choice(list("abcdefgh "), 70 + n))) for n in range(100)]
    found = compare_edits(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert len(found) == 100 and min(row.near_edited for row in found) > 0


def test_languages_of_made_up_alphabets(spark):
    words = {"aa": "anna ala maja ", "bb": "böß zürn köln "}
    samples = [(language, word * 20) for language, word in words.items() for _ in range(80)]
    network = train_network(np.concatenate([cut_windows(t, 64)[:1] for _, t in samples]), [n for n, _ in samples])
    rows = spark.createDataFrame([("aa", words["aa"] * 9), ("bb", words["bb"] * 9), ("und", None), ("und", "12 !?")], "want string, text string")
    found = identify_languages(rows, "text", network).collect()
    assert [row.lang_pred for row in found] == [row.want for row in found]
    assert all(0 <= row.score <= 1 for row in found)


def test_languages_are_learned_from_every_part_of_a_text(spark):
    # Made-up texts that start alike; only their later parts tell the languages apart.
    ends = {"aa": "anna ala maja ", "bb": "böß zürn köln "}
    rows = [(n, "x y z " * 60 + ends[lang] * 120, lang) for n, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(None, None, "aa"), (None, "12", "bb"), (100, "anna", None)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string")
    network = learn_languages(labelled, "text", "lang", "id")
    assert network.languages == ["aa", "bb"]
    assert [network.predict(end * 9)[0] for end in ends.values()] == ["aa", "bb"]
    nothing = learn_languages(labelled.limit(0), "text", "lang", "id")
    assert {(r.lang_pred, r.score) for r in identify_languages(labelled, "text", nothing).collect()} == {("und", 0.0)}


def test_quality_learns_marks_and_scores_empty_texts(spark):
    good, bad = ["the cat sat on the mat and slept"] * 60, ["WIN!! NOW!! $$$ *** WIN!!"] * 60
    model = train_quality(good + bad, np.array([1] * 60 + [0] * 60))
    rows = spark.createDataFrame([(1, good[0]), (0, bad[0]), (None, None), (None, "")], "want int, text string")
    scored = score_quality(rows, "text", model).collect()
    assert [row.predicted for row in scored[:2]] == [1, 0]
    assert scored[2].score == scored[3].score and 0 <= scored[2].score <= 1


def test_quality_learns_from_the_end_of_long_texts(spark):
    start = "the cat sat on the mat and slept " * 700
    ends = {1: "then it woke and ate its supper " * 300, 0: "WIN!! NOW!! $$$ *** " * 500}
    rows = spark.createDataFrame([(n, start + ends[n % 2], n % 2) for n in range(80)], "id long, text string, good int")
    scored = score_quality(rows, "text", learn_quality(rows, "text", "good", "id")).collect()
    assert all(row.predicted == row.good for row in scored)
    assert learn_quality(rows.limit(0), "text", "good", "id").score([""]).shape == (1,)


def test_word_company_needs_little_memory():
    parts = [["the cat sat on the mat"] * 50, ["a dog ran", None]]
    tracemalloc.start()
    sums = company(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The table itself takes 12.6 MB.
    assert peak < 40e6
    assert np.array_equal(sums, company(parts[:1]) + company(parts[1:]))


def test_base_likelihood_is_the_smoothed_share_of_each_word(spark):
    rows = [(1, "a b A", True), (2, None, True), (3, "a zz", False)]
    found = {r.id: r for r in score_texts(spark.createDataFrame(rows, "id long, text string, use boolean"), "id", "text", "use").collect()}
    # Training tokens: a twice, b, and two ends.
    share = lambda count: np.log10((count + 0.5) / (5 + 0.5 * 4))
    assert found[3].base_score == pytest.approx(share(2) + share(0) + share(2))
    assert (found[3].n_tokens, found[3].n_known, found[3].train_tokens) == (3, 2, 5)
    assert found[2].n_tokens == 1 and found[1].score < 0


def test_rare_pairs_of_rare_words_raise_the_likelihood(spark):
    filler = [(n, " ".join(f"w{(n * 7 + i * i) % 500}" for i in range(1000)), True) for n in range(250)]
    rare = [(1000, "red owl", True), (1001, "red owl", True), (1002, "blue elk", True), (1003, "blue elk", True)]
    asked = [(2000, "red owl", False), (2001, "red elk", False), (None, "red owl", False)]
    rows = spark.createDataFrame(filler + rare + asked, "id long, text string, use boolean")
    found = {r.id: r for r in score_texts(rows, "id", "text", "use").where("id IS NULL OR id >= 2000").collect()}
    assert found[2000].base_score == pytest.approx(found[2001].base_score)
    assert found[2000].score > found[2001].score + 1
    assert found[None].score == pytest.approx(found[2000].score)


def test_words_and_pairs_of_a_batch_travel_in_few_bytes(spark):
    rows = [(str(n), " ".join(f"w{(n * 7919 + i * i) % 30011}" for i in range(500)), True) for n in range(100)]
    texts = spark.createDataFrame(rows, "key string, text string, learn boolean").coalesce(1)
    schema = "batch long, keys array<string>, learn binary, lengths binary, distinct_words long, words binary, places binary"
    (row,) = texts.mapInArrow(number_words, schema).collect()
    asked = list(Batch(row, 4).asked())
    assert sum(len(entries) + len(times) for _, _, entries, times in asked) < 7.5 * sum(size for _, size, _, _ in asked)


def test_likelihoods_do_not_depend_on_the_number_of_batches(spark):
    # Most texts repeat a few pairs of words; a few long ones hold words in no order.
    texts = [" ".join(f"w{(i * i * n) % 97}" for i in range(400)) if n % 25 == 0 else f"a{n % 7} b{n % 7} c" for n in range(400)]
    rows = spark.createDataFrame([(n, text, True) for n, text in enumerate(texts)], "id long, text string, use boolean")
    one, many = ({r.id: r.score for r in score_texts(rows.repartition(n, "id"), "id", "text", "use").collect()} for n in (1, 100))
    assert many == pytest.approx(one, rel=1e-6)


def test_licences_come_from_the_text_or_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", mit), ("a/b/x.txt", "plain text"), ("a/b/c/LICENSE", apache), ("a/b/c/d/y", None), ("z/q", "text"), (None, "")]
    filler = [(f"z/{n}", f"line {n}\nanother of {n}") for n in range(40)]
    found = {r.path: (r.license, r.origin) for r in scan_licenses(spark.createDataFrame(files + filler, "path string, text string"), "path", "text").collect()}
    assert found["a/LICENSE"] == ("MIT", "text") and found["a/b/x.txt"] == ("MIT", "directory")
    assert found["a/b/c/d/y"] == ("Apache-2.0", "directory") and found["z/q"] == found[None] == (None, None)


def test_licence_texts_and_wrapped_headers_are_recognised(spark):
    def template(name):
        return (TEMPLATES / f"{name}.txt").read_text("utf-8")

    files, want = [("none/x.c", "int main() { return 0; }\n// no licence here")], {"none/x.c": None}
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "GPL-2.0", "Apache-2.0", "LGPL-3.0"):
        files += [(f"{name}/LICENSE", "Copyright (c) 2020 Some Author\n\n" + template(f"{name}.text")), (f"{name}/src/x.c", "int x;")]
        want |= {f"{name}/LICENSE": name, f"{name}/src/x.c": name}
    files += [("two/LICENSE-MIT", template("MIT.text")), ("two/y.c", None), ("many/LICENSE", "\n".join(["licence"] * 3000))]
    want |= {"two/LICENSE-MIT": "MIT", "two/y.c": "MIT", "many/LICENSE": None}
    for name in ("Apache-2.0", "GPL-3.0", "GPL-2.0", "AGPL-3.0", "LGPL-3.0", "CC-BY-SA-4.0"):
        words = template(f"{name}.header").split()
        lines = [" * " + " ".join(words[at : at + 5]) for at in range(0, len(words), 5)]
        files.append((f"headers/{name}.c", "/*\n" + "\n".join(lines) + "\n */\nint x;"))
        want[f"headers/{name}.c"] = name
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()
    assert {row.path: row.license for row in found} == want
