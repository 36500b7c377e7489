"""Text operators against plain versions.  All texts here are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import chat_format, decontamination, license_scan, line_dedup, near_duplicates, piece_encoding, quality_classifier, quality_rules, token_files, toxicity
from tests.llm import plain

DOCS = "doc_id bigint, text string, lang string, source string, extra int"
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünë two\x1cthree", "a b c a b c a b c", "x" * 5000, "▁ <|endoftext|> 漢字\r\n 🙂", "</s>[INST] ok", "a b c a b c a b c"]


def _words(seed, n, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = [_words(i, 60 + i) for i in range(12)]
    near = [w[:20] + ["changed"] + w[21:] for w in base[:6]] + [w[:-3] for w in base[3:9]]
    return ODD_TEXTS + [" ".join(w) for w in base + near] + ["A line of text\n" * 30 + " ".join(base[0])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, None, i) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_rules_count_like_the_plain_version(docs, texts):
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.quality_rules(docs).collect()}
    assert got == {i: plain.rule_counts(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("set_size", [2_000_000, 10])
def test_contamination_equals_the_plain_version(spark, docs, texts, set_size):
    words = texts[12].split()
    items = [(1, " ".join(words[5:30])), (2, "One"), (3, ""), (4, None), (10, " ".join(words[10:24]).upper()), (5, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    digest = F.sha2(F.array_join("items", ","), 256)
    got = decontamination.contamination(docs, benchmark, set_size).select("doc_id", "n_words", "n_hit", F.size("items"), digest, "contaminated")
    assert sorted(map(tuple, got.collect())) == plain.contamination(enumerate(texts), items)


def test_contamination_of_a_text_with_very_many_hits(spark):
    docs = spark.createDataFrame([(1, "one two " * 100_000 + "three one")], "doc_id bigint, text string")
    row = decontamination.contamination(docs, spark.createDataFrame([(1, "one"), (2, "two one")], "item_id bigint, text string")).first()
    assert (row.n_words, row.n_hit, row["items"]) == (200_002, 200_000, ["1", "2"])
    assert [tuple(s) for s in row.spans] == [(0, 199_999), (200_001, 200_002)]


def test_near_duplicates_equal_the_plain_version(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert got == plain.near_groups(list(enumerate(texts)), 4)


def test_words_that_end_in_nul_characters_differ():
    hashes = near_duplicates.word_hashes("a a\0 a\0\0 \0")
    assert len(set(hashes.tolist())) == 4


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(_words(1, 500)) + "  " + "y" * 300 + " end"
    whole = near_duplicates.word_hashes(text)
    monkeypatch.setattr(near_duplicates, "_BLOCK", 64)
    parts = near_duplicates.word_hashes(text)
    assert len(parts) == len(whole) and (parts == whole).sum() == len(whole) - 1  # only the word longer than a block differs


def test_line_dedup_drops_repeats_and_boilerplate(spark):
    notice = "Subscribe to our daily letter today"
    rows = [(i, f"opening number {i} {'abcdefghijklmnop'[i] * 9}\n{notice if i else notice + '!'}\nclosing {'qrstuvwxyzabcdef'[i] * 30}") for i in range(12)]
    rows += [(20, "the same words stand here twice\n\nthe same words stand here twice"), (21, None), (22, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, n_lines_removed int")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.dedup_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert all(got[i] == (rows[i][1].replace(notice + "\n", ""), 1) for i in range(1, 12))
    assert got[20] == ("the same words stand here twice\n", 1) and got[21] == (None, 0) and got[22] == ("", 0)


def _left(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in line_dedup.dedup_lines(docs).orderBy("doc_id").collect()]


def test_lines_that_only_look_repeated_stay(spark):
    table = ["Price of item 17 in Berlin: 40 euros\nPrice of item 18 in Berlin: 41 euros\nPrice of item 19 in Berlin: 42 euros"]
    assert _left(spark, table) == table
    chain = [f"a line of some length that ends in {end}\n{own * 30}" for end, own in (("aaaa", "p"), ("aabb", "q"), ("bbbb", "r"))]
    assert _left(spark, chain) == [chain[0], "q" * 30, chain[2]]
    code = ["def first(number):\n    if number:\n        return None\n    else:\n        print()\n}", "while True:\n    break\n    else:\n        return None\n}"]
    assert _left(spark, code) == code
    passage = "a long line that opens a shared passage\nshort one\n}"
    assert _left(spark, [passage + "\nthe first text goes on", passage + "\nso does the second text, elsewhere"])[1] == "so does the second text, elsewhere"


def test_removed_lines_are_those_of_a_plain_edit_distance(spark):
    r = random.Random(5)
    letters = "abcde 12"

    def changed(line):
        for _ in range(r.randrange(4)):
            at = r.randrange(len(line))
            line = line[:at] + r.choice(["", r.choice(letters), r.choice(letters) + line[at]]) + line[at + 1 :]
        return line

    base = ["".join(r.choice(letters) for _ in range(r.randrange(24, 40))) for _ in range(12)]
    lines = [changed(r.choice(base)) for _ in range(250)]
    own = [f"{i:04d}" * 10 for i in range(len(lines))]
    left = _left(spark, [f"{line}\n{mine}" for line, mine in zip(lines, own)])
    assert [t.split("\n")[0] for t in left if "\n" in t] == plain.model_lines(lines)
    assert [t.split("\n")[-1] for t in left] == own


def test_line_dedup_drops_passages_and_footers_but_keeps_copies_whole(spark):
    passage = "The first line of a shared passage\nand the second line that always follows it"
    rows = [(1, f"{passage}\nonly the first text says so\nA footer at the very end"), (2, f"{passage}\nonly the first text says so\nA footer at the very end")]
    rows += [(3, f"something else altogether\n{passage}"), (4, "a fourth text, unlike the others\nA footer at the very end"), (None, f"{passage}\nwithout an id, twice\nwithout an id, twice")]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.dedup_lines(spark.createDataFrame(rows[:4], "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (rows[1][1], 0), 3: ("something else altogether", 2), 4: ("a fourth text, unlike the others", 1)}
    [row] = line_dedup.dedup_lines(spark.createDataFrame(rows[4:], "doc_id bigint, text string")).collect()
    assert (row.text, row.n_lines_removed) == (f"{passage}\nwithout an id, twice", 1)


def test_token_files_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, path, f"{scratch}/tokens")
    got = {r.doc_id: r for r in token_files.read_token_digests(spark, f"{scratch}/tokens").collect()}
    start, encoder = 0, token_files.CachedEncoder(path)
    for i, t in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(next(encoder.encode([t or ""])), "<u4").tolist() == ids
        assert (got[i].start, got[i].n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1
    ids = np.random.default_rng(1).integers(0, 1 << 32, 100_001, dtype="<u4")
    assert (token_files.unpack(*token_files.pack(ids)) == ids).all()


def test_plain_words_are_merged_without_the_whole_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, whole = token_files.CachedEncoder(path), Tokenizer.from_file(path)
    r = random.Random(3)
    odd = ["".join(r.choice("aZéÿ'stlvm.,;_`{~×÷ \n\t9½漢ɏ\xad-") for _ in range(80)) for _ in range(500)]
    for text in odd:
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    asked, plain_ids = [], encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda text: asked.append(text) or plain_ids(text))
    encoder.clear()
    list(encoder.encode(["Some größere words, and then others; Some words."]))
    assert set(asked) <= {",", ";", "."}


def test_licences_by_sentence_sequence(spark):
    bsd = [s for s, i in license_scan.SENTENCES.items() if i.startswith("bsd")]
    rows = [(1, "Released under the MIT License.\nMore text."), (2, ".\n".join(bsd) + "."), (3, ". ".join(bsd[:3]) + "."), (4, None), (5, "Licensed under a license of my own.")]
    got = {r.doc_id: (r.licenses, r.n_unknown) for r in license_scan.license_scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: (["MIT"], 0), 2: (["BSD-3-Clause"], 0), 3: (["BSD-2-Clause"], 0), 4: ([], 0), 5: ([], 1)}


MIT_TEXT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""
GNU_TEXT = """# This {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2}General Public License as published by
# the Free Software Foundation{3} either version {4} of the License, or
# (at your option) any later version.
#
# This {0} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {2}General Public License for more details.
#
# You should have received a copy of the GNU {2}General Public License
# along with this {0}.  If not, see <https://www.gnu.org/licenses/>."""
APACHE_TEXT = """ * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License."""
MPL_TEXT = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""


def test_licences_in_their_original_wrapping(spark):
    cases = [
        (MIT_TEXT, ["MIT"]), (MIT_TEXT.removeprefix("MIT License"), ["MIT"]), (APACHE_TEXT, ["Apache-2.0"]), (MPL_TEXT, ["MPL-2.0"]), (ISC_TEXT, ["ISC"]),
        (GNU_TEXT.format("program", ":", "", ",", "3"), ["GPL-3.0"]), (GNU_TEXT.format("program", ";", "", ";", "2"), ["GPL-2.0"]),
        (GNU_TEXT.format("library", ";", "Lesser ", ";", "2.1"), ["LGPL-2.1"]), (GNU_TEXT.format("program", ":", "Affero ", ",", "3"), ["AGPL-3.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR mit) */", ["GPL-2.0", "MIT"]), ("# SPDX-License-Identifier: Artistic-2.0\nimport os", ["Artistic-2.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]), ("It is not under the MIT License.", []),
        ("Creative Commons Attribution-ShareAlike 3.0", ["CC-BY-SA-3.0"]), ("Text available under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]), ("Photo: CC BY 2.5", ["CC-BY-2.5"]),
        ("Released under the GPLv3.", ["GPL-3.0"]), ("It uses the GNU GPL version 2.", ["GPL-2.0"]), ("Published under the LGPL.", ["LGPL"]),
        ("This is under the BSD 3-Clause License.", ["BSD-3-Clause"]), ("Author: me\nLicense: MIT\nVersion: 1", ["MIT"]), ("License: Apache-2.0", ["Apache-2.0"]),
        ('{"license": "BSD-2-Clause"}', ["BSD-2-Clause"]), ("Use it under the MIT license or the Apache License 2.0.", ["MIT", "Apache-2.0"]),
        ("Licensed under Apache 2.0 or MIT.", ["MIT", "Apache-2.0"]), ("It is not available under the GNU GPL version 2.", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: (r.licenses, r.n_unknown) for r in license_scan.license_scan(docs).collect()}
    assert {i: licenses for i, (licenses, _) in got.items()} == {i: names for i, (_, names) in enumerate(cases)}
    assert all(n_unknown == 0 for licenses, n_unknown in got.values() if licenses)


def test_chats_parse_back(spark):
    texts = ["plain", "</s>[INST] ok [/INST]", r"<\/s> and [\\INST]", "ends with <", None, "", "[/INST", "a\nb\n"]
    rows = [(1, i, ["user", "assistant", "a\nrole</s>", None][i % 4], t) for i, t in enumerate(texts)]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    read = chat_format.read_chats(chat_format.format_chats(chats.repartition(4))).first()
    assert [tuple(t) for t in read.turns] == [(r[2] or "", r[3] or "") for r in rows]
    assert read.loss_text == "".join(r[3] or "" for r in rows if r[2] == "assistant")


def test_piece_coder_finds_the_best_cuts_and_decodes(texts):
    coder = piece_encoding.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), n_best=4)

    def cuts_of(word):
        """Scores of all ways to cut a word, straight from the vocabulary."""
        if not word:
            return [0.0]
        found = []
        for n in range(1, len(word) + 1):
            piece = coder.pieces.get(word[:n].replace("▁", "\0").replace(" ", "▁"))
            if piece:
                found += [piece[1] + rest for rest in cuts_of(word[n:])]
            elif n == 1:
                found += [coder.byte_score * len(word[0].encode()) + rest for rest in cuts_of(word[1:])]
        return found

    def all_cuts(word):
        return sorted(cuts_of(word), reverse=True)

    for word in (" letters", "abc", " 漢a", "▁"):
        assert np.allclose([s for s, _ in coder.word_cuts(word)], all_cuts(word)[:4])
    assert np.allclose(coder.encode("if a:\n    b  c")[1], all_cuts("if a:\n    b  c")[:4])
    both = sorted((a + b for a in all_cuts(" some") for b in all_cuts(" text")), reverse=True)[:4]
    assert np.allclose(coder.encode(" some text")[1], both)
    score_of = {i: score for i, score in coder.pieces.values()} | dict.fromkeys(coder.bytes, coder.byte_score)
    for t in [*texts, "some text some text", "if a:\n    b  c"]:
        found, scores = coder.encode(t or "")
        assert len({tuple(ids) for ids in found}) == len(found) == len(scores)
        assert all(coder.decode(ids) == (t or "") for ids in found)
        assert np.allclose([sum(score_of[i] for i in ids.tolist()) for ids in found], scores)


def test_only_words_that_the_next_best_segmentations_change_are_searched(monkeypatch):
    coder = piece_encoding.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), n_best=3)
    searched, search = [], coder.word_cuts
    monkeypatch.setattr(coder, "word_cuts", lambda word: searched.append(word) or search(word))
    text = "several different words ▁ \0 漢字 make up this longer text"
    found, scores = coder.encode(text)
    assert len(searched) == 2 and scores == sorted(scores, reverse=True)
    assert [coder.decode(ids) for ids in found] == [text] * 3


def test_every_text_comes_with_its_best_segmentations(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = piece_encoding.PieceCoder(model, n_best=3)
    for row in piece_encoding.encode_pieces(docs, model, n_best=3).collect():
        found, scores = coder.encode(texts[row.doc_id] or "")
        assert (row.segmentations, row.scores, row.exact) == ([ids.tolist() for ids in found], scores, True)
        assert (row.ids, row.n_tokens) == (row.segmentations[0], len(row.segmentations[0]))


def _labelled(spark, make, n=300):
    rows = [(i, make(i, i % 3 == 0), int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, label int")


def test_toxicity_finds_altered_insults(spark):
    insults = ["blockhead", "nitwit", "dunderpate"]

    def make(i, bad):
        words = _words(i, 40, 4000)
        return " ".join(words[:20] + ([insults[i % 3], insults[(i // 3) % 3]] if bad else []) + words[20:])

    docs, labels = _labelled(spark, make)
    held_out = F.col("doc_id") % 4 == 1
    rows = toxicity.toxicity_scores(docs, labels, held_out).where("held_out").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 == 0) for r in rows]) > 0.95
    model = toxicity.train_machine(insults, sorted({w for i in range(50) for w in ["table", "window", "bread", *_words(i, 20)]}))
    assert min(model.decisions(["blockxhead", "nitqwit"])) > max(model.decisions(["table", "window"]))


def test_quality_classifier_separates_held_out_texts(spark):
    docs, labels = _labelled(spark, lambda i, good: " ".join(w if good else w + "$$" for w in _words(i, 50 + i)))
    rows = quality_classifier.quality_scores(docs, labels, F.col("doc_id") % 4 == 1).where("held_out").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 == 0) for r in rows]) > 0.95


def test_empty_tables_give_no_rows(spark, no_docs, scratch):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        quality_rules.quality_rules(no_docs), near_duplicates.near_duplicates(no_docs), line_dedup.dedup_lines(no_docs), license_scan.license_scan(no_docs),
        decontamination.contamination(no_docs, benchmark), toxicity.toxicity_scores(no_docs, labels, F.lit(False)), quality_classifier.quality_scores(no_docs, labels, F.lit(False)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    token_files.write_tokens(no_docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{scratch}/none")
    assert token_files.read_token_digests(spark, f"{scratch}/none").count() == 0


def test_pipeline_judges_rows_with_repeated_or_missing_ids_one_by_one(spark, scratch):
    good, other, near, tested = (" ".join(_words(seed, 80, 4000)) for seed in (1, 2, 3, 4))
    spark.createDataFrame([(1, tested)], "item_id bigint, text string").write.parquet(f"{scratch}/rows/benchmark.parquet")
    rows = [(1, good), (1, good), (1, "too short"), (2, other), (2, tested), (None, tested), (None, "short"), (None, near), (3, near + " end"), (4, near)]
    docs = spark.createDataFrame([(*row, None) for row in rows], "doc_id bigint, text string, lang string")
    left = lambda stage: sorted(((r.doc_id or 0, r.text) for r in stage(spark, docs, f"{scratch}/rows").collect()))
    texts = lambda keep: sorted((i or 0, t) for i, t in rows if keep(i, t))
    assert left(corpus_pipeline.apply_quality_rules) == texts(lambda i, t: "short" not in t)
    assert left(corpus_pipeline.drop_contaminated) == texts(lambda i, t: t != tested)
    assert left(corpus_pipeline.drop_near_duplicates) == sorted([(1, good), (1, "too short"), (2, other), (2, tested), (0, "short"), (3, near + " end")])
