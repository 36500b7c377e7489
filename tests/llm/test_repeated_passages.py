"""Suffix sorting and removal of repeated passages against plain versions.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from salesmart.llm import repeated_passages as R
from salesmart.llm import suffix_sort as S


def joined(strings):
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    return np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8), ends


def plain_order(strings, most):
    found, at = [], 0
    for k, s in enumerate(strings):
        found += [(s[i:], k, at + i) for i in range(len(s))]
        at += len(s) + 1
    found.sort(key=lambda x: x[:2])
    common = [0] if found else []
    for (a, *_), (b, *_) in zip(found, found[1:]):
        common.append(next((i for i, (x, y) in enumerate(zip(a[:most], b)) if x != y), min(len(a), len(b), most)))
    return [x[2] for x in found], common


@pytest.mark.parametrize("in_memory", [10, 1 << 20])
def test_suffixes_come_in_order_with_shared_lengths(in_memory):
    r = random.Random(in_memory)
    for _ in range(150):
        letters = bytes(r.sample(range(256), r.randint(1, 4)))
        strings = [bytes(r.choice(letters) for _ in range(r.randint(0, r.choice([3, 12, 40])))) for _ in range(r.randint(1, 12))]
        strings += r.sample(strings, r.randint(0, len(strings)))
        most = r.choice([3, 10, 50])
        at, common = S.sort_suffixes(*joined(strings), most, in_memory)
        assert (at.tolist(), common.tolist()) == plain_order(strings, most)


def test_many_suffixes_in_blocks(monkeypatch):
    r = random.Random(4)
    strings = [bytes(r.choice(b"etaoin shr") for _ in range(60)) for _ in range(300)]
    monkeypatch.setattr(S, "_BLOCK", 64)
    monkeypatch.setattr(S, "_RANGE_SIZE", 500)
    monkeypatch.setattr(S, "_LATE", 16)
    monkeypatch.setattr(S, "_MAPPED_FROM", 1000)
    at, common = S.sort_suffixes(*joined(strings), 20, 200)
    assert (at.tolist(), common.tolist()) == plain_order(strings, 20)


def plain_removal(rows, size):
    last = 1 << 63
    order = lambda d: last if d is None else d
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            w = data[i : i + size]
            first[w] = min(first.get(w, last), order(doc))
    result = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            if first[data[i : i + size]] < order(doc):
                gone[i : i + size] = True
        n_spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(data) else 0
        result.append((doc, len(data), int(gone.sum()), n_spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(result, key=repr)


def _texts():
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdeé ") for _ in range(r.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(20) for _ in range(4)]
    texts = [text(r.randint(0, 60)) + r.choice(passages) + text(r.randint(0, 60)) for _ in range(40)]
    texts += texts[:5] + [t[: len(t) // 2] + "x" + t[len(t) // 2 :] for t in texts[5:10]]
    texts += [None, "", "short", "-" * 400, "-" * 49, "-" * 50, "ab" * 300, "c" + "ab" * 60, "漢字" * 40, "x漢字" * 2 + "漢字" * 20]
    return texts


@pytest.mark.parametrize("most_stretches", [10_000, 3])
def test_removal_equals_the_plain_version(spark, most_stretches, monkeypatch):
    rows = list(enumerate(_texts())) + [(3, _texts()[3]), (4, "another text for a known id " * 4), (None, _texts()[0]), (None, "only here, " + "z" * 60)]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id bigint, text string, anchor string").repartition(3)
    got = R.remove_repeated_passages(docs, most_stretches=most_stretches).collect()
    assert sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got), key=repr) == plain_removal(rows, 50)


def test_empty_table(spark):
    assert R.remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    r = random.Random(1)
    data = np.frombuffer(bytes(r.choice(b"abc") for _ in range(5000)) + b"-" * 700, np.uint8)
    start, anchor = R.anchors(data, 50)
    monkeypatch.setattr(R, "_BLOCK", 300)
    start2, anchor2 = R.anchors(data, 50)
    every = lambda s, a: np.repeat(a, np.diff(np.append(s, len(data) - 49)))
    assert (every(start, anchor) == every(start2, anchor2)).all()
    assert np.diff(start).max() <= 100
