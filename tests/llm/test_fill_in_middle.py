"""Fill-in-the-middle texts against a plain version.  All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from salesmart.llm import fill_in_middle as M

TEXTS = [None, "", " ", "one", " two words ", "Ünë 漢字 🙂\t\x0bend\x1cof it", "holds <P> itself", "x" * 3000, "a b\n" * 2000, "\n\n  \n", "ends with <", "> starts"]


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n, digest = len(units), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version_and_restores_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(8 * len(TEXTS))] + [(0, None, "again")]
    done = M.fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, output string"))
    got = done.withColumn("restored", M.restored()).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted(((i, *plain(i, t)) for i, t, _ in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert all(r.restored == (TEXTS[r.doc_id % len(TEXTS)] or "") for r in got)


def test_empty_table_and_missing_id(spark):
    assert M.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    rows = M.fill_in_middle(spark.createDataFrame([(None, "a text"), (None, "a text")], "doc_id bigint, text string")).collect()
    assert rows[0] == rows[1] and rows[0].doc_id is None


@pytest.mark.parametrize("seed", range(5))
def test_learned_index_is_exact(seed):
    random = np.random.default_rng(seed)
    offsets = np.cumsum(np.concatenate([[0], random.zipf(1.5, 5000).clip(1, 100_000)]))
    index = M.RankIndex(offsets)
    assert [index[i] for i in range(len(offsets))] == offsets.tolist()
    assert len(M.RankIndex(np.arange(0, 60_000, 6)).starts) == 1
