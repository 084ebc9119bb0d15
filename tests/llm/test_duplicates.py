"""Exact and near duplicates and shared passages against brute force, on small made-up texts with odd rows."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.llm import golomb, passages, scratch
from signalframe.llm.exact_duplicates import exact_duplicate_groups
from signalframe.llm.near_duplicates import CHUNKS, MOST_INDEXED, chunk_width, near_duplicate_groups
from signalframe.llm.passages import chain, common_words, shared_passages, without_passages
from signalframe.session import checkpoint_root

SCHEMA = "doc_id long, text string, kept string, node string"


def made_up(n, rng):
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


def frame(spark, rows):
    """Documents with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 2, 1000):
        values = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
        assert (golomb.decode(len(values), *golomb.encode(values)) == values).all()


def test_exact_duplicates(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a  b"), (2, "a  b"), (5, None), (4, ""), (None, "solo"), (7, "é " * 9000), (8, "é" * 9000), (9, "a b")]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicate_groups(frame(spark, rows)).collect()}
    assert got == {3: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 5: (4, 2, False), 4: (4, 2, True), None: (None, 1, True),
                   7: (7, 2, True), 8: (7, 2, False), 9: (9, 1, True)}
    assert exact_duplicate_groups(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("percent", [85, 80, 70])
def test_near_duplicates_equal_brute_force(spark, percent):
    rng = random.Random(4)
    rows, base = [(900, None), (901, "  "), (902, "One two"), (903, "one TWO"), (904, "one two")], made_up(150, rng)
    for i in range(120):  # copies of one text with up to eight changed words: some are linked, some only through others
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(10**6))
        rows.append((i, " ".join(words)))
    rows += [(200 + i, " ".join(made_up(60, rng))) for i in range(60)]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = near_duplicate_groups(frame(spark, rows), percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: find(i) for i in sets}
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_index_misses_few_pairs_at_any_overlap():
    rng = np.random.default_rng(5)
    for percent in (90, 85, 80, 75, 70, 60):
        errors = rng.binomial(CHUNKS * chunk_width(percent), 1 - percent / 100, 10**6)
        assert (errors > MOST_INDEXED).sum() < 60, percent


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_chains_follow_rising_matches():
    x, y = np.array([0, 5, 6, 10, 90]), np.array([100, 105, 3, 110, 190])
    assert [c.tolist() for c in chain(x, y) if len(c) > 1] == [[0, 1, 3]]
    assert common_words(list("abcde"), list("xbcye")) == 3


def test_shared_passages(spark):
    rng = random.Random(9)
    passage = made_up(60, rng)
    changed = passage[:30] + ["other"] + passage[31:]
    rows = [(i, " ".join(made_up(40 + i, rng) + (changed if i == 3 else passage) + made_up(30, rng))) for i in range(1, 8)]
    rows += [(20, " ".join(made_up(300, rng))), (21, None), (22, ""), (None, "short text")]
    docs = frame(spark, rows).withColumn("n_chars", F.length("text"))
    found = shared_passages(docs)
    got = {r["doc_id"]: (r["start_word"], r["end_word"], r["source_id"]) for r in found.collect()}
    sources = {s for _, _, s in got.values()}
    assert set(got) | sources == set(range(1, 8)) and len(got) >= 6
    assert all(start == 40 + i and end == 100 + i for i, (start, end, _) in got.items())
    left = {r["doc_id"]: r for r in without_passages(docs, found).collect()}
    assert len(left) == len(rows) and left[20]["text"] == dict(rows)[20]
    for i in got:
        assert left[i]["text"].split() == re.sub(" ".join(changed if i == 3 else passage), "", dict(rows)[i]).split()
        assert left[i]["n_chars"] == len(left[i]["text"])


def test_passages_with_evenly_spread_changes(spark):
    rng = random.Random(10)
    rows, want = [], set()
    for k in range(60):
        passage, every = made_up(60, rng), 5 + k % 6
        if k % 3 == 2:
            other = [w for i, w in enumerate(passage) for w in ([w, "added"] if i % every == every - 1 else [w])]
        else:
            other = [f"new{k}x{i}" if i % every == every - 1 else w for i, w in enumerate(passage)]
        rows += [(2 * k, " ".join(made_up(50, rng) + passage + made_up(50, rng))), (2 * k + 1, " ".join(made_up(50, rng) + other + made_up(50, rng)))]
        want.add(k)
    found = shared_passages(frame(spark, rows)).collect()
    assert {r["doc_id"] // 2 for r in found} == want and len(found) == len(want)
    assert all(r["source_id"] == r["doc_id"] ^ 1 and 50 <= r["start_word"] <= 55 and r["n_words"] >= 50 for r in found)


def test_passage_whose_parts_have_other_homes(spark):
    rng = random.Random(11)
    passage = made_up(60, rng)
    rows = [(i, " ".join(made_up(30, rng) + passage + made_up(30, rng))) for i in (1, 2)]
    rows += [(10 + 60 * n + i, " ".join(made_up(20, rng) + passage[i : i + 10] + made_up(20, rng))) for n in range(40) for i in range(0, 55, 5)]
    found = {r["doc_id"]: (r["start_word"], r["end_word"]) for r in shared_passages(frame(spark, rows)).collect()}
    assert set(found) <= {1, 2} and (30, 90) in found.values()


def test_phrase_said_many_times_gives_few_chains(spark, monkeypatch):
    """A chain for every eighth word suffices where a text says a phrase of two words hundreds of times."""
    chains, rng = [], random.Random(11)

    def noted(df, name):
        table = scratch.written(df, name)
        if name == "chains":
            chains.extend(table.collect())
        return table

    monkeypatch.setattr(passages, "written", noted)
    rows = [(i, " ".join(made_up(50, rng) + ["over", "again"] * (100 + 10 * i) + made_up(50, rng))) for i in range(12)]
    found = shared_passages(frame(spark, rows + rows[:3])).collect()
    assert len(found) == 11 == len({r["doc_id"] for r in found})
    assert all(r["start_word"] == 50 and r["end_word"] == 250 + 20 * r["doc_id"] and r["identity"] == 1 for r in found)
    assert 11 <= len(chains) <= sum(r["n_words"] / 8 + 4 for r in found)


def test_working_tables_do_not_stay(spark):
    """Of the tables written on the way only those stay that the result reads."""
    def tables():
        return {(p.parent.name, p.name) for p in Path(checkpoint_root(spark).removeprefix("file:")).glob("*/*") if list(p.glob("*.parquet"))}

    rng = random.Random(12)
    shared = made_up(60, rng)
    docs = frame(spark, [(i, " ".join(made_up(30 + i, rng) + shared)) for i in range(20)])
    for find, left in ((near_duplicate_groups, "near_duplicates"), (shared_passages, "passages")):
        before = tables()
        found = find(docs)
        assert {name for name, _ in tables() - before} == {left}
        assert found.count() >= 19
