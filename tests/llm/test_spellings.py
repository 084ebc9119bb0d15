"""Spelling variants against all pairs of a small vocabulary."""

import random

import numpy as np

from signalframe.llm.spellings import counts, grown, letters, one_edit, spelling_variants, touched, words_of


def is_near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counted: dict[str, int]) -> dict:
    out = {}
    for word, n in counted.items():
        near = [w for w in counted if is_near(word, w)]
        best = min(near, key=lambda w: (-counted[w], w), default=None)
        out[word] = [best if best and counted[best] >= 2 * n else None, n, len(near)]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.insert(1, root)
    return {w: (*r, counted[r[0]] if r[0] else None) for w, r in out.items()}


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    counted = {}
    for _ in range(700):  # made-up words of few letters, so that most have variants and many share all their letters
        word = "".join(rng.choice("abcé" if rng.random() < 0.9 else "dxÿ") for _ in range(rng.choice((5, 5, 6, 6, 7, 9, 12))))
        counted[word] = rng.choice((3, 3, 4, 8, 20, 90))
    counted["a" * 300], counted["a" * 301], counted["rare"], counted["seldom"] = 3, 9, 50, 2
    rows = [(w, "x") for w, n in counted.items() for _ in range(n)] + [(None, "x")] * 5
    want = expected({w: n for w, n in counted.items() if len(w) >= 5 and n >= 3})
    for leaf_words in (20, 8192):
        got = spelling_variants(spark.createDataFrame(rows, "word string, n string"), leaf_words=leaf_words).collect()
        assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == want
        assert len(got) == len(want)


def test_boxes_hold_every_near_word():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 4, (500, 64)).astype(np.uint8)
    nodes, leaves = grown(points, 10)
    assert sorted(np.concatenate(leaves).tolist()) == list(range(500))
    moved = points.copy()
    moved[:, 3] += 1
    moved[:, 9] -= np.minimum(moved[:, 9], 1)
    seen = np.zeros(500, bool)
    for leaf, which in touched(nodes, moved, 1, 1):
        seen[np.intersect1d(leaves[leaf], which)] = True
    assert seen.all()


def test_one_edit_pairs():
    for a, b in (("abcde", "abxde"), ("abcde", "abdde"), ("aab", "ab"), ("abc", "ab"), ("abc", "bc"), ("abca", "cab"), ("abab", "baba")):
        got = one_edit(letters(np.array([a], object), len(a)), letters(np.array([b], object), len(b)))
        assert bool(got[0]) == is_near(a, b), (a, b)
    assert counts(letters(np.array(["a" * 300], object), 300)).max() == 255


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Été, ÀB-cād×"), (2, None), (None, ""), (3, "x" * 200000)], "doc_id long, text string")
    assert [(r["doc_id"], r["word"]) for r in words_of(docs).collect()] == [(1, "Été"), (1, "Àb"), (1, "c"), (1, "d×"), (3, "x" * 200000)]
    assert spelling_variants(words_of(docs.limit(0))).count() == 0
