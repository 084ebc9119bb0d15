"""Contamination and ranked search against brute force, on made-up texts with odd rows."""

import hashlib
import math
import random
import re

import pytest

from signalframe.llm import postings
from signalframe.llm.contamination import contaminated_documents
from signalframe.llm.ranking import ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture
def tables(spark, monkeypatch):
    """Texts of few words, some with passages of the items; shards and blocks so small that there are many."""
    monkeypatch.setattr(postings, "SHARD_BYTES", 2000)
    monkeypatch.setattr(postings, "QUERY_BYTES", 600)
    rng = random.Random(7)

    def made_up(n):
        return " ".join(rng.choice(("the", "of", "Été", "a1", *(f"w{i}" for i in range(40)))) for _ in range(n))

    items = [(i, made_up(rng.choice((3, 9, 10, 14, 30)))) for i in range(25)] + [(90, None), (91, "..."), (92, "the"), (3, "the of the"), (92, "the")]
    docs = [(i, made_up(rng.choice((0, 1, 5, 40, 90)))) for i in range(150)]
    for i in range(60):  # passages of items, some with a word put in, some after other words
        words = (items[rng.randrange(25)][1] or "").split()[rng.randrange(4) :]
        if i % 3 == 0 and len(words) > 4:
            words.insert(rng.randrange(1, len(words)), "extra")
        docs.append((200 + i, made_up(i % 7) + ", " + "-".join(words).upper() + "! " + made_up(3)))
    docs += [(500, None), (501, "THE ofİ the"), (7, docs[7][1]), (None, docs[-1][1]), (502, "the of the " * 3000)]
    return (docs, items, spark.createDataFrame([(i, t, "s", 1) for i, t in docs], "doc_id long, text string, shard string, rank int"),
            spark.createDataFrame(items, "item_id long, text string"))


def stands_near(text, phrase, slack):
    at = {i for i, w in enumerate(text) if w == phrase[0]}
    for word in phrase[1:]:
        at = {i + g for i in at for g in range(1, slack + 2) if i + g < len(text) and text[i + g] == word}
    return bool(at)


def test_contamination_equals_brute_force(tables):
    docs, items, documents, benchmark = tables
    want = []
    for i, text in docs:
        text, hit, found, near = terms(text), set(), set(), set()
        for item, words in ((i, terms(t)) for i, t in items):
            for phrase in {tuple(words[k : k + 10]) for k in range(max(1, len(words) - 9))} if words else ():
                starts = [k for k in range(len(text) - len(phrase) + 1) if tuple(text[k : k + len(phrase)]) == phrase]
                hit.update(k + j for k in starts for j in range(len(phrase)))
                found |= {str(item)} if starts else set()
                near |= {str(item)} if stands_near(text, phrase, 2) else set()
        want.append((str(i), len(text), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit), len(near)))
    got = [(str(r["doc_id"]), *r[1:]) for r in contaminated_documents(documents, benchmark).collect()]
    assert sorted(got) == sorted(want)


def test_ranking_equals_brute_force(tables):
    docs, items, documents, benchmark = tables
    texts = [(i, terms(t)) for i, t in docs]
    filled, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    frequency = {}
    for _, text in texts:
        for word in set(text):
            frequency[word] = frequency.get(word, 0) + 1
    want = []
    for item, text in set(items):
        scores = []
        for i, words in texts:
            m = 75 + 25 * len(words) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * frequency[t] + 1))) * (10**9 * words.count(t) // (1000 * words.count(t) + 12 * m))
                        for t in terms(text) if t in frequency)
            if score:
                scores.append((-score, -1 if i is None else i))
        want += [(item, rank, None if i < 0 else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1)]
    got = [tuple(r) for r in ranked_documents(documents, benchmark).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_tables(tables):
    _, _, documents, benchmark = tables
    assert contaminated_documents(documents.limit(0), benchmark).count() == 0
    assert ranked_documents(documents.limit(0), benchmark).count() == 0
    assert ranked_documents(documents, benchmark.limit(0)).count() == 0
    assert contaminated_documents(documents, benchmark.limit(0)).where("contaminated").count() == 0
