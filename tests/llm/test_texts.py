"""Tokens, packing, languages, quality, licences, page text and vector search on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from signalframe.llm import language, neighbours, quality
from signalframe.llm.licenses import TEMPLATES, accepts, compiled, license_matches
from signalframe.llm.main_text import extracted
from signalframe.llm.neighbours import nearest
from signalframe.llm.packing import packed_documents, packing_plan
from signalframe.llm.sentencepiece_ids import decoded, encoded
from signalframe.llm.words import ALPHANUMERIC, text_bytes, words

#: Made up for the test: marks beside letters, special token names, runs of spaces, accents, digits.
ODD = [None, "", " ", "Don't stop,now!  (ok)", "<|endoftext|> a<|startoftext|>", "é́ à la carte;l'été", "x1y22 3.14 ...a\n\n b\t", "日本語 😀 ▁x", "the " * 3000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packed_documents(documents(spark, ODD)).toPandas().sort_values(["sequence_id", "offset"])
    want = []
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(i, k // 2048, k, len(ids[k : k + 2048]), zlib.crc32(np.array(ids[k : k + 2048], "<u4").tobytes())) for k in range(0, len(ids), 2048)]
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    before = got.groupby("sequence_id")["length"].cumsum() - got["length"]
    assert (before == got["offset"]).all() and got.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packed_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_plan_closes_gaps_exactly():
    assert packing_plan({7: 2, 3: 2, 5: 1, 2: 1, 1: 3}, 10)[1] == 3
    runs, used = packing_plan({6: 5, 10: 2}, 10)
    assert used == 7 and len(runs) == 2


def test_sentencepiece_parity_and_round_trip(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = encoded(documents(spark, ODD))
    assert {r["doc_id"]: list(r["ids"]) for r in got.collect()} == {i: own.encode(t or "") for i, t in enumerate(ODD)}
    back = {r["doc_id"]: r["text"] for r in decoded(got).collect()}
    assert back == {i: own.decode(own.encode(t or "")) for i, t in enumerate(ODD)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schl", "ung", "ver"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))

    names = [rng.choice(["aa", "bb"]) for _ in range(300)]
    model = language.fit([text(n).encode() for n in names], names)
    rows = documents(spark, [text("aa"), text("bb"), None, "12 34 !", ""])
    got = [(r["lang_pred"], r["score"]) for r in language.with_language(rows, model).orderBy("doc_id").collect()]
    assert [n for n, _ in got] == ["aa", "bb", "und", "und", "und"] and all(0 <= s <= 1 for _, s in got)


def test_languages_are_calibrated_on_texts_held_back():
    texts, names = [b"kato mika toka"] * 40 + [b"schlung verung"] * 40, ["aa"] * 40 + ["bb"] * 40
    wrong = [i % 4 == 0 for i in range(80)]
    mixed = [{"aa": "bb", "bb": "aa"}[n] if w and i % 8 == 0 else n for i, (n, w) in enumerate(zip(names, wrong))]
    sure, unsure = language.fit(texts, names, wrong), language.fit(texts, mixed, wrong)
    assert sure.temperature < unsure.temperature
    assert language.fit(texts, names, [True] * 80).languages == ["aa", "bb"]


def test_quality_of_held_out_texts():
    rng = random.Random(3)

    def text(good):
        marks = "" if good else "$$$"
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + marks for _ in range(rng.randrange(20, 400))).encode()

    labels = np.array([i % 3 > 0 for i in range(240)], int)
    net = quality.fit([text(x) for x in labels], labels, steps=150)
    score = quality.probabilities(net, pa.array([text(i % 2) .decode() for i in range(60)] + [None, "", "a"]))
    assert ((score[:60] >= quality.ACCEPT) == [i % 2 == 1 for i in range(60)]).mean() > 0.95
    assert len(score) == 63 and ((score >= 0) & (score <= 1)).all()


def test_quality_filters_answer_at_every_byte():
    net = quality.fit([b"abcdefgh" * 9, b"$$$ " * 20] * 8, np.array([1, 0] * 8), steps=5)
    row = np.random.default_rng(1).integers(97, 123, (3, quality.HALF + quality.FILTER - 1), np.uint8)
    moved = np.roll(row, 1, axis=1)
    moved[:, 0] = row[:, 0]
    many = np.tile(row, (50, 1))
    assert len(quality._pool(quality._by_pairs(net.filters), many)) == len(many)
    for rows in (row, moved):
        want = [[max(sum(net.filters[k, r[i + k], f] for k in range(quality.FILTER)) for i in range(quality.HALF)) for f in range(quality.FILTERS)] for r in rows]
        assert np.allclose(quality._pool(quality._by_pairs(net.filters), rows)[:, :-1], want, atol=1e-4)


def test_license_templates(spark):
    def hashed(text):
        return words(*text_bytes(pa.array([text])), ALPHANUMERIC).hash

    automaton = compiled("x", "some terms <<optional>> of use <<end>> by <<any:2>> apply")
    for text, right in (("Some terms by me apply", True), ("some terms of use by A. B. apply", True), ("some terms by a b c apply", False),
                        ("some terms of by a apply", False), ("some terms by apply!", True), ("some terms", False)):
        assert accepts(automaton, hashed(text)) == right, text
    rows = documents(spark, ["The MIT-License; mit license", "GNU General Public License, version 3", None, "commit licenses", "CC BY-NC 4.0"])
    got = [tuple(r)[1:7] for r in license_matches(rows).orderBy("doc_id").collect()]
    assert got == [(5, 2, 1, 3, "mit", "mit"), (6, 1, 0, 0, "gpl", "gpl,gpl-3.0"), (0, 0, None, None, "", ""), (2, 0, None, None, "", ""),
                   (5, 1, 0, 0, "cc-by", "cc-by,cc-by-nc-4.0")]


def test_licenses_count_only_with_their_full_wording(spark):
    def text(label):
        return re.sub("<<any:2>>", "1.", re.sub("<<any:12>>", "the holder", re.sub("<<(optional|end)>>", "", TEMPLATES[label])))

    names = ["mit", "isc", "bsd-2-clause", "bsd-3-clause"]
    altered = [text("mit").replace("shall be included in all copies", "may be left out of all copies"), text("bsd-2-clause").replace("in binary form must", "in binary form may")]
    got = [r["labels"] for r in license_matches(documents(spark, [text(n) for n in names] + altered)).orderBy("doc_id").collect()]
    assert got == [*names, "", ""]


def test_main_text_of_pages(spark):
    head = "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a>menu</a></ul></nav>"
    pages = [
        (1, "http://a.x/1", head + "<article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<p>four</article><footer>f</footer>"),
        (2, "http://a.x/2", head + "<div class='ad'>buy</div><article><p>five</p><div class='comments'><p>me too</p></div></article>"),
        (3, "http://b.x/1", "<div id=sidebar>s</div><div class=post-12><p>six</p></div><!-- x"), (4, None, None), (5, "b", ""), (5, "b", "")]
    got = [(r["page_id"], r["text"]) for r in extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == [(1, "A & B one two three four"), (2, "five"), (3, "six"), (4, ""), (5, ""), (5, "")]


def test_main_text_of_a_host_with_several_layouts(spark):
    pages = [
        (1, "http://a.x/1", "<body class=home><article class='story sport'><p>one</p><p>two</p></article></body>"),
        (2, "http://a.x/2", "<body class=post><article class='story city'><h1>three</h1><p>four</p></article></body>"),
        (3, "http://b.x/1", "<body><section><div><p>five</p></div></section><div class=sidebar>s</div></body>"),
        (4, "http://b.x/2", "<body><div><section><p>six</p><ul><li>seven</li></ul></section></div></body>")]
    got = {r["page_id"]: r["text"] for r in extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "one two", 2: "three four", 3: "five", 4: "six seven"}


def test_main_text_of_a_host_with_and_without_articles(spark):
    pages = [
        (1, "http://a.x/1", "<body><div>menu</div><article><p>one</p></article></body>"),
        (2, "http://a.x/2", "<body><div class=text><p>two</p></div></body>"),
        (3, "http://a.x/3", "<body><div><p>three</p></div><article><footer>f</footer></article></body>")]
    got = {r["page_id"]: r["text"] for r in extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "one", 2: "two", 3: "three"}


def page_texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    return [r["text"] for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_main_text_leaves_out_what_all_pages_of_a_host_repeat(spark):
    page = "<body><div>Our shop is open</div><div><h2>Report</h2><p>text {0}</p><p>All rights reserved</p></div></body>"
    article = "<article><h2>Summary</h2><p>the longest text of page {0}</p><p>Read on in our shop</p></article>"
    pages = [("a.x", page.format(i)) for i in range(6)] + [("b.x", article.format(i)) for i in range(6)]
    copies = [("c.x", f"<body><ul><li>{i}</li></ul><article><p>the same long article</p><p>twice</p></article></body>") for i in range(7)]
    got = page_texts(spark, [*pages, *copies, ("d.x", page.format(0))])
    assert got == [f"text {i}" for i in range(6)] + [f"Summary the longest text of page {i}" for i in range(6)] + ["the same long article twice"] * 7 + [
        "Our shop is open Report text 0 All rights reserved"]


def test_main_text_in_parts_with_misleading_names(spark):
    pages = [
        ("a.x", "<article class='post category-social'><p>one</p></article>"),
        ("b.x", "<body class='has-sidebar'><div><p>two</p></div></body>"),
        ("c.x", "<article><h1>three</h1><div class='text with-ads'><p>four</p></div></article>"),
        ("d.x", "<article><h1>five</h1><div class='social'><p>six</p></div></article>"),
        ("d.x", "<article><h1>seven</h1><div class='social'><p>eight</p></div><div class=comments><p>me too</p></div></article>"),
        ("e.x", "<article class=social><p>nine</p></article><div id=comments><article class=comment><p>me too</p></article></div>")]
    assert page_texts(spark, pages) == ["one", "two", "three four", "five six", "seven eight", "nine"]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    vectors[100:160] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(df, df.where("vec_id % 50 = 0")).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 700, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(700), -score.round(12)))[:5].tolist()
        own = got[got["query_id"] == q].sort_values("rank")
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], score[own["vec_id"]])
    assert hits >= 0.9 * 5 * 14 and set(got["query_id"]) == set(range(0, 700, 50))


def test_nearest_vectors_in_several_shards(spark, monkeypatch):
    """An index goes to a task once for several blocks of queries; vectors of a rare length have no index in most shards."""
    for name, value in (("SHARD", 100), ("SHARDS", 4), ("QUERIES", 8), ("BLOCKS", 2)):
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(9).normal(size=(900, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, [1.0]), (2050, [2.0])], "vec_id long, embedding array<double>")
    got = nearest(df, df.where("vec_id % 25 = 0")).toPandas().sort_values(["query_id", "rank"])
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for q in range(0, 900, 25):
        own = got[got["query_id"] == q]
        hits += len(set(np.argsort(-(unit @ unit[q]))[1:6]) & set(own["vec_id"]))
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own["score"], unit[own["vec_id"]] @ unit[q])
    assert hits >= 0.98 * 5 * 36
    assert got[got["query_id"] >= 2000][["query_id", "vec_id"]].to_numpy().tolist() == [[2000, 2050], [2050, 2000]]
