"""All stages of the corpus pipeline, on made-up texts with odd rows and clashing column names."""

import random

import corpus_pipeline

NAMES = ("score", "id", "hash", "row", "cuts", "document", "kept")


def test_stages_keep_clean_texts_and_drop_copies(spark, tmp_path):
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice("abcdefghij") + rng.choice(("ane", "ter", "ion", "ly", "est")) + str(rng.randrange(90)) for _ in range(n)) + "."

    good = [prose(120) for _ in range(60)]
    junk = ["$$$ CLICK!!! " * rng.randrange(20, 60) for _ in range(60)]
    shared = prose(70)
    docs = list(enumerate(good + junk))
    docs += [(200, good[3]), (201, " " + good[3].replace(" ", "  ")), (202, good[4] + " more"), (203, prose(50) + " " + shared), (204, prose(60) + " " + shared), (3, good[3])]
    docs += [(300, None), (301, ""), (302, prose(30_000)), (None, prose(80))]
    table = spark.createDataFrame([(i, t, len(t or ""), *"x" * len(NAMES)) for i, t in docs], "doc_id long, text string, n_chars int, " + ", ".join(f"{c} string" for c in NAMES))
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    at, kept = table, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = corpus_pipeline.written(stage(spark, at, str(tmp_path)), "stage")
        assert at.columns == table.columns, name
        kept.append({(r["doc_id"], r["text"]): r for r in at.collect()})
        assert all(r["score"] == r["cuts"] == "x" for r in kept[-1].values())
        assert at.count() == len(kept[-1]) or name == "quality classifier"
    ids = [{i for i, _ in k} for k in kept]
    assert set(range(60)) <= ids[0] and not ids[0] & set(range(60, 120))
    assert {3, 200, 201} & ids[1] == {201} and set(range(60)) - {3} <= ids[1]
    assert len({4, 202} & ids[2]) == 1 and {203, 204, 302, None} <= ids[2]
    texts = {i: t for i, t in kept[3]}
    assert {203, 204, 302, None} <= set(texts) and sum(shared[10:-20] in texts[i] for i in (203, 204)) == 1
    assert all(r["n_chars"] == len(t or "") for (_, t), r in kept[3].items())
    pieces = corpus_pipeline.STAGES[-1][1](spark, at, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == ids[3]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_whole_texts_go_to_python_few_at_a_time(spark, tmp_path, monkeypatch):
    """Every step that hands whole texts to Python runs with the small batches, however many rows a partition has."""
    from signalframe.llm import passages, scratch

    sizes = {}

    def noted(df, name):
        sizes[name] = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return scratch.written(df, name)

    monkeypatch.setattr(corpus_pipeline, "written", noted)
    monkeypatch.setattr(passages, "written", noted)
    docs = spark.createDataFrame([(i, f"made up text {i} for this test") for i in range(8)], "doc_id long, text string")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    passages.shared_passages(docs)
    assert {sizes[name] for name in ("good_documents", "matches", "passages")} == {scratch.TEXTS_AT_ONCE}


def test_quality_keeps_no_second_copy_of_texts(spark, tmp_path, monkeypatch):
    columns = []

    def noted(df, name, write=corpus_pipeline.written):
        columns.extend(df.columns)
        return write(df, name)

    monkeypatch.setattr(corpus_pipeline, "written", noted)
    docs = spark.createDataFrame([(i, f"made up text {i} for this test") for i in range(8)], "doc_id long, text string")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    assert columns and "text" not in columns
