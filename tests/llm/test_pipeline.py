from __future__ import annotations

import corpus_pipeline
from churnkit.llm import repeats
from tests.llm.conftest import prose


def test_documents_become_batches(spark, documents, tmp_path):
    passage = prose(99, 120)
    texts = [prose(i, 120) for i in range(60)] + [prose(3, 120), prose(70, 60) + " " + passage, prose(71, 60) + " " + passage, None, "", "Too short."]
    documents([*enumerate(texts), (0, texts[0]), (None, prose(80, 120))]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert docs.columns == columns
        ids.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.select("doc_id").collect()))
    clean = [-1, *range(60), 61, 62]
    assert ids[1] == sorted([*clean, 0, 60])
    assert ids[2] == ids[3] == ids[4] == clean
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(clean)


def test_cut_characters_go(documents):
    # The second byte of both letters is the same and goes with the passage.
    passage = prose(5, 100)
    kept = repeats.with_passages_removed(documents([(1, "aé" + passage), (2, "bũ" + passage)])).collect()
    assert {r.doc_id: r.text for r in kept} == {1: "a", 2: "b"}


def test_short_shared_passages_go(spark, documents, tmp_path):
    # 51 short words, under 300 bytes.
    passage = " ".join(w[:5] for w in prose(98, 60).split())[:280]
    texts = [prose(500 + i, 150) + " " + passage + " " + prose(600 + i, 20) for i in range(2)]
    stage = dict(corpus_pipeline.STAGES)["repeated passages"]
    kept = stage(spark, documents([*enumerate(texts), (2, prose(7, 150))]), str(tmp_path)).orderBy("doc_id").collect()
    assert all(passage not in r.text and r.n_chars == len(r.text) for r in kept)
    assert kept[2].text == prose(7, 150)
