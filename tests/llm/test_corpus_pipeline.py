"""The whole pipeline over small folders of made-up documents, odd rows and none among them."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def run(spark, folder, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 20), 0) for i in range(40)] if docs else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_odd_rows(spark, tmp_path):
    good = [f"the committee of town {i} met on day {i * 7} and agreed to mend the old bridge number {i * 3} before winter" for i in range(20)]
    bad = [f"buy {i} !!! cheap $$$ click {i * 3} now >>> free {i * 5} win ### {i}" for i in range(20)]
    texts = [*good, *bad, good[0], good[0] + "  ", None, "", " \n"]
    docs = [(i, text, "en", "a" if i % 2 else None, 1) for i, text in enumerate(texts)]
    rows = run(spark, tmp_path, [*docs, docs[1], (None, good[2], None, None, None)]).collect()
    assert rows and {r.decoded for r in rows} <= {*texts, ""}
    copies = {r.doc_id for r in rows if r.decoded and r.decoded.strip() == good[0]}
    assert len(copies) <= 1


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0
