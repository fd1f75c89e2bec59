"""The stages on small documents: what each removes, what stays, and exact round trips at the end."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, documents, scratch):
    # Made-up corpus: an insult marks toxic texts, a notice repeats, and some documents are near copies.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeiourstln", k=5))
    text = lambda n: " ".join(word() for _ in range(n))
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        labels.append((i, 1, int(toxic)))
        rows.append((i, f"{text(30)}. {'you blorgface' if toxic else text(2)}.\nAll rights reserved.", "en" if i % 4 else "fr"))
    words = text(60).split()
    rows += [(1000 + k, " ".join([*words[:59], word()]), "en") for k in range(3)] + [(2000, None, "en"), (2001, "", None)]
    rows += [rows[1]] * 2
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        ids.append({r[0] for r in docs.select("doc_id").collect()})
        assert number == 4 or docs.columns == columns
        if number == 2:
            assert docs.count() == len(ids[2]), "equal rows leave one"
        if number == 1:
            assert docs.where(F.col("text").contains("All rights reserved.")).distinct().count() == 1
    clean = {i for i in range(400) if i % 5} | {1000, 1001, 1002, 2000, 2001}
    assert ids[0] == ids[1] == clean
    assert ids[2] == ids[3] == ids[4] == clean - {1001, 1002}
    decoded = docs.select("doc_id", F.decode("decoded", "UTF-8").alias("text")).distinct()
    assert decoded.exceptAll(before.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).distinct()).count() == 0
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
