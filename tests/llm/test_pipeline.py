"""The pipeline from documents to packed pieces. Texts, labels and columns are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, perplexity string, `limit` int, kept boolean, node string, size int"
SYLLABLES = ("ka", "ro", "mi", "tes", "lu", "zor", "pi", "en", "da")


def test_clashing_columns_pass_unchanged(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda words, extra=(): " ".join(rng.choice([*extra, "".join(rng.choices(SYLLABLES, k=2))]) for _ in range(words))
    texts = [prose(80) for _ in range(120)] + [prose(80, ["grubwort"] * 30) for _ in range(60)]
    texts += [texts[0], texts[0], None, "", "ka"]
    rows = [(k, t, "en", f"s{k % 2}", 1, f"t{k}", None, k, k % 2 == 0, "n", -k) for k, t in enumerate(texts)]
    rows.append((None, prose(80), None, None, None, None, None, None, None, None, None))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 120), int(k >= 120)) for k in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, given = spark.read.parquet(f"{tmp_path}/documents.parquet"), {r[0]: tuple(r) for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert docs.columns == list(spark.read.parquet(f"{tmp_path}/documents.parquet").columns), name
        assert found and all(tuple(r) == given[r["doc_id"]] for r in found), name
        docs = spark.createDataFrame(found, SCHEMA)
        ids = [r["doc_id"] for r in found]
        if name != "mixture":  # which leaves out documents of sources that have more than their share
            assert len({i for i in ids if i is not None and i < 120}) > 115, name  # clean texts stay
        assert not [i for i in ids if i is not None and 120 <= i < 180], name
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
