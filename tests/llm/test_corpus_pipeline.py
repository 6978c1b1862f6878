"""The pipeline over a corpus made up for this test."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(900)]
    clean = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(30)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*clean, clean[0], "### $$$", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == list(enumerate(clean))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(30))
