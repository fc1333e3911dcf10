"""Pipeline stages on rows with missing ids, repeated rows and clashing columns."""

import random

import corpus_pipeline


def test_stages_accept_odd_rows(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(120))
    copied = prose()
    texts = [copied, copied + " end", prose(), prose(), None, "", prose()]
    rows = [(n, t, "a", 0.5) for n, t in enumerate(texts)] + [(None, prose(), None, None), (3, texts[3], "a", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, position double")
    spark.createDataFrame([(0, texts[6])], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", "position"], name
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert kept == [[0, 1, 2, 3, 3, 6, None], [0, 2, 3, 3, 6, None], [0, 2, 3, 3, None], [0, 2, 3, 3, None]]
    mixed = corpus_pipeline.source_mix(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= {0, 2, 3, None} and all(0 <= r.position <= 1 for r in mixed)
    assert [r.position for r in mixed] == sorted(r.position for r in mixed)
