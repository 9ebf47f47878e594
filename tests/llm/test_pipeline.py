"""Stages of the corpus pipeline on invented documents with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_filtering_keeps_clean_documents_and_all_columns(spark, tmp_path):
    """Made-up texts, of which every sixth insults; with null and empty ones, a repeated row and columns named like scores."""
    texts = [f"plain words about subject {i} " * 5 + ("you idiot, you stupid idiot" if i % 6 == 0 else "") for i in range(600)]
    rows = [(i, t, "s", f"own {i}", 0.9) for i, t in enumerate([*texts, None, ""])]
    rows.append(rows[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxicity string, score double")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id >= 600 or r.doc_id % 6)
