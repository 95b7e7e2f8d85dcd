"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from chalkline.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    frame,
    brute_force_similar_pairs,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import shingles


def test_pipeline_packs_clean_deduplicated_documents(spark, sample_dir):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).select("doc_id").collect()
    }
    texts = read_column_by_id(sample_dir, "documents", "text")
    quality, toxic = (
        read_column_by_id(sample_dir, "labels", name) for name in ("quality", "toxic")
    )
    text_counts = Counter(texts.values())

    def retention_rate(predicate) -> float:
        ids = [
            doc_id
            for doc_id in quality
            if text_counts[texts[doc_id]] == 1 and predicate(doc_id)
        ]
        return len(packed_ids.intersection(ids)) / len(ids)

    assert retention_rate(lambda doc_id: quality[doc_id] and not toxic[doc_id]) > 0.9
    assert retention_rate(lambda doc_id: not quality[doc_id]) < 0.05
    assert retention_rate(lambda doc_id: toxic[doc_id]) < 0.35
    assert not brute_force_similar_pairs(
        {doc_id: set(map(hash, shingles(texts[doc_id]))) for doc_id in packed_ids}
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.001")
    labelled_df = read_table(spark, input_dir, "documents").join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    text = labelled_df.filter("quality = 1 AND toxic = 0").sort("doc_id").first().text
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, text),
        (None, text),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows),
        "score",
        "selected",
        "is_toxic",
        "row",
        "component_id",
        "a.b",
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and {row[2:] for row in docs.collect()} == {
            ("clash",) * 6
        }
        assert stage(spark, docs.limit(0), input_dir).isEmpty()
        stage(spark, docs, input_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    doc_counts = Counter(row.doc_id for row in docs.filter("start = 0").collect())
    assert (doc_counts[20], doc_counts[21], doc_counts[None]) == (1, 0, 1)


def test_toxicity_stage_learns_rare_terms_from_full_labelled_set(spark, tmp_path):
    # x0 to x999 are synthetic toxic terms, each in just enough documents to separate the classes.
    df = spark.range(24_000).selectExpr(
        "id AS doc_id",
        "concat('w', id % 12, if(id < 12000, ' x', ' y'), id % 12000 DIV 12) AS text",
        "int(id < 12000) AS toxic",
    )
    df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    filtered_df = corpus_pipeline.drop_toxic(spark, df, str(tmp_path))
    assert Counter(row.toxic for row in filtered_df.collect()) == {0: 12_000}
