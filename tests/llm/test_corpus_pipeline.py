"""Tests for the five corpus pipeline stages, using sample documents with injected test cases."""

import pytest

import corpus_pipeline
from riskloom.llm.corpus import read_corpus_table
from riskloom.workspace import materialize_as_parquet


@pytest.fixture
def write_corpus(spark, tiny_dir, tmp_path):
    def write(documents):
        documents.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = read_corpus_table(spark, tiny_dir, "benchmark")
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_documents(spark, tiny_dir, frame, write_corpus):
    samples = read_corpus_table(spark, tiny_dir, "documents")
    benchmark_text = read_corpus_table(spark, tiny_dir, "benchmark").first().text
    # Reverse the sample words so the synthetic documents do not duplicate existing text.
    words = " ".join(
        row.text for row in samples.filter("lang = 'en'").collect()
    ).split()[::-1]
    first, second, third = (" ".join(words[n : n + 3000]) for n in (0, 3000, 6000))
    texts = [
        None,
        "12 34",
        first,
        first.upper(),
        second,
        f"{second} more",
        f"{third} {benchmark_text}",
    ]
    injected_rows = [(1000 + n, text, "en", None, None) for n, text in enumerate(texts)]
    folder = write_corpus(samples.union(frame(samples.schema.toDDL(), injected_rows)))

    docs = read_corpus_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize_as_parquet(stage(spark, docs, folder), name)
        assert filtered_docs.dtypes == samples.dtypes
        input_rows, output_rows = set(docs.collect()), set(filtered_docs.collect())
        assert output_rows <= input_rows and len(output_rows) > 0.9 * len(input_rows)
        dropped_ids[name] = {
            row.doc_id for row in input_rows - output_rows if row.doc_id >= 1000
        }
        docs = filtered_docs
    assert dropped_ids == {
        "language_id": {1000, 1001},
        "exact_dedup": {1002},
        "near_dedup": {1005},
        "decontamination": {1006},
    }
    packed_df = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in output_rows
    }


def test_empty_corpus_produces_no_sequences(spark, tiny_dir, write_corpus):
    folder = write_corpus(read_corpus_table(spark, tiny_dir, "documents").limit(0))
    assert corpus_pipeline.run(spark, folder).collect() == []
