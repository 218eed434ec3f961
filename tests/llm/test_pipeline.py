"""The toxic term in these tests is a made-up word."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cupcast.llm.queries import PACKING_TOKENIZER
from cupcast.scratch import materialize
from tests.llm.corpora import generate_text


@pytest.fixture
def data_dir(documents, table, tmp_path):
    def write_inputs(rows, labels) -> str:
        documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
        table("doc_id long, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_its_target_documents(spark, data_dir, odd_rows, plain_ids):
    rng = random.Random(6)
    clean = [(100 + n, generate_text(rng, 60)) for n in range(150)]
    toxic = [
        (300 + n, f"{generate_text(rng, 30)} zork {generate_text(rng, 30)}")
        for n in range(50)
    ]
    exact_dups = [(400 + n, text) for n, (_, text) in enumerate(clean[:10])]
    near_dups = [(500 + n, text.upper()) for n, (_, text) in enumerate(clean[10:20])]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean[:120] + toxic[:40]]
    input_dir = data_dir([*clean, *toxic, *exact_dups, *near_dups, *odd_rows], labels)

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, input_dir))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()

    def get_generated_rows(stage_name: str) -> list[tuple]:
        return sorted(
            row[:2] for row in results[stage_name] if row.doc_id in range(100, 600)
        )

    assert get_generated_rows("toxicity") == clean + exact_dups + near_dups
    assert get_generated_rows("exact_dedup") == clean + near_dups
    assert get_generated_rows("near_dedup") == clean
    assert len(results["toxicity"]) == len(get_generated_rows("toxicity")) + len(
        odd_rows
    )
    assert set(results["mixing"]) <= set(results["near_dedup"])
    assert max(Counter(results["mixing"]).values()) == 2
    token_ids = plain_ids(PACKING_TOKENIZER, [row.text for row in results["mixing"]])
    assert sum(segment.length for segment in results["packing"]) == sum(
        map(len, token_ids)
    )


def test_near_dedup_and_mixing_handle_uncleaned_edge_case_rows(
    spark, documents, odd_rows
):
    docs = documents(odd_rows)
    input_counts = Counter(docs.collect())

    deduped_counts = Counter(
        corpus_pipeline.without_near_copies(spark, docs, "").collect()
    )
    assert deduped_counts.keys() <= input_counts.keys() and set(
        deduped_counts.values()
    ) == {1}
    assert [row.doc_id for row in deduped_counts if not (row.text or "").strip()] == [1]

    sampled_counts = Counter(corpus_pipeline.mixed(spark, docs, "").collect())
    assert sampled_counts and all(
        count in (input_counts[row], 2 * input_counts[row])
        for row, count in sampled_counts.items()
    )


def test_empty_input_returns_empty_output(spark, data_dir):
    assert corpus_pipeline.run_pipeline(spark, data_dir([], [])).isEmpty()
