import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, random_text

METADATA_SCHEMA = "lang string, source string, n_chars bigint"
BOILERPLATE_NOTICE = "This notice stands at the top of many of the documents."


def run_pipeline_stages(
    spark, data_path, rows: list[tuple], benchmark_items: list[tuple]
) -> dict:
    """Run the pipeline and return its input documents and each stage's output, keyed by name."""
    documents(spark, rows, METADATA_SCHEMA).write.parquet(
        str(data_path / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(data_path / "benchmark.parquet"))
    corpus_pipeline.run(spark, str(data_path), data_path)
    names = ["documents", *dict(corpus_pipeline.STAGES)]
    return {
        name: spark.read.parquet(str(data_path / f"{name}.parquet")) for name in names
    }


def test_each_stage_removes_only_expected_documents(spark, tmp_path, plain_ids):
    rng = random.Random(15)
    texts = {n: random_text(rng, 60) for n in range(12)}
    dirty_texts = {n: f"{BOILERPLATE_NOTICE}\n{texts[n]}" for n in range(5)}
    dirty_texts |= {
        -1: BOILERPLATE_NOTICE,
        20: "12 34",
        21: f"{texts[6]} more",
        22: f"{texts[7][:120]} so it goes",
    }
    pairs = [*(texts | dirty_texts).items(), *EDGE_CASE_DOCUMENTS]
    rows = [
        (n, text, None if n == 8 else "en", None, len(text or "")) for n, text in pairs
    ]
    tables = run_pipeline_stages(
        spark, tmp_path, rows, [(1, "So, it goes!"), (2, None)]
    )

    *filtered_dfs, packed_df = tables.values()
    ids_by_stage = [bag(df, "doc_id") for df in filtered_dfs]
    removed_ids = [
        sorted(n for (n,) in (before - after).elements())
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [[20, 9001, 9002, 9003], [-1], [21, 9007], [22]]
    assert all(df.dtypes == filtered_dfs[0].dtypes for df in filtered_dfs)

    expected = Counter(
        (n, text, len(text)) for n, text in (texts | {4: dirty_texts[4]}).items()
    )
    assert (
        bag(
            filtered_dfs[-1].filter("doc_id BETWEEN 0 AND 11"),
            "doc_id",
            "text",
            "n_chars",
        )
        == expected
    )
    assert bag(packed_df.filter("piece = 0"), "doc_id") == ids_by_stage[-1]

    sequence_rows = spark.read.parquet(str(tmp_path / "sequences.parquet")).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    reconstructed = []
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        prefix = reconstructed.pop() if piece.piece else (piece.doc_id,)
        reconstructed.append(
            (*prefix, *sequences[piece.sequence_id][piece.offset :][: piece.length])
        )
    retained_docs = filtered_dfs[-1].select("doc_id", "text").collect()
    assert max(map(len, sequences.values())) == 2048
    assert Counter(reconstructed) == Counter(
        (n, *plain_ids("byte_bpe_50k.json", text), 0) for n, text in retained_docs
    )


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled words", None, None, None)]])
def test_handles_empty_or_unlabelled_input(spark, tmp_path, rows):
    assert {
        df.count() for df in run_pipeline_stages(spark, tmp_path, rows, []).values()
    } == {len(rows)}
