"""Check Python worker usage: each Python operator in a stage needs one worker per task, which loads its own libraries."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from lumaframe.ml.stages import (
    DESCRIPTOR_LENGTHS,
    DescriptorExtractor,
    VisualWordsModel,
)
from lumaframe.operators.classifiers import LinearClassifier
from lumaframe.operators.codebook import Codebook
from tests.support.plans import executed_nodes


def images(spark):
    pixels_expr = "if(id = 3, NULL, unhex(repeat(sha2(string(id), 256), 96))) AS pixels"
    return spark.range(40, numPartitions=2).selectExpr("id", pixels_expr)


def count_workers_per_task(executed_df) -> int:
    return sum(node.name == "ArrowEvalPython" for node in executed_nodes(executed_df))


@pytest.mark.parametrize("method", DESCRIPTOR_LENGTHS)
def test_extraction_pooling_and_classification_share_one_worker(spark, method):
    rng = np.random.default_rng(5)
    codebook = Codebook(rng.random((6, DESCRIPTOR_LENGTHS[method])))
    weights = rng.normal(size=(3, 6))
    stages = [
        DescriptorExtractor(method=method),
        VisualWordsModel.of(codebook, "max_distances"),
        LinearClassifier(labels=[2, 5, 8], weights=weights, intercepts=np.zeros(3)),
    ]
    classified_df = PipelineModel(stages).transform(images(spark))
    pooled_rows = classified_df.select(
        "descriptors", codebook.bags("descriptors")["max_distances"]
    ).collect()
    expected = [
        None if descriptors is None else 2 + 3 * (weights @ bag).argmax()
        for descriptors, bag in pooled_rows
    ]

    predictions_df = classified_df.select("prediction")
    assert [
        row.prediction for row in predictions_df.collect()
    ] == expected and expected[3] is None
    assert count_workers_per_task(predictions_df) == 1
