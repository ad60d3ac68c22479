import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array

from sightline.learning import lda, topics
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize
from tests.support import report, collect_tuples, write_table


def test_blockwise_lda_matches_mllib_model_and_topic_distributions(spark, monkeypatch):
    monkeypatch.setattr(lda, "_BLOCK_WORDS", 200)
    words_expr = "transform(array_repeat(id, int(id % 23)), (x, n) -> id % 3 * 9 + hash(x, n) % 8)"
    words_df = spark.range(0, 200, 1, 3).selectExpr(
        "id AS number", f"{words_expr} AS words"
    )
    hashing_tf = HashingTF(numFeatures=64, inputCol="words", outputCol="features")
    documents_df = materialize(hashing_tf.transform(words_df))
    estimator = LDA(k=3, maxIter=4, subsamplingRate=1.0, learningOffset=1.0, seed=7)
    mllib_model = estimator.setTopicConcentration(0.01).fit(documents_df)

    model = lda.fit_topics(
        documents_df, 64, topics=3, passes=4, word_prior=0.01, seed=7
    )
    assert model.topics == pytest.approx(mllib_model.topicsMatrix().toArray(), rel=1e-8)
    assert model.mix_prior == pytest.approx(
        mllib_model.estimatedDocConcentration().values, rel=1e-8
    )
    distributions = dict(
        collect_tuples(lda.infer_topic_distributions(documents_df, model))
    )
    expected_df = mllib_model.transform(documents_df).select(
        "number", vector_to_array("topicDistribution")
    )
    assert distributions == {
        number: pytest.approx(dist, rel=1e-8)
        for number, dist in collect_tuples(expected_df)
    }


def test_resampled_reports_are_inferred_once_per_pass(spark, tmp_path, monkeypatch):
    inferred_count = spark.sparkContext.accumulator(0)
    sampled_count = spark.sparkContext.accumulator(0)
    original_infer = lda._infer

    def counting_infer(block, *args):
        inferred_count.add(len(block.worded))
        sampled_count.add(int(block.copies.sum()))
        return original_infer(block, *args)

    monkeypatch.setattr(lda, "_infer", counting_infer)
    reports = [
        report(n, observed=("tracks", "howl", "truck")[n % 3]) for n in range(600)
    ]
    write_table(tmp_path, "report_history", reports)
    topics_df = topics.find_topics(
        DataFolder(spark, tmp_path / "data", tmp_path), topics=2
    )
    assert len(collect_tuples(topics_df)) == 2 * 600
    assert sampled_count.value == pytest.approx(600 * (16 + 1), rel=0.05)
    assert inferred_count.value == pytest.approx(
        600 * (16 * (1 - 1 / np.e) + 1), rel=0.05
    )
