"""Topic modeling of report narratives with latent Dirichlet allocation."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.functions.json_values import evaluate_once
from sightline.functions.text import words
from sightline.learning.lda import TopicModel, fit_topics, infer_topic_distributions
from sightline.operators.merge import first_per_key, get_latest_reports
from sightline.operators.skew import repartition_if_small
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize, materialize_with_count
from sightline.sources.tables import empty_table

_NUM_FEATURES = 1 << 15
_NUM_PASSES = 16
_NUM_TOP_TERMS = 6

_REPORT_TOPICS_SCHEMA = (
    "report_number bigint, topic int, top_terms string, weight double, is_main boolean"
)


def _get_stop_words(doc_freq_df: DataFrame, report_count: int) -> list[str]:
    """Return English stop words plus the words that appear in more than half of the reports.

    The latter are safe to collect: there are fewer than twice the average word count of a report.
    """
    frequent_words = doc_freq_df.where(
        F.col("count") > max(report_count / 2, 1)
    ).collect()
    return [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *(row.word for row in frequent_words),
    ]


def _get_top_terms(model: TopicModel, vocabulary_df: DataFrame) -> DataFrame:
    """Return the most probable features of each topic.

    Each feature is labeled with the word of highest document frequency that hashes to it.
    """
    top_features = [
        {"topic": topic, "feature": feature, "probability": probabilities[feature]}
        for topic, probabilities in enumerate(
            (model.topics / model.topics.sum(axis=0)).T
        )
        for feature in np.argsort(-probabilities, kind="stable")[:_NUM_TOP_TERMS]
    ]
    top_features_df = vocabulary_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(top_features), "topic int, feature int, probability double"
    )
    word_features_df = vocabulary_df.withColumn(
        "feature", F.get(F.unwrap_udt("features")["indices"], 0)
    )
    candidates_df = word_features_df.join(F.broadcast(top_features_df), "feature")
    return (
        first_per_key(
            candidates_df, ["topic", "feature"], [F.desc("count"), F.asc("word")]
        )
        .groupBy("topic")
        .agg(F.expr("sort_array(collect_list((probability, word)), false) AS terms"))
        .selectExpr(
            "topic", "terms.probability AS probabilities", "terms.word AS terms"
        )
    )


def find_topics(warehouse: DataFolder, topics: int = 8) -> DataFrame:
    """Return one row per report and topic, with the topic's top terms and ``weight`` in the report.

    Feature hashing covers the whole vocabulary. Each training pass samples, with replacement,
    about as many reports as the corpus holds, so at any corpus size about one in nine million is
    never sampled. A report's weights sum to 1. If it has no words left after filtering, they are
    uniform and no topic is flagged ``is_main``. Each topic's top terms and their probabilities
    are written to ``narrative_topics``.
    """
    narratives_df, report_count = materialize_with_count(
        repartition_if_small(
            get_latest_reports(warehouse.current("report_history"), "observed")
        )
    )
    if not report_count:
        return empty_table(warehouse.spark, StructType.fromDDL(_REPORT_TOPICS_SCHEMA))
    long_words = F.filter(words("observed"), lambda word: F.length(word) > 2)
    tokenized_df = narratives_df.fillna("").select(
        "number", evaluate_once(long_words).alias("words")
    )
    report_words_df = tokenized_df.select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    doc_freq_df = materialize(report_words_df.groupBy("word").count())
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="telling",
        stopWords=_get_stop_words(doc_freq_df, report_count),
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="telling", outputCol="features"
    )

    def vectorize(df: DataFrame) -> DataFrame:
        return hashing_tf.transform(remover.transform(df)).drop("words", "telling")

    term_freq_df = materialize(vectorize(tokenized_df))
    model = fit_topics(
        term_freq_df, _NUM_FEATURES, topics, _NUM_PASSES, word_prior=0.01, seed=0
    )
    vocabulary_df = vectorize(doc_freq_df.withColumn("words", F.array("word")))
    top_terms_df = warehouse.store(
        "narrative_topics", _get_top_terms(model, vocabulary_df)
    )
    terms_by_topic = dict(
        top_terms_df.selectExpr("topic", "array_join(terms, ' ')").collect()
    )

    topic_labels = F.lit([terms_by_topic.get(topic, "") for topic in range(topics)])
    return (
        infer_topic_distributions(term_freq_df, model)
        .select("*", F.posexplode("mix").alias("topic", "share"))
        .select(
            F.col("number").alias("report_number"),
            "topic",
            F.get(topic_labels, "topic").alias("top_terms"),
            F.expr("if(array_max(mix) > 0, share, 1 / size(mix)) AS weight"),
            F.expr(
                "share > 0 AND topic + 1 = array_position(mix, array_max(mix)) AS is_main"
            ),
        )
    )
