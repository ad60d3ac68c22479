"""Latent Dirichlet allocation by online variational Bayes, optimized for many short documents.

Fits the same model as ``pyspark.ml.clustering.LDA`` given the same seed, with a subsampling rate
and a learning offset of 1. MLlib runs inference one document at a time and repeats it each time a
document is sampled. Here each task runs vectorized inference on blocks of documents, and Spark
aggregates the per-task sufficient statistics by word.

Each document is a row with a unique ``number`` and a sparse word count vector, ``features``.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
_TOLERANCE = 1e-3
# MLlib initializes each document's topic distribution from this seed, whatever the training seed.
_INFERENCE_SEED = 1_421_925_485

# Each task holds one chunk of documents in memory and processes it in CPU-cache-sized blocks.
_SLAB_BYTES, _BLOCK_WORDS = 8 << 20, 12_000
_STEPS_PER_BLOCK = 8

_BERNOULLI = np.array(
    [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510]
)
_DIGAMMA_SERIES = _BERNOULLI / np.arange(2, 18, 2)


class TopicModel(NamedTuple):
    """Dirichlet parameters of the topics (one row per word) and of the document-topic prior."""

    topics: np.ndarray
    mix_prior: np.ndarray


def _digamma_residual(x: np.ndarray) -> np.ndarray:
    """Compute ``digamma(x) - log(x + 6)``.

    Evaluates the asymptotic series at ``x + 6`` and subtracts the six recurrence terms.
    """
    inverse, pair_product = 1 / (x + 6), x * (x + 5)
    inverse_sq = inverse * inverse
    residual = inverse_sq * -_DIGAMMA_SERIES[-1]
    for coefficient in _DIGAMMA_SERIES[-2::-1]:
        residual -= coefficient
        residual *= inverse_sq
    residual -= 0.5 * inverse
    residual -= (
        (x + 2.5)
        * ((6 * pair_product + 40) * pair_product + 48)
        / (((pair_product + 10) * pair_product + 24) * pair_product)
    )
    # Match MLlib, whose digamma is lower by this amount (at most 3e-9). The difference is visible
    # in the sixth digit of a weight.
    mllib_inverse_sq = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    residual -= (
        mllib_inverse_sq * mllib_inverse_sq * (1 / 60 - mllib_inverse_sq * (1 / 126))
    )
    return residual


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 6) + _digamma_residual(x)


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    series = (
        1 / shifted
        + 0.5 / shifted**2
        + np.polyval(_BERNOULLI[::-1], shifted**-2) / shifted**3
    )
    return series + sum((x + n) ** -2 for n in range(6))


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``E[log(theta)]`` for ``theta ~ Dirichlet(alpha)``, column by column."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _sample_initial_gamma(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Draw Gamma samples with mean 1, using MLlib's RNG so that a seed gives the same values."""
    jvm = spark._jvm
    seed_ints = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_ints[0], seed_ints[1] = struct.unpack(">ii", struct.pack(">Q", seed % 2**64))
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_ints)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis
    )
    return np.array(gamma.sample(size).mkString(" ").split(), float)


class _DocumentChunk:
    """An in-memory chunk of documents.

    Consecutive rows with the same ``number`` are deduplicated and counted in ``copies``.
    ``worded`` holds the indices of the non-empty documents, longest first.
    """

    def __init__(self, batches: list[pa.RecordBatch]):
        numbers, words, counts = pa.concat_batches(batches).columns
        numbers = numbers.to_numpy()
        offsets = words.offsets.to_numpy()
        first_rows = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
        self.numbers = numbers[first_rows]
        self.copies = np.diff(first_rows, append=len(numbers))
        self._starts = offsets[first_rows]
        self._lengths = np.diff(offsets)[first_rows]
        self._words = words.values.to_numpy()
        self._counts = counts.values.to_numpy()
        self.worded = np.argsort(-self._lengths)[: np.count_nonzero(self._lengths)]

    def blocks(
        self, documents: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of document indices, word ids and zero-padded counts, one row per document.

        ``documents`` must be sorted longest first.
        """
        while len(documents):
            positions = np.arange(self._lengths[documents[0]])
            block, documents = np.split(
                documents, [max(1, _BLOCK_WORDS // len(positions))]
            )
            indices = self._starts[block, None] + positions
            mask = positions < self._lengths[block, None]
            counts = self._counts.take(indices, mode="clip") * mask
            yield block, self._words.take(indices, mode="clip"), counts


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_DocumentChunk]:
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _SLAB_BYTES:
            yield _DocumentChunk(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _DocumentChunk(buffer)


def _to_bag_of_words(documents: DataFrame) -> DataFrame:
    vector = F.unwrap_udt("features")
    return documents.select(
        "number", vector["indices"].alias("words"), vector["values"].alias("counts")
    )


def _compute_phi_factors(
    gamma: np.ndarray, exp_elog_beta: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return the per-topic and per-word factors of the count-weighted topic assignments (phi).

    A word's expected count in a topic is ``exp_elog_beta`` times the topic and word factors.
    """
    topic_factors = (gamma + 6) * np.exp(_digamma_residual(gamma))
    return topic_factors, counts / (
        (exp_elog_beta @ topic_factors[:, :, None])[:, :, 0] + 1e-100
    )


def _infer(
    slab: _DocumentChunk, word_odds: np.ndarray, prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet parameters (gamma), iterating until it converges."""
    inferred = np.zeros((len(slab.numbers), len(prior)))
    unconverged = slab.worded
    inferred[unconverged], mean_weights = start, np.full(len(prior), 1 / len(prior))
    while len(unconverged):
        remaining = []
        for block, words, counts in slab.blocks(unconverged):
            exp_elog_beta = word_odds.take(words, axis=0)
            gamma = inferred[block]
            active = np.ones(len(block), bool)
            for _ in range(_STEPS_PER_BLOCK):
                topic_factors, word_factors = _compute_phi_factors(
                    gamma, exp_elog_beta, counts
                )
                prev_gamma = gamma
                gamma = (
                    topic_factors * (word_factors[:, None] @ exp_elog_beta)[:, 0]
                    + prior
                )
                converged = np.flatnonzero(
                    active & (np.abs(gamma - prev_gamma) @ mean_weights <= _TOLERANCE)
                )
                inferred[block[converged]], active[converged] = gamma[converged], False
            inferred[block[active]] = gamma[active]
            remaining.append(block[active])
        unconverged = np.concatenate(remaining)
    return inferred


def _run_e_step(
    sample_df: DataFrame, model: TopicModel, initial_gammas: np.ndarray
) -> tuple:
    """Compute sufficient statistics over the non-empty documents.

    Returns the expected word counts per topic, the sum of the expected log topic proportions,
    and the document count.
    """
    exp_elog_beta = np.exp(_dirichlet_expectation(model.topics))
    prior = model.mix_prior
    shape = (len(exp_elog_beta) + 2, len(prior))
    topic_cols = [f"topic_{n}" for n in range(len(prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape, order="F")
        for chunk in _iter_document_chunks(batches):
            gamma = _infer(
                chunk,
                exp_elog_beta,
                prior,
                initial_gammas[TaskContext.get().partitionId()],
            )
            for block, words, counts in chunk.blocks(chunk.worded):
                topic_factors, word_factors = _compute_phi_factors(
                    gamma[block], exp_elog_beta.take(words, axis=0), counts
                )
                copies = chunk.copies[block]
                for column, factors in zip(stats.T, topic_factors.T * copies):
                    np.add.at(
                        column, words.ravel(), (word_factors * factors[:, None]).ravel()
                    )
                stats[-2] += _dirichlet_expectation(gamma[block].T) @ copies
                stats[-1] += copies.sum()
        rows = np.flatnonzero(stats.any(axis=1))
        yield pa.record_batch(
            [rows, *(column[rows] for column in stats.T)], ["row", *topic_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in topic_cols)])
    aggregated = (
        sample_df.mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*topic_cols)
        .toArrow()
    )
    rows, *columns = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros(shape)
    totals[rows] = np.column_stack(columns)
    return totals[:-2] * exp_elog_beta, totals[-2], totals[-1, 0]


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, if it stays positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    shift = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - learning_rate * (gradient - shift) / hessian_diag
    return updated if (updated > 0).all() else prior


def fit_topics(
    documents: DataFrame,
    num_features: int,
    topics: int,
    passes: int,
    word_prior: float,
    seed: int,
) -> TopicModel:
    """Fit a topic model to materialized documents.

    Each pass trains on a sample drawn with replacement, about the size of the corpus.
    """
    spark = documents.sparkSession
    bow_df = _to_bag_of_words(documents)
    rng = spark._jvm.java.util.Random(seed)
    num_partitions = bow_df.rdd.getNumPartitions()
    initial_topics = (
        _sample_initial_gamma(spark, rng.nextLong(), topics * num_features)
        .reshape(topics, num_features)
        .T
    )
    model = TopicModel(
        np.ascontiguousarray(initial_topics), np.full(topics, 1 / topics)
    )
    samples = (bow_df.sample(True, 1.0, rng.nextLong()) for _ in range(passes))
    for iteration, sample_df in enumerate(df for df in samples if not df.isEmpty()):
        gamma_seed = rng.nextLong()
        initial_gammas = np.array(
            [
                _sample_initial_gamma(spark, gamma_seed + n, topics)
                for n in range(num_partitions)
            ]
        )
        word_counts, log_theta_sum, non_empty_count = _run_e_step(
            sample_df, model, initial_gammas
        )
        if non_empty_count:
            learning_rate = (iteration + 2) ** -_LEARNING_DECAY
            model = TopicModel(
                topics=(1 - learning_rate) * model.topics
                + learning_rate * (word_counts + word_prior),
                mix_prior=_update_prior(
                    model.mix_prior, log_theta_sum / non_empty_count, learning_rate
                ),
            )
    return model


def infer_topic_distributions(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Return each document's ``number`` and topic distribution ``mix`` (all zeros if empty)."""
    exp_elog_beta = np.exp(_dirichlet_expectation(model.topics))
    prior = model.mix_prior
    initial_gamma = _sample_initial_gamma(
        documents.sparkSession, _INFERENCE_SEED, len(prior)
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_document_chunks(batches):
            gamma = _infer(chunk, exp_elog_beta, prior, initial_gamma)
            gamma[chunk.worded] /= gamma[chunk.worded].sum(axis=1, keepdims=True)
            offsets = np.arange(0, gamma.size + 1, len(prior), dtype=np.int32)
            distributions = pa.ListArray.from_arrays(offsets, gamma.ravel())
            yield pa.record_batch([chunk.numbers, distributions], ["number", "mix"])

    return _to_bag_of_words(documents).mapInArrow(
        infer_partition, "number long, mix array<double>"
    )
