"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the full output of the previous one. Columns outside the ``documents`` schema
are dropped, empty input produces empty output, and ids may be null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.decontamination import find_contamination, flag_contaminated
from sightline.llm.jaccard import drop_near_duplicates
from sightline.llm.language import fit_languages, identify_languages
from sightline.llm.mixing import expand_copies, mix_sources
from sightline.llm.parity import SimilarityRule
from sightline.llm.pii import detect_pii, fit_span_model
from sightline.llm.queries import MIX_CONFIG, prepare_for_udfs, read_input
from sightline.sources.scratch import materialize, materialize_with_cleanup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return prepare_for_udfs(docs.select(*DOCUMENT_COLUMNS))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no labelled language.

    Duplicate rows are kept or dropped together. A null ``lang`` is filled with the prediction.
    """
    docs = _prepare_documents(docs)
    accepted = identify_languages(docs, fit_languages(docs)).where("NOT rejected")
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(
        _prepare_documents(docs), SimilarityRule(width=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    docs = _prepare_documents(docs)
    contamination = find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return (
        flag_contaminated(docs, contamination)
        .where("NOT contaminated")
        .select(*DOCUMENT_COLUMNS)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII are unchanged."""
    docs = _prepare_documents(docs)
    detections = detect_pii(docs, fit_span_model(docs))
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    redacted = detections.withColumns({"text": F.col("redacted"), "n_chars": n_chars})
    return redacted.select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources to their target weights, returning one row per document ``copy``.

    A null ``source`` is treated as its own source. Documents with no words are excluded.
    """
    return expand_copies(mix_sources(_prepare_documents(docs), **MIX_CONFIG)).select(
        *DOCUMENT_COLUMNS, "copy"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_input(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
