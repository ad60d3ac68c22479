"""Entry points that run each corpus operator on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.chat import ChatTemplate, audit_conversations, format_conversations
from sightline.llm.columns import in_fold, text_or_empty
from sightline.llm.decontamination import find_contamination, flag_contaminated
from sightline.llm.fitting import sample_labelled_examples
from sightline.llm.jaccard import cluster_near_duplicates
from sightline.llm.language import fit_languages, identify_languages
from sightline.llm.licenses import scan_licenses
from sightline.llm.mixing import cyclic_weights, mix_sources, word_count
from sightline.llm.parity import SimilarityRule
from sightline.llm.pii import detect_pii, fit_span_model
from sightline.llm.pii_kinds import PII_TYPES
from sightline.llm.quality import fit_quality_model, score_quality
from sightline.llm.tokens import count_tokens, load_byte_level_tokenizer
from sightline.llm.toxicity import fit_toxicity, score_toxicity
from sightline.operators.skew import repartition_if_small
from sightline.session import limit_arrow_batches
from sightline.sources.scratch import materialize
from sightline.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7
MAX_TRUSTED_EXAMPLES = 50_000
MIX_CONFIG = {"weights": cyclic_weights(3, 1, 2), "share": 1.5, "max_copies": 2}


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def prepare_for_udfs(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size and repartition small inputs to use all cores."""
    limit_arrow_batches(docs.sparkSession)
    return repartition_if_small(docs)


def _read_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return prepare_for_udfs(
        read_input(spark, sf_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs = _read_documents(spark, sf_dir, "source")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(doc_sizes, size=F.col("size"), **MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it resembles the high-quality examples."""
    docs = _read_documents(spark, sf_dir)
    positive_labels = read_input(spark, sf_dir, "labels").where("quality = 1")
    model = fit_quality_model(
        docs,
        sample_labelled_examples(
            docs, positive_labels, "quality", MAX_TRUSTED_EXAMPLES
        ),
    )
    return score_quality(docs, model).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_input(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the number and closeness of the matches."""
    matches = find_contamination(
        _read_documents(spark, sf_dir), read_input(spark, sf_dir, "benchmark")
    )
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, matches).drop("text")


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.9 over three-word shingles."""
    rule = SimilarityRule(width=3, threshold=0.9)
    return cluster_near_duplicates(
        _read_documents(spark, sf_dir), rule, with_links=True
    ).drop("text")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context window."""
    return count_tokens(
        _read_documents(spark, sf_dir), load_byte_level_tokenizer(TOKENIZER_FILE)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind_name: str) -> Column:
        return F.size(F.filter(certain_spans, lambda s: s["kind"] == kind_name)).cast(
            "long"
        )

    docs = _read_documents(spark, sf_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_TYPES
            if kind.certain
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's licence phrases and its labels from phrase and template matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "licenses.label")).alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, sf_dir, "lang")
    held_out = in_fold(4, 2)
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and compute digests of the content decoded from them."""
    template = ChatTemplate(load_byte_level_tokenizer(TOKENIZER_FILE))
    return audit_conversations(format_conversations(turns, template), template)
