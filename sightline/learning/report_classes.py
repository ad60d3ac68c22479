"""Multinomial naive Bayes classifier that predicts a report's class from its narrative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.text import words
from sightline.learning.evaluation import held_out, save_predictions_and_metrics
from sightline.operators.merge import get_latest_reports
from sightline.schemas import REPORT_CLASSES
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize, materialize_with_metrics

MODEL_TABLE = "report_class_model"

# Feature hashing caps the model at this many rows, plus one for the prior, for any corpus size.
_NUM_FEATURES = 1 << 18
_PRIOR_FEATURE = -1
_WEIGHT_COLUMNS = [name.lower().replace(" ", "_") for name in REPORT_CLASSES]
_DAMPING_FACTORS = [0.8**step for step in range(12)]


def featurize(reports_df: DataFrame) -> DataFrame:
    """Replace ``observed`` with ``features``: its distinct word hashes plus the prior feature."""
    word_hashes = F.transform(
        words("observed"), lambda word: F.pmod(F.hash(word), _NUM_FEATURES)
    )
    features = F.array_append(F.array_distinct(word_hashes), _PRIOR_FEATURE)
    return reports_df.withColumn("features", features).drop("observed")


def _explode_features(reports_df: DataFrame) -> DataFrame:
    return reports_df.withColumn("feature", F.explode("features"))


def _with_scores(reports_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``scores``: each class's log-odds relative to the top class."""
    # Integer sums are order-independent, so identical narratives get exactly the same scores.
    weight_sums = (
        F.expr(f"coalesce(sum(bigint({name} * 1e9)), 0) / 1e9")
        for name in _WEIGHT_COLUMNS
    )
    return (
        _explode_features(reports_df)
        .join(F.broadcast(model_df), "feature", "left")
        .groupBy(*reports_df.drop("features").columns)
        .agg(F.array(*weight_sums).alias("scores"))
        .withColumn(
            "scores", F.expr("transform(scores, score -> score - array_max(scores))")
        )
    )


def _softmax_denominator_sql(damping: float = 1) -> str:
    return " + ".join(
        f"exp({damping}d * scores[{i}])" for i in range(len(_WEIGHT_COLUMNS))
    )


def fit(reports_df: DataFrame) -> DataFrame:
    """Fit per-class feature weights on featurized reports labeled with ``actual_class``.

    The weights are log-probabilities. Words are correlated, which makes naive Bayes overconfident,
    so all weights are scaled by the damping factor that minimizes log loss (temperature scaling).
    """
    counts_df, totals = materialize_with_metrics(
        _explode_features(reports_df)
        .groupBy("feature")
        .agg(*(F.count_if(F.col("actual_class") == name) for name in REPORT_CLASSES))
        .toDF("feature", *_WEIGHT_COLUMNS),
        **{
            name: F.expr(f"sum(if(feature = {_PRIOR_FEATURE}, 0, {name} + 1))")
            for name in _WEIGHT_COLUMNS
        },
    )

    def build_model(damping: float) -> DataFrame:
        weights = {
            name: f"{damping}d * ln(({name} + 1) / if(feature = {_PRIOR_FEATURE}, 1, {totals[name] or 1}))"
            for name in _WEIGHT_COLUMNS
        }
        return counts_df.selectExpr(
            "feature", *(f"{weights[name]} AS {name}" for name in _WEIGHT_COLUMNS)
        )

    label_score = (
        f"element_at(scores, int(array_position(array{REPORT_CLASSES}, actual_class)))"
    )
    log_losses = (
        f"coalesce(avg(ln({_softmax_denominator_sql(d)}) - {d}d * {label_score}), 0)"
        for d in _DAMPING_FACTORS
    )
    _, best_damping = min(
        zip(
            _with_scores(reports_df, build_model(1)).selectExpr(*log_losses).first(),
            _DAMPING_FACTORS,
        )
    )
    return build_model(best_damping)


def predict(reports_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``predicted_class`` and ``confidence``. Rows must be distinct."""
    return _with_scores(reports_df, model_df).selectExpr(
        *reports_df.drop("features").columns,
        f"element_at(array{REPORT_CLASSES}, int(array_position(scores, 0d))) AS predicted_class",
        f"1 / ({_softmax_denominator_sql()}) AS confidence",
    )


def classify_reports(warehouse: DataFolder) -> DataFrame:
    """Train and save the model, then classify the held-out and unlabeled reports."""
    label = F.when(F.col("report_class").isin(*REPORT_CLASSES), F.col("report_class"))
    narratives_df = (
        get_latest_reports(
            warehouse.current("report_history"), "observed", "report_class"
        )
        .where(F.col("observed").rlike(r"\p{L}"))
        .select("number", label.alias("actual_class"), "observed")
    )
    reports_df = materialize(featurize(narratives_df))
    is_training = F.isnotnull("actual_class") & ~held_out()
    model_df = warehouse.store(MODEL_TABLE, fit(reports_df.where(is_training)))
    predictions_df = predict(
        reports_df.where(~is_training), model_df
    ).withColumnRenamed("number", "report_number")
    return save_predictions_and_metrics(
        warehouse,
        "report_class_proposals",
        predictions_df,
        held_out_reports=F.count("actual_class"),
        accuracy=F.expr("avg(int(actual_class = predicted_class))"),
    )
