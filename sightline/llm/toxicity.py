"""Toxicity scoring with a weighted grammar that detects abusive clauses."""

import re
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.abuse_grammar import CUE_WORDS, INSULT_WEIGHTS, build_clause_grammar
from sightline.llm.columns import annotate, find_all, text_or_empty
from sightline.llm.fitting import fit_logistic, sample_labelled_examples, sigmoid
from sightline.llm.tasks import ChunkProcessor, decode, map_texts
from sightline.operators.skew import repartition_if_small
from sightline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"\w+(?:'\w+)?|,")
_STEM_LENGTHS = (5, 4, 3)
_WORD_CACHE_SIZE = 1 << 18
# G-test critical value; about one word in 100,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 18.0


def _default_cue_classes() -> dict[str, str]:
    return {
        word: symbol for symbol, words in CUE_WORDS.items() for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem lexicons, plus the coefficients that calibrate the score.

    Unknown words fall back to their longest known stem. The default model contains only English
    cue words. ``coefficients`` apply to the features from :func:`_build_features`.
    """

    words: dict[str, str] = field(default_factory=_default_cue_classes)
    stems: dict[str, str] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 1.0, 1.5)

    def symbol(self, token: str) -> str:
        """Return the grammar symbol for a lowercase token."""
        if token in self.words:
            return self.words[token]
        for length in _STEM_LENGTHS:
            if token[:length] in self.stems:
                return self.stems[token[:length]]
        return "word"


def _build_features(abuse: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the features: an intercept and the log-scaled abuse weight and abuse density."""
    density = 100 * abuse / (n_words + 20)
    return np.stack([np.ones_like(abuse), np.log1p(abuse), np.log1p(density)], axis=-1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the abusive ``clauses`` of ``text``, their total ``abuse``, ``n_words`` and ``score``.

    Clauses end at ``.!?;`` or a newline and are returned as ``(start, end, weight)``, with offsets
    in code points. The score ranges from 0 to 1 and increases with the amount and density of abuse.

    Rows are processed independently, without truncation or deduplication. Null and empty texts are
    scored as non-abusive text. Empty input yields no rows. Existing columns with the output names
    are overwritten.
    """
    grammar = build_clause_grammar()
    coefficients = np.array(model.coefficients)
    abusive_symbols = {*INSULT_WEIGHTS, "harm"}

    def tokenize(text: str) -> list[str]:
        return _TOKEN.findall(
            text.lower().replace("\N{RIGHT SINGLE QUOTATION MARK}", "'")
        )

    def make_processor() -> ChunkProcessor:
        get_symbol = lru_cache(_WORD_CACHE_SIZE)(model.symbol)

        def score_clause(clause: str) -> float:
            return grammar.weigh(map(get_symbol, tokenize(clause)))

        def score_text(text: str) -> tuple:
            tokens = tokenize(text)
            candidates = (
                ()
                if abusive_symbols.isdisjoint(map(get_symbol, set(tokens)))
                else _CLAUSE.finditer(text)
            )
            clauses = [
                (*match.span(), weight)
                for match in candidates
                if (weight := score_clause(match[0])) > 0
            ]
            abuse = sum((weight for *_, weight in clauses), 0.0)
            n_words = len(tokens) - text.count(",")
            return (
                clauses,
                abuse,
                n_words,
                float(sigmoid(_build_features(abuse, n_words) @ coefficients)),
            )

        return lambda texts: [score_text(decode(text)) for text in texts]

    result_schema = (
        "clauses array<struct<start: long, end: long, weight: double>>,"
        " abuse double, n_words long, score double"
    )
    return annotate(docs, map_texts(make_processor, result_schema))


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Count each word's occurrences in ``clean`` texts and distinct contexts in ``toxic`` texts.

    Counting distinct contexts prevents a heavily duplicated toxic text from making all of its
    words look like insults.
    """
    words = find_all(F.lower(text_or_empty()), r"(?U)\w+(?:'\w+)?")
    context = F.expr(
        "if(label = 1, hash(get(words, pos - 1), get(words, pos + 1)), NULL)"
    )
    return (
        examples.select("label", words.alias("words"))
        .select("*", F.posexplode_outer("words").alias("pos", "entry"))
        .where("entry IS NOT NULL")
        .groupBy("entry", context.alias("context"))
        .count()
        .groupBy("entry")
        .agg(
            F.expr("count(context) AS toxic"),
            F.expr("sum(nvl2(context, 0, count)) AS clean"),
        )
    )


def _learn_insult_lexicon(examples: DataFrame, max_entries: int) -> tuple[dict, dict]:
    """Return the severity levels of the words and stems that are overrepresented in toxic texts.

    Stems aggregate inflections that are too rare to be significant individually. Words already
    covered by a longer entry are excluded from a stem's counts, so an insult does not cause false
    positives for other words with the same prefix.
    """
    word_counts, totals = materialize_with_metrics(
        _count_word_usage(examples), toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not totals["toxic"] or not totals["clean"]:
        return {}, {}
    toxic_share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return F.coalesce(
            2 * count * F.log(count / (toxic + clean) / expected_share), F.lit(0.0)
        )

    g_statistic = g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    log_ratio = F.log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
    is_insult = (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (
        log_ratio >= min(INSULT_WEIGHTS.values())
    )
    rollups = [word_counts]
    for length in _STEM_LENGTHS:
        stem = F.substring("entry", 1, length).alias("entry")
        by_stem = rollups[-1].where(~is_insult).groupBy(stem)
        rollups.append(
            by_stem.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        )

    def build_lexicon(entries: DataFrame) -> dict[str, str]:
        top_entries = (
            entries.where(is_insult)
            .orderBy(g_statistic.desc(), "entry")
            .limit(max_entries)
        )
        return {
            entry: min(
                INSULT_WEIGHTS,
                key=lambda severity: abs(INSULT_WEIGHTS[severity] - weight),
            )
            for entry, weight in top_entries.select("entry", log_ratio).collect()
        }

    return build_lexicon(word_counts), build_lexicon(
        reduce(DataFrame.union, rollups[1:])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_entries: int = 20_000,
) -> ToxicityModel:
    """Learn an insult lexicon and calibrate the score on documents with ``labels.toxic`` 0 or 1.

    Uses at most ``max_examples`` labelled ids and keeps the ``max_entries`` most significant words
    and stems. Returns the default model if either class has no examples.
    """
    default_model = ToxicityModel()
    with scratch_scope(docs.sparkSession):
        examples = repartition_if_small(
            materialize(sample_labelled_examples(docs, labels, "toxic", max_examples))
        )
        words, stems = _learn_insult_lexicon(examples, max_entries)
        model = replace(default_model, words=default_model.words | words, stems=stems)
        feature_counts = (
            score_toxicity(examples, model).groupBy("abuse", "n_words", "label").count()
        )
        abuse, n_words, label, counts = (
            np.array(sorted(feature_counts.collect()), float).reshape(-1, 4).T
        )
    if len(set(label)) < 2:
        return default_model
    prior = np.array(default_model.coefficients)
    coefficients = fit_logistic(
        _build_features(abuse, n_words), label, counts, prior, pull=1.0
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))
