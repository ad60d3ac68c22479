"""Personal data, found by weak supervision and without labelled examples.

Four labelers vote on candidate spans. Expectation-maximisation estimates from their agreement how
reliable each is (Ratner and others, "Data programming", 2016), and the resulting probabilities
train a span classifier. Both fits need only the counts of each pattern of evidence, so the corpus
is read by SQL expressions alone.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.columns import annotate, find_all, let, prefix_scan, text_or_empty
from sightline.llm.fitting import fit_logistic, sigmoid
from sightline.llm.pii_kinds import NON_PII_CUES, PII_TYPES, UNITS, PiiType, any_of

LABELING_FUNCTIONS = ("format", "gazetteer", "words before", "words after")

# What the classifier sees of a span besides the votes: digits, both cases, spaces, length.
_SHAPE_PATTERNS = ("[0-9]", "^(?=.*[a-z]).*[A-Z]", " ", "^.{20}")
_CONTEXT_CHARS = 40
# Labelers are taken to beat chance, and neither they nor a kind to be beyond doubt.
_ACCURACY_PRIOR = 0.8
_ACCURACY_RANGE = (0.6, 0.98)
_SHARE_RANGE = (0.2, 0.8)
_PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class SpanModel:
    """The labelers' estimated accuracies, and the classifier's bias per kind and its weights."""

    accuracies: dict[str, float]
    biases: list[float]
    weights: list[float]


def _vote(subject: Column, favour: str | None, against: str | None) -> Column:
    def found(pattern: str | None) -> Column:
        return subject.rlike(pattern) if pattern else F.lit(False)

    return F.when(found(against), -1).when(found(favour), 1).otherwise(0)


def _preceding_cue_pattern(words: str) -> str:
    filler = any_of("address at is me no number on to us")
    return rf"(?i)(?<!\p{{L}}){any_of(words)}(?:\W+{filler}){{0,2}}\W*\z"


def _span_features(
    kind: PiiType, span: Column, before: Column, after: Column
) -> Column:
    """The votes of :data:`LABELERS` (1, -1, or 0 to abstain), followed by the span's shapes."""
    return F.array(
        F.zeroifnull(2 * kind.valid(span).cast("int") - 1) if kind.valid else F.lit(0),
        _vote(span, kind.listed, kind.excluded),
        _vote(
            F.right(before, F.lit(_CONTEXT_CHARS)),
            _preceding_cue_pattern(kind.cues),
            _preceding_cue_pattern(NON_PII_CUES),
        ),
        _vote(after, None, rf"(?i)^ ?{any_of(UNITS)}(?![\p{{L}}%])"),
        *(span.rlike(shape).cast("int") for shape in _SHAPE_PATTERNS),
    )


def _packed_length(piece: Column) -> Column:
    """Bytes in the upper half and code points in the lower, so that one sum places both."""
    return F.shiftleft(F.octet_length(piece).cast("long"), 32) + F.length(piece)


def _byte_offset(offset: Column) -> Column:
    return F.shiftright(offset, 32).cast("int")


def _code_point_offset(offset: Column) -> Column:
    return offset.bitwiseAND(0x7FFFFFFF)


def _find_candidates_of_type(text: Column, number: int, kind: PiiType) -> Column:
    def placed(spans: Column, gaps: Column) -> Column:
        def before(n: Column) -> Column:
            return F.concat_ws("", F.get(spans, n - 1), gaps[n])

        steps = F.transform(
            spans, lambda span, n: _packed_length(gaps[n]) + _packed_length(span)
        )
        return F.transform(
            prefix_scan(steps, lambda so_far, step: so_far + step),
            lambda end, n: F.struct(
                (end - _packed_length(spans[n])).alias("start"),
                F.lit(number).alias("kind"),
                end.alias("end"),
                _span_features(kind, spans[n], before(n), gaps[n + 1]).alias(
                    "evidence"
                ),
            ),
        )

    def between_gaps(spans: Column) -> Column:
        gaps = F.split(text, kind.finder)
        return F.when(F.size(spans) > 0, let(gaps, lambda own: placed(spans, own)))

    possible = reduce(or_, (text.contains(character) for character in kind.needs))
    return F.when(possible, let(find_all(text, kind.finder), between_gaps))


def _find_candidates(text: Column) -> Column:
    """``(start, kind, end, evidence)`` of the leftmost, non-overlapping matches of each finder."""
    by_kind = F.array(
        *(_find_candidates_of_type(text, n, kind) for n, kind in enumerate(PII_TYPES))
    )
    return F.flatten(F.array_compact(by_kind))


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each labeler's accuracy, and for each pattern of votes the chance that its spans are real.

    ``kinds`` has a row of indicators per pattern; each kind has its own share of real spans.
    """

    def log_odds(chances: np.ndarray) -> np.ndarray:
        return np.log(chances / (1 - chances))

    def rate(
        hits: np.ndarray, cases: np.ndarray, prior: float, bounds: tuple
    ) -> np.ndarray:
        smoothed = (counts @ hits + prior * _PRIOR_PSEUDOCOUNT) / (
            counts @ cases + _PRIOR_PSEUDOCOUNT
        )
        return smoothed.clip(*bounds)

    accuracies = np.full(votes.shape[1], _ACCURACY_PRIOR)
    shares = np.full(kinds.shape[1], 0.5)
    real = np.zeros((len(counts), 1))
    for _ in range(1000):
        earlier = real
        real = sigmoid(kinds @ log_odds(shares) + votes @ log_odds(accuracies))[:, None]
        if np.allclose(real, earlier, atol=1e-9):
            break
        right = (votes > 0) * real + (votes < 0) * (1 - real)
        accuracies = rate(right, votes != 0, _ACCURACY_PRIOR, _ACCURACY_RANGE)
        shares = rate(kinds * real, kinds, 0.5, _SHARE_RANGE)
    return accuracies, real[:, 0]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit on the candidates of every ``text``; without any, all votes weigh the same.

    Only the count of each pattern is collected: at most 3 ** 4 * 2 ** 4 per kind.
    """
    spans = docs.select(F.inline(_find_candidates(text_or_empty())))
    counted = spans.groupBy("kind", "evidence").count().collect()
    patterns = np.array(
        sorted((count, kind, *evidence) for kind, evidence, count in counted), int
    )
    patterns = patterns.reshape(-1, 2 + len(LABELING_FUNCTIONS) + len(_SHAPE_PATTERNS))
    patterns = patterns[patterns[:, 2 : 2 + len(LABELING_FUNCTIONS)].any(axis=1)]
    counts = patterns[:, 0]
    kinds = np.eye(len(PII_TYPES))[patterns[:, 1]]
    evidence = patterns[:, 2:]

    accuracies, real = fit_label_model(
        kinds, evidence[:, : len(LABELING_FUNCTIONS)], counts
    )
    trust = np.log(accuracies / (1 - accuracies))
    prior = np.concatenate(
        [np.zeros(len(PII_TYPES)), trust, np.zeros(len(_SHAPE_PATTERNS))]
    )
    fitted = fit_logistic(
        np.hstack([kinds, evidence]), real, counts, prior, pull=1.0
    ).tolist()
    by_labeler = dict(zip(LABELING_FUNCTIONS, accuracies.tolist()))
    return SpanModel(by_labeler, fitted[: len(PII_TYPES)], fitted[len(PII_TYPES) :])


def _running_max_end(spans: Column) -> Column:
    """The furthest end, in bytes, of the first 0, 1, 2 and so on of the spans."""
    ends = F.transform(spans, lambda span: _byte_offset(span["end"]))
    return F.array_prepend(
        prefix_scan(ends, lambda a, b: F.greatest(a, b)).cast("array<int>"), 0
    )


def _select_spans(text: Column, model: SpanModel) -> Column:
    """``(start, kind, end, certain, probability)`` of the spans to report, in that order."""

    def judged(span: Column) -> Column:
        evidence = span["evidence"]
        terms = (evidence[n] * weight for n, weight in enumerate(model.weights))
        logit = sum(terms, F.lit(model.biases)[span["kind"]])
        certain = F.lit([kind.certain for kind in PII_TYPES])[span["kind"]] & (
            evidence[0] == 1
        )
        backed = F.array_contains(F.slice(evidence, 1, len(LABELING_FUNCTIONS)), 1)
        place = (span[name].alias(name) for name in ("start", "kind", "end"))
        probability = (1 / (1 + F.exp(-logit))).alias("probability")
        return F.when(
            certain | (backed & (logit > 0)),
            F.struct(*place, certain.alias("certain"), probability),
        )

    def adding_text(spans: Column, reached: Column) -> Column:
        return F.filter(
            spans,
            lambda one, n: one["certain"] | (_byte_offset(one["end"]) > reached[n]),
        )

    return let(
        F.sort_array(F.array_compact(F.transform(_find_candidates(text), judged))),
        lambda spans: let(
            _running_max_end(spans), lambda reached: adding_text(spans, reached)
        ),
    )


def _redact_spans(text: Column, spans: Column, name_of: Column) -> Column:
    """The text is cut as bytes, since finding a code point's place takes a walk from the start."""

    def cut(raw: Column, reached: Column) -> Column:
        def kept(start: Column, end: Column) -> Column:
            return F.substring(raw, start + 1, end - start).cast("string")

        def piece(span: Column, n: Column) -> Column:
            start = _byte_offset(span["start"])
            tag = F.upper(name_of[span["kind"]])
            marked = F.concat(kept(reached[n], start), F.lit("["), tag, F.lit("]"))
            return F.when(start >= reached[n], marked)

        rest = kept(reached[F.size(spans)], F.octet_length(raw))
        return F.concat_ws("", F.transform(spans, piece), rest)

    replaced = let(
        text.cast("binary"),
        lambda raw: let(_running_max_end(spans), lambda r: cut(raw, r)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the ``spans`` of personal data in ``text``, and the text ``redacted``.

    Spans are ``(kind, start, end, certain, probability)`` in code points, without the end, ordered
    by start and then by kind. A well-formed email, IP address, card or international phone number
    is ``certain`` and always reported. Any other candidate needs a vote in its favour and a
    probability above one half, and must not lie inside an earlier span. Redaction puts ``[KIND]``
    for each span, and the first one's tag for spans that overlap.

    Every row is read alone and in full, repeats too. Null and empty texts have no spans and stay as
    they are. An empty table gives no rows. Input columns with the names of the results are
    replaced.
    """
    name_of = F.lit([kind.name for kind in PII_TYPES])

    def reported(span: Column) -> Column:
        return F.struct(
            name_of[span["kind"]].alias("kind"),
            *(_code_point_offset(span[name]).alias(name) for name in ("start", "end")),
            *(span[name].alias(name) for name in ("certain", "probability")),
        )

    def results(spans: Column) -> Column:
        redacted = _redact_spans(F.col("text").cast("string"), spans, name_of)
        return F.struct(
            F.transform(spans, reported).alias("spans"), redacted.alias("redacted")
        )

    return annotate(docs, let(_select_spans(text_or_empty(), model), results))
