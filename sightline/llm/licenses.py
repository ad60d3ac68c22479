"""Template-based licence detection that requires a notice's mandatory words to match exactly."""

import tomllib
from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame

from sightline.llm.columns import annotate
from sightline.llm.tasks import map_texts
from sightline.llm.templates import Template, split_words

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_MATCHES_SCHEMA = "array<struct<label: string, start: long, end: long>>"
# A match with this many mandatory words scores 0.5.
_SCORE_MIDPOINT_WORDS = 3


def load_standard_templates() -> dict[str, list[str]]:
    """Load the bundled templates by label: each licence's texts, sentences naming it, and its tag."""
    catalogue = tomllib.loads(
        files(__package__).joinpath("licenses.toml").read_text("utf-8")
    )
    templates = {}
    for label, licence in catalogue["licenses"].items():
        name_templates = [
            sentence.format(name=name)
            for sentence in catalogue["naming"]
            for name in licence.get("names", ())
        ]
        tag = catalogue["tag"].format(label=label)
        templates[label] = [*licence.get("texts", ()), *name_templates, tag]
    return templates


def _drop_nested_matches(matches: list[tuple]) -> list[tuple]:
    """Drop matches contained in a longer one, so "CC BY-NC" is not also reported as "CC BY"."""
    outer_matches, last_span = [], (0, 0)
    for label, start, end in sorted(set(matches), key=lambda m: (m[1], -m[2], m[0])):
        if end > last_span[1] or (start, end) == last_span:
            outer_matches.append((label, start, end))
            last_span = start, end
    return outer_matches


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan ``text`` for licences and add ``n_words``, ``phrases``, ``licenses`` and ``score``.

    ``templates`` maps labels to template markup (see :mod:`sightline.llm.templates`), and
    ``phrases`` maps literal phrases to labels. Both match columns list ``(label, start, end)`` with
    zero-based, end-exclusive word offsets. Matching ignores case and ASCII punctuation. Every
    phrase occurrence is listed, as is every licence match not nested in another. The score grows
    from 0 towards 1 with the number of mandatory words in the best match.

    Each row is scanned independently and in full, including duplicates; null and empty texts never
    match. Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    templates = load_standard_templates() if templates is None else templates
    license_templates = [
        (label, Template(text)) for label, texts in templates.items() for text in texts
    ]
    phrase_templates = [(label, Template(phrase)) for phrase, label in phrases.items()]

    def scan_text(text: bytes) -> tuple:
        words = split_words(text)
        vocabulary = set(words)
        match_lists, max_mandatory_words = ([], []), 0
        for template_group, matches in zip(
            (phrase_templates, license_templates), match_lists
        ):
            for label, template in template_group:
                for start, end in template.matches(words, vocabulary):
                    matches.append((label, start, end))
                    max_mandatory_words = max(
                        max_mandatory_words, len(template.mandatory)
                    )
        score = max_mandatory_words / (max_mandatory_words + _SCORE_MIDPOINT_WORDS)
        return (
            len(words),
            sorted(match_lists[0], key=lambda m: m[1]),
            _drop_nested_matches(match_lists[1]),
            score,
        )

    schema = f"n_words long, phrases {_MATCHES_SCHEMA}, licenses {_MATCHES_SCHEMA}, score double"
    return annotate(
        docs, map_texts(lambda: lambda texts: list(map(scan_text, texts)), schema)
    )
