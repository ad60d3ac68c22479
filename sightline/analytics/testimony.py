"""Parse time of day and weather claims from reports and validate the claims against recorded weather."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.json_values import evaluate_once
from sightline.functions.text import extract_group
from sightline.operators.merge import get_latest_reports
from sightline.operators.skew import lookup_join
from sightline.operators.weather import extract_day_measures
from sightline.schemas import WEATHER_KEY


class _WeatherClaim(NamedTuple):
    words: str
    refuted_by: str


# Weather records are daily while a report describes a single moment, so the thresholds refute a
# claim only when it is nearly impossible. Units: degrees Fahrenheit, percent, inches, miles, mph.
_WEATHER_CLAIMS = {
    "clear": _WeatherClaim(
        "clear|cloudless|sunny|starry|bright moon|moonlit", "cloudcover >= 90"
    ),
    "overcast": _WeatherClaim("overcast|cloudy", "cloudcover <= 10"),
    "rain": _WeatherClaim(
        "rain(?:ing|ed|y)?|drizzl(?:e|ing|y)|showers?|downpour", "precip = 0"
    ),
    "snow": _WeatherClaim(
        "snow(?:ing|ed|fall)|flurries|blizzard|sleet", "precip = 0 OR tempmin > 40"
    ),
    "fog": _WeatherClaim(
        "fog(?:gy)?|mist(?:y)?|haz[ey]", "visibility >= 9 AND humidity < 50"
    ),
    "wind": _WeatherClaim(
        "windy|gusty|gusts|strong winds?", "windspeed BETWEEN 0 AND 4"
    ),
    "calm": _WeatherClaim("calm|windless|and still|very still", "windspeed >= 25"),
    "cold": _WeatherClaim("cold|chilly", "tempmin >= 60"),
    "frost": _WeatherClaim("frost(?:y)?|freezing|icy", "tempmin > 40"),
    "heat": _WeatherClaim("hot|sweltering", "tempmax < 65"),
    "humid": _WeatherClaim("humid|muggy", "humidity BETWEEN 0 AND 35"),
}
_MEASURES = (
    "cloudcover",
    "precip",
    "tempmin",
    "tempmax",
    "visibility",
    "humidity",
    "windspeed",
)

# Keyword patterns for each time of day, most specific first, followed by the start hours.
_TIME_OF_DAY_PATTERNS = {
    "dawn": "dawn|daybreak|sunrise|sunup|first light",
    "dusk": "dusk|sundown|sunset|twilight",
    "midday": "noon|midday|lunch",
    "morning": "morning|breakfast",
    "afternoon": "afternoon",
    "evening": "evening|supper|dinner",
    "night": "night|midnight|moonrise|after dark",
}
_TIME_OF_DAY_BY_START_HOUR = {
    0: "night",
    5: "morning",
    11: "midday",
    14: "afternoon",
    18: "evening",
    22: "night",
}

_CLAUSE_END_PATTERN = r"[,.;!?()\n]| - |\b(?:and|but|just|only|so|though|yet)\b|$"
_NEGATION_PATTERN = (
    rf"\b(?:no|not|neither|never|without|\w+n't)\b.*?(?={_CLAUSE_END_PATTERN})"
)
_TWELVE_HOUR_PATTERN = r"(?<![\d:])(1[0-2]|0?[1-9])(?::[0-5]\d)? ?([ap])\.?m\b"
_TWENTY_FOUR_HOUR_PATTERN = r"(?<![\d:])(0\d|1[3-9]|2[0-3]):[0-5]\d\b"
_AMBIGUOUS_HOUR_PATTERN = r"(?<![\d:])(1[0-2]|[1-9]):[0-5]\d\b"


def _contains_phrase(text: Column, pattern: str) -> Column:
    """Check for a whole-word match, excluding hyphenated compounds such as "clear-cut"."""
    return text.rlike(rf"(?<!\w-)\b(?:{pattern})\b(?!-\w)")


def _mentions_time_of_day(text: Column, *names: str) -> Column:
    return text.rlike(
        rf"\b(?:{'|'.join(_TIME_OF_DAY_PATTERNS[name] for name in names)})\b"
    )


def _parse_hour(text: Column) -> Column:
    """Parse the hour (0-23), using time-of-day keywords to resolve ambiguous times such as 11:30."""
    is_pm = (F.regexp_extract(text, _TWELVE_HOUR_PATTERN, 2) == "p").cast("int")
    raw_hour = extract_group(text, _AMBIGUOUS_HOUR_PATTERN).cast("int")
    return F.coalesce(
        extract_group(text, _TWELVE_HOUR_PATTERN).cast("int") % 12 + is_pm * 12,
        extract_group(text, _TWENTY_FOUR_HOUR_PATTERN).cast("int"),
        F.when(
            _mentions_time_of_day(text, "afternoon", "dusk", "evening"),
            raw_hour % 12 + 12,
        )
        .when(
            _mentions_time_of_day(text, "night"),
            F.when(raw_hour > 5, (raw_hour + 12) % 24).otherwise(raw_hour),
        )
        .otherwise(raw_hour),
    )


def _classify_time_of_day(text: Column, hour: Column) -> Column:
    by_hour = (
        F.when(hour >= start, name)
        for start, name in reversed(_TIME_OF_DAY_BY_START_HOUR.items())
    )
    by_keyword = (
        F.when(_mentions_time_of_day(text, name), name)
        for name in _TIME_OF_DAY_PATTERNS
    )
    return F.coalesce(*by_hour, *by_keyword)


def verify_weather_claims(
    history_df: DataFrame, entries_df: DataFrame, cache_df: DataFrame
) -> DataFrame:
    """Return each report's time of day, weather claims, refuted claims and ``verdict``.

    The verdict is ``no_claim``, ``unverifiable`` (no claim has the measures needed to check it),
    ``contradicted`` or ``consistent``.
    """
    text = F.lower("time_and_conditions")
    claim_flags = {
        name: _contains_phrase(F.col("affirmed"), claim.words)
        for name, claim in _WEATHER_CLAIMS.items()
    }
    claims_df = (
        get_latest_reports(history_df, "time_and_conditions")
        .withColumn(
            "affirmed", evaluate_once(F.regexp_replace(text, _NEGATION_PATTERN, ""))
        )
        .withColumns({"clock_hour": _parse_hour(text), **claim_flags})
        .withColumn("time_of_day", _classify_time_of_day(text, F.col("clock_hour")))
    )
    weather_df = lookup_join(
        entries_df, extract_day_measures(cache_df, *_MEASURES), WEATHER_KEY, "inner"
    )

    def build_claims_sql(predicate_template: str) -> str:
        claim_exprs = (
            f"if({name} AND {predicate_template.format(claim.refuted_by)}, '{name}', NULL)"
            for name, claim in _WEATHER_CLAIMS.items()
        )
        return f"nullif(concat_ws(',', {', '.join(claim_exprs)}), '')"

    verdict_sql = f"""CASE
        WHEN claims IS NULL THEN 'no_claim'
        WHEN refuted_claims IS NOT NULL THEN 'contradicted'
        WHEN {build_claims_sql("({}) IS NOT NULL")} IS NULL THEN 'unverifiable'
        ELSE 'consistent'
    END AS verdict"""
    return claims_df.join(weather_df, "number", "left").selectExpr(
        "number AS report_number",
        "time_and_conditions",
        "clock_hour",
        "time_of_day",
        f"{build_claims_sql('true')} AS claims",
        f"{build_claims_sql('({})')} AS refuted_claims",
        verdict_sql,
    )
