"""Parse the weather service's raw JSON responses into typed columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from sightline.functions.json_values import evaluate_once, parse_json_object
from sightline.functions.text import replace_null_literal, parse_decimal
from sightline.operators.merge import WEATHER_RULE
from sightline.operators.skew import repartition_if_small
from sightline.schemas import WEATHER, WEATHER_KEY

# Maps each weather column to its JSON key in the first element of a response's "days" array.
DAY_KEYS = {
    "temperature_high": "tempmax",
    "temperature_low": "tempmin",
    "temperature_mid": "temp",
    "dew_point": "dew",
    "humidity": "humidity",
    "cloud_cover": "cloudcover",
    "moon_phase": "moonphase",
    "precip_intensity": "precip",
    "precip_probability": "precipprob",
    "precip_type": "preciptype",
    "pressure": "pressure",
    "summary": "description",
    "conditions": "conditions",
    "uv_index": "uvindex",
    "visibility": "visibility",
    "wind_bearing": "winddir",
    "wind_speed": "windspeed",
}
_NUMERIC_COLUMNS = [name for name in DAY_KEYS if WEATHER[name].dataType == FloatType()]


def _with_day(responses: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add a ``day`` struct with the given JSON keys of the first day in ``data``, as strings."""
    day_schema = StructType([StructField(key, StringType()) for key in keys])

    def parse_first_day(day_type) -> Column:
        return F.get(
            parse_json_object("data", StructType().add("days", ArrayType(day_type)))[
                "days"
            ],
            0,
        )

    # The fallback parse runs only where the first fails, e.g. if a later day is not a JSON object.
    day = F.coalesce(
        parse_first_day(day_schema),
        F.from_json(parse_first_day(StringType()), day_schema),
    )
    return responses.where("data IS NOT NULL").withColumn("day", evaluate_once(day))


def _cast_day_field(name: str) -> Column:
    field = f"day.{DAY_KEYS[name]}"
    return (
        parse_decimal(field, "float")
        if name in _NUMERIC_COLUMNS
        else replace_null_literal(field)
    )


def parse_weather_with_errors(cache: DataFrame) -> DataFrame:
    """Like :func:`parse_weather`, but include ``reject_reason`` and ``data`` for invalid payloads.

    The reject reason is either ``malformed`` or ``non_numeric_measure``.
    """
    cast_failures = (
        f"{name} IS NULL AND day.{DAY_KEYS[name]} != 'null'"
        for name in _NUMERIC_COLUMNS
    )
    json_object = parse_json_object("data", StructType().add("days", StringType()))
    reject_reason = F.when(F.isnull("day") & F.isnull(json_object), "malformed").when(
        F.expr(" OR ".join(cast_failures)), "non_numeric_measure"
    )
    return (
        _with_day(repartition_if_small(cache), DAY_KEYS.values())
        .withColumns({name: _cast_day_field(name) for name in DAY_KEYS})
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            *WEATHER.names, "reject_reason", "nvl2(reject_reason, data, NULL) AS data"
        )
    )


def parse_weather(cache: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed weather row for each cache row that has a payload.

    Unparseable values become null, or raise an error if ``strict`` is set.
    """
    parsed = parse_weather_with_errors(cache)
    return (fail_on_invalid_payload(parsed) if strict else parsed).drop(
        "reject_reason", "data"
    )


def fail_on_invalid_payload(parsed: DataFrame) -> DataFrame:
    """Make the output of :func:`parse_weather_with_errors` fail on the first invalid payload."""
    message = F.concat_ws(
        " ", F.lit("unreadable weather payload:"), "reject_reason", *WEATHER_KEY
    )
    return parsed.where(F.isnull(F.assert_true(F.isnull("reject_reason"), message)))


def get_invalid_payloads(parsed: DataFrame) -> DataFrame:
    """Return the key, ``data`` and ``reject_reason`` of payloads that could not be fully parsed."""
    return parsed.where("reject_reason IS NOT NULL").select(
        *WEATHER_KEY, "data", "reject_reason"
    )


def standing_answers(cache: DataFrame) -> DataFrame:
    """Deduplicate the cache to one row per key, dropping rows with a null key column."""
    return WEATHER_RULE.reduce(cache.dropna(subset=WEATHER_KEY))


def extract_day_measures(cache: DataFrame, *keys: str) -> DataFrame:
    """Extract the given JSON measures as doubles from each deduplicated cache row with a payload."""
    measures = [parse_decimal(f"day.{key}").alias(key) for key in keys]
    return _with_day(standing_answers(cache), keys).select(*WEATHER_KEY, *measures)
