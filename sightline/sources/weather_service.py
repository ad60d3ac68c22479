"""Weather API clients that make live calls or replay recorded responses."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Protocol
from urllib.parse import urlencode

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.lookups import build_request_url
from sightline.schemas import WEATHER_KEY
from sightline.sources.http import Transport, fetch_urls, http_get


class WeatherService(Protocol):
    def today(self) -> date | None:
        """Return the date whose quota current calls count against, or None if there is no quota."""

    def ask(self, calls: DataFrame, max_attempt: int) -> DataFrame:
        """Add ``status`` and ``body`` to ``calls``; both are null if the service was unreachable.

        Each call has a weather key, the ``date_pulled`` on which it is made, and an ``attempt``
        number for that key, from 1 to ``max_attempt``.
        """


class RecordedWeatherService:
    """Replays recorded responses: the n-th attempt for a key gets that key's n-th response."""

    def __init__(self, responses: DataFrame):
        self._responses = responses

    def today(self) -> None:
        return None

    def ask(self, calls: DataFrame, max_attempt: int) -> DataFrame:
        attempt = F.row_number().over(
            Window.partitionBy(*WEATHER_KEY).orderBy("response_id")
        )
        # Limiting the rank lets each task drop a hot key's later responses before the shuffle.
        responses = (
            self._responses.select(
                *WEATHER_KEY, attempt.alias("attempt"), "status", "body"
            )
        ).where(F.col("attempt") <= max_attempt)
        return calls.join(responses, [*WEATHER_KEY, "attempt"], "left")


class LiveWeather:
    """Calls the weather API over HTTP.

    The API key is added inside the task, so it never appears in a column, plan or error message.
    Redirects and ``retry_statuses``, such as 401 or 429, are treated as no response and are not
    cached as failures.
    """

    def __init__(
        self,
        base_url: str,
        key: str,
        transport: Transport = http_get,
        connections: int = 4,
        retry_statuses: Sequence[int] = (),
    ):
        self._base_url = base_url
        self._transport = lambda url: transport(f"{url}&{urlencode({'key': key})}")
        self._connections = connections
        self._retry_statuses = retry_statuses

    def today(self) -> date:
        return datetime.now(UTC).date()

    def ask(self, calls: DataFrame, max_attempt: int) -> DataFrame:
        requests = calls.withColumn("url", build_request_url(self._base_url))
        responses = fetch_urls(
            requests.repartition(self._connections, *WEATHER_KEY), self._transport
        )
        status = F.col("status")
        is_final = ~status.between(300, 399) & ~status.isin(*self._retry_statuses)
        return responses.withColumn("status", F.when(is_final, status)).drop(
            "url", "fetched_at"
        )
