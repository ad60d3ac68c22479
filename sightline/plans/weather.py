"""Jobs that populate and repair the weather cache."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sightline.operators import lookups
from sightline.operators.merge import WEATHER_RULE, first_per_key
from sightline.schemas import WEATHER_CACHE, WEATHER_KEY
from sightline.sources.data_folder import DataFolder
from sightline.sources.folders import Folder
from sightline.sources.scratch import materialize_with_count
from sightline.sources.versions import VersionStore
from sightline.sources.weather_service import WeatherService

_log = logging.getLogger(__name__)

_CALL_LOG_SCHEMA = StructType([*WEATHER_CACHE, StructField("outcome", StringType())])


@dataclass(frozen=True)
class RefreshResult:
    """The published cache, the day's API call count, and whether the call budget was reached."""

    cache: DataFrame
    calls: int
    budget_reached: bool


def _to_run_number(run_date: date) -> int:
    return int(f"{run_date:%Y%m%d}")


class WeatherCacheUpdater:
    """Fetches missing weather for a warehouse's map entries within a daily API call budget.

    Calls consume quota, so each day's responses are written to a call log before the cache is
    updated. A run interrupted between the two steps is recovered from that log, on the same day or
    later, and the calls for a logged run date are never repeated.
    """

    def __init__(
        self,
        warehouse: DataFolder,
        service: WeatherService,
        limit: int = lookups.DEFAULT_LIMIT,
        cache_path: str | None = None,
        entries_path: str | None = None,
    ):
        self._warehouse = warehouse
        self._service = service
        self._limit = limit
        self._cache = warehouse.current("weather_cache", cache_path)
        self._is_own_cache = not (cache_path and warehouse.has_table_at(cache_path))
        self._entries = warehouse.current("geocoded_history", entries_path)
        self._folder = Folder(warehouse.spark, f"{warehouse.path}/weather_calls")
        self.call_log = VersionStore(
            warehouse.spark, self._folder.path, _CALL_LOG_SCHEMA
        )

    def _unpublished_runs(self) -> list[int]:
        markers = set(self._folder.names("*.cached"))
        return [
            run for run in self.call_log.numbers() if f"{run}.cached" not in markers
        ]

    def _known(self) -> DataFrame:
        unpublished = lookups.filter_cacheable(
            self.call_log.read(self._unpublished_runs())
        )
        return self._cache.unionByName(unpublished.drop("outcome"))

    def _call(self, calls: DataFrame, run_date: date) -> None:
        prior_call_counts = self.call_log.read().groupBy(*WEATHER_KEY).count()
        attempts = calls.join(prior_call_counts, WEATHER_KEY, "left").selectExpr(
            *WEATHER_KEY, "date_pulled", "int(coalesce(count, 0) + 1) AS attempt"
        )
        responses = self._service.ask(
            attempts, max_attempt=len(self.call_log.numbers()) + 1
        )
        log_rows = lookups.with_outcome(responses).select(*_CALL_LOG_SCHEMA.names)
        self.call_log.publish(log_rows, _to_run_number(run_date))

    def collect_answers(self, run_date: date) -> None:
        """Fetch and log the next missing keys within the day's budget, without updating the cache."""
        if run_date > (self._service.today() or run_date):
            raise ValueError(f"the quota of {run_date} cannot be spent yet")
        if _to_run_number(run_date) not in self.call_log.numbers():
            keys = lookups.select_next_calls(self._entries, self._known(), self._limit)
            self._call(keys.withColumn("date_pulled", F.lit(run_date)), run_date)

    def _publish(self, *runs: int) -> DataFrame:
        """Merge logged responses into the cache. Once it is deduplicated, write only new rows."""
        runs = {*runs, *self._unpublished_runs()}
        responses = lookups.filter_cacheable(self.call_log.read(runs)).drop("outcome")
        if self._is_own_cache and self._warehouse.is_keyed("weather_cache"):
            new_rows, row_count = materialize_with_count(
                responses.join(self._cache, WEATHER_KEY, "anti")
            )
            if row_count:
                self._cache = self._warehouse.amend("weather_cache", new_rows)
        else:
            merged = WEATHER_RULE.merge(self._cache, responses)
            self._cache = self._warehouse.publish("weather_cache", merged, keyed=True)
            self._is_own_cache = True
        for run in runs:
            self._folder.mark(f"{run}.cached")
        return self._cache

    def refresh(self, run_date: date) -> RefreshResult:
        """Fetch the day's responses and publish the updated cache."""
        self.collect_answers(run_date)
        call_count = self.call_log.read([_to_run_number(run_date)]).count()
        budget_reached = call_count >= lookups.get_call_budget(self._limit)
        _log.info(
            "%d weather calls on %s; budget reached: %s",
            call_count,
            run_date,
            budget_reached,
        )
        return RefreshResult(
            self._publish(_to_run_number(run_date)), call_count, budget_reached
        )

    def backfill(self, start_date: date) -> DataFrame:
        """Request each missing key once, in daily batches from ``start_date``, and publish the cache.

        Keys not requested since that date are scheduled across days with unused budget and stored
        as ``weather_schedule``. A live service is called only for today's batch, so run this daily;
        a recorded service is called for all batches. Returns each key's call with its ``run_no``;
        calls planned for a future date have the outcome ``scheduled``.
        """

        def read_calls() -> DataFrame:
            return self.call_log.read().where(F.col("date_pulled") >= start_date)

        today, [last_date] = (
            self._service.today(),
            read_calls().select(F.max("date_pulled")).first(),
        )
        next_date = max(
            last_date + timedelta(days=1) if last_date else start_date,
            today or start_date,
        )
        while _to_run_number(next_date) in self.call_log.numbers():
            next_date += timedelta(days=1)
        missing = lookups.find_missing_keys(
            self._entries, self._known().union(read_calls().drop("outcome"))
        )
        schedule = self._warehouse.store(
            "weather_schedule",
            lookups.schedule_lookups(missing, next_date, self._limit),
        )
        is_due = F.col("date_pulled") <= (today or date.max)
        if not schedule.where(is_due).isEmpty():
            self._call(schedule.where(is_due), next_date)
        self._publish()
        pending = schedule.where(~is_due).withColumn("outcome", F.lit("scheduled"))
        completed = first_per_key(read_calls(), WEATHER_KEY, [F.desc("date_pulled")])
        run_no = F.date_diff("date_pulled", F.lit(start_date)).cast("bigint") + 1
        return completed.unionByName(pending, allowMissingColumns=True).withColumn(
            "run_no", run_no
        )


def refresh_cache(
    spark: SparkSession,
    cache_path: str | None,
    entries_path: str | None,
    output_folder: str,
    service: WeatherService,
    run_date: date,
    limit: int = lookups.DEFAULT_LIMIT,
) -> RefreshResult:
    """Run one daily refresh, falling back to the output folder's table where a path has none."""
    warehouse = DataFolder(spark, output_folder)
    return WeatherCacheUpdater(
        warehouse, service, limit, cache_path, entries_path
    ).refresh(run_date)


def merge_responses(warehouse: DataFolder, responses: DataFrame) -> DataFrame:
    """Merge logged responses into the cache and publish it, keeping the first response per key."""
    cache_rows = lookups.responses_to_cache_rows(responses)
    merged = WEATHER_RULE.merge(
        warehouse.current("weather_cache"), cache_rows, arrival="response_id"
    )
    return warehouse.publish("weather_cache", merged)


def repair_cache(warehouse: DataFolder, responses: DataFrame) -> DataFrame:
    """Repair or requeue failed lookups, publish the cache, and return the decision per failure."""
    cache = warehouse.current("weather_cache")
    review = warehouse.store(
        "weather_failures", lookups.review_failures(cache, responses)
    )
    warehouse.publish("weather_cache", lookups.apply_review(cache, review))
    return review
