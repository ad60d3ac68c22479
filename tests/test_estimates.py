"""Test that approximate queries stay within tolerance and models outperform their baselines."""

import math
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from sightline.analytics.testimony import verify_weather_claims
from sightline.learning import (
    forecasts,
    gazetteer,
    regimes,
    report_classes,
    temperatures,
    topics,
)
from sightline.queries import insights
from sightline.queries import shared_sql as shared
from sightline.schemas import SOURCE_TABLES
from sightline.sources.data_folder import DataFolder
from tests.support import (
    CELL,
    DAY,
    NOON,
    collect_dicts,
    entry,
    read_rows,
    report,
    collect_tuples,
    run_sql,
    table,
    write_table,
)


@pytest.fixture
def warehouse(spark, given_tables, tmp_path):
    return DataFolder(spark, tmp_path, given_tables)


def make_warehouse(spark, folder, **tables):
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return DataFolder(spark, folder / "data", folder)


def read_all_entries(folder):
    return read_rows(folder, "geocoded_history") + read_rows(folder, "geocoded_batches")


def test_approx_column_profile(spark, tables):
    rows = {name: read_rows(tables, name) for name in SOURCE_TABLES}
    profile = collect_tuples(insights.approx_column_profile(spark, tables))
    assert len(profile) == 31
    for name, column, row_count, null_count, distinct_count, max_length in profile:
        values = [row[column] for row in rows[name] if row[column] is not None]
        assert (row_count, row_count - null_count) == (len(rows[name]), len(values))
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert max_length == max(
            (len(v) for v in values if isinstance(v, str)), default=None
        )


def test_approx_weather_quantiles(spark, tables):
    exact_values = {}
    for measure in insights.MAIN_MEASURES:
        sql = f"""SELECT month(timestamp), list(value ORDER BY value)
            FROM (SELECT *, {shared.day_measure(measure)} AS value FROM {shared.deduplicated_cache()})
            WHERE hexid IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1"""
        exact_values |= {
            (month, measure): values for month, values in run_sql(tables, sql)[1]
        }
    actual = collect_tuples(insights.approx_weather_quantiles(spark, tables))
    for month, measure, count, *estimates in actual:
        values = exact_values.pop((month, measure))
        assert count == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )
    assert not exact_values


def test_approx_lookup_demand(spark, tables):
    keys_by_day, cumulative_keys = {}, set()
    for row in read_all_entries(tables):
        if row["timestamp"] and row["extraction_date"]:
            keys_by_day.setdefault(row["extraction_date"], []).append(
                (row["hexid"], row["timestamp"])
            )
    demand = sorted(collect_tuples(insights.approx_lookup_demand(spark, tables)))
    assert [row[:2] for row in demand] == sorted(
        (day, len(keys)) for day, keys in keys_by_day.items()
    )
    for day, _, *estimates in demand:
        cumulative_keys.update(keys_by_day[day])
        assert estimates == pytest.approx(
            [len(set(keys_by_day[day])), len(cumulative_keys)], rel=0.03, abs=2
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_crowded_cells(spark, data_root, scale):
    counts = Counter(row["hexid"] for row in read_all_entries(data_root / scale))
    total = counts.total()
    actual = collect_tuples(insights.approx_crowded_cells(spark, data_root / scale))
    assert {cell for cell in counts if counts[cell] >= total / 1000} <= {
        row[0] for row in actual
    }
    for cell, estimate, entry_count in actual:
        assert entry_count == total
        assert counts[cell] >= total / 2000 >= abs(estimate - counts[cell])


def test_classifier_beats_majority_baseline_and_model_is_reusable(spark, warehouse):
    predictions = collect_dicts(report_classes.classify_reports(warehouse))
    labeled = [row for row in predictions if row["actual_class"]]
    assert all(row["report_number"] % 5 == 0 for row in labeled) and len(labeled) < len(
        predictions
    )
    assert all(1 / 3 <= row["confidence"] <= 1 for row in predictions)
    accuracy = np.mean(
        [row["actual_class"] == row["predicted_class"] for row in labeled]
    )
    baseline_accuracy = max(
        Counter(row["actual_class"] for row in labeled).values()
    ) / len(labeled)
    assert accuracy >= baseline_accuracy + 0.15
    assert np.mean([row["confidence"] for row in labeled]) == pytest.approx(
        accuracy, abs=0.07
    )
    metrics = warehouse.current("report_class_proposals_metrics").first()
    assert metrics.accuracy == pytest.approx(accuracy)

    texts = [
        "I saw a tall figure",
        "We heard knocks, found footprints",
        "I saw a tall figure",
    ]
    new_reports_df = spark.createDataFrame(
        list(enumerate(texts)), "number long, observed string"
    )
    model = warehouse.current(report_classes.MODEL_TABLE)
    scored = sorted(
        collect_tuples(
            report_classes.predict(report_classes.featurize(new_reports_df), model)
        )
    )
    assert [row[1] for row in scored] == ["Class A", "Class B", "Class A"]
    assert scored[0][2] == scored[2][2]


def test_temperature_estimates_beat_mean_baseline(warehouse):
    estimates = collect_tuples(temperatures.estimate_temperatures(warehouse))
    assert all(math.isfinite(predicted) for *_, predicted in estimates)
    report_numbers, actual, predicted = np.array(
        [row for row in estimates if row[1] is not None]
    ).T
    assert not (report_numbers % 5).any()
    rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    assert rmse <= 0.6 * actual.std()
    assert warehouse.current(
        "temperature_estimates_metrics"
    ).first().error == pytest.approx(rmse)
    assert warehouse.versions("weather_cache").numbers() == []


def test_regimes_explain_half_of_the_variance(warehouse, given_tables):
    measures = ", ".join(map(shared.day_measure, regimes.MEASURES))
    _, days = run_sql(
        given_tables,
        f"SELECT hexid, timestamp, {measures} FROM {shared.deduplicated_cache()}",
    )
    days = sorted(day for day in days if None not in day)
    assignments = sorted(collect_tuples(regimes.cluster_weather_regimes(warehouse)))
    assert [row[:2] for row in assignments] == [day[:2] for day in days]
    values = np.array([day[2:] for day in days])
    labels = np.array([row[2] for row in assignments])
    scaled = values / values.std(axis=0)
    within_variance = sum(
        scaled[labels == n].var(axis=0).sum() * (labels == n).mean() for n in range(6)
    )
    assert set(labels) == set(range(6)) and within_variance <= 0.5 * 4
    assert dict(
        collect_tuples(warehouse.current("weather_regimes"), "regime", "days")
    ) == Counter(labels)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, warehouse, given_tables, tmp_path
):
    rows = {
        row[:2]: row[2:] for row in collect_tuples(forecasts.forecast_months(warehouse))
    }
    assert set(Counter(state for state, _ in rows).values()) == {132}
    sql = f"""SELECT state, date_trunc('month', timestamp)::DATE, count(*)
        FROM geocoded_history JOIN {shared.latest_reports("state")} USING (number) GROUP BY ALL"""
    counts = Counter({row[:2]: row[2] for row in run_sql(given_tables, sql)[1]})
    assert all(
        actual == counts[key] and forecast >= 0
        for key, (actual, forecast) in rows.items()
    )
    residuals = [
        (actual - forecast, actual - counts[state, month.replace(month.year - 1)])
        for (state, month), (actual, forecast) in rows.items()
        if month.year < 2024
    ]
    rmses = tuple(np.sqrt(np.mean(np.square(residuals), axis=0)))
    assert rmses[0] < rmses[1]
    assert collect_tuples(warehouse.current("sighting_forecasts_metrics")) == [
        pytest.approx(rmses)
    ]

    entries = read_rows(given_tables, "geocoded_history")
    truncated_warehouse = make_warehouse(
        spark,
        tmp_path / "blind",
        report_history=read_rows(given_tables, "report_history"),
        geocoded_history=[
            row for row in entries if row["timestamp"] and row["timestamp"].year < 2018
        ],
    )
    for state, month, _, forecast in collect_tuples(
        forecasts.forecast_months(truncated_warehouse)
    ):
        if month < date(2019, 1, 1):
            assert forecast == pytest.approx(rows[state, month][1])


def test_forecast_fits_trend_and_state_seasonality_and_ignores_outlier(spark, tmp_path):
    sightings = [
        (state, NOON.replace(year, month))
        for year in range(2008, 2024)
        for state, month in (("North", 7), ("South", 1))
        for _ in range((2025 - year) * 200)
    ]
    sightings += [("North", NOON.replace(2001, 3))] * 30_000
    warehouse = make_warehouse(
        spark,
        tmp_path,
        report_history=[
            report(n, state=state) for n, (state, _) in enumerate(sightings)
        ],
        geocoded_history=[
            entry(n, timestamp=time) for n, (_, time) in enumerate(sightings)
        ],
    )
    forecasts.forecast_months(warehouse)
    [(rmse, baseline_rmse)] = collect_tuples(
        warehouse.current("sighting_forecasts_metrics")
    )
    assert rmse < baseline_rmse / 2


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    themes = [
        "tracks mud creek prints",
        "howl knocks ridge scream",
        "highway headlights truck bend",
    ]
    rng = np.random.default_rng(0)
    reports = [
        report(n, observed=" ".join(rng.choice(themes[n % 3].split(), 20)))
        for n in range(150)
    ]
    edge_cases = [
        report(200),
        report(201, observed="the 12"),
        report(None, observed="mud"),
    ]
    warehouse = make_warehouse(spark, tmp_path, report_history=reports + edge_cases)
    topic_weights = collect_dicts(topics.find_topics(warehouse, topics=3))
    assert sum(row["weight"] for row in topic_weights) == pytest.approx(152)
    main_topics = {
        (row["report_number"] % 3, row["top_terms"])
        for row in topic_weights
        if row["is_main"]
    }
    assert len(main_topics) == 3
    assert all(
        set(terms.split()[:4]) == set(themes[theme].split())
        for theme, terms in main_topics
    )


def test_every_report_gets_topics_with_large_vocabulary(spark, tmp_path):
    words = [
        "zq" + "".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)
    ]
    reports = [report(n, observed=f"{word} {word}") for n, word in enumerate(words)]
    topics_df = topics.find_topics(
        make_warehouse(spark, tmp_path, report_history=reports), topics=2
    )
    assert sorted(collect_tuples(topics_df.where("is_main"), "report_number")) == [
        (n,) for n in range(8000)
    ]


def test_gazetteer_is_robust_to_duplicate_and_default_coordinates(spark, tmp_path):
    latitudes = [45.0, 45.1, 45.2, 45.3] * 12 + [10.0] * 200
    warehouse = make_warehouse(
        spark,
        tmp_path,
        report_history=[report(n) for n in range(len(latitudes) + 1)],
        geocoded_history=[entry(n, latitude) for n, latitude in enumerate(latitudes)],
    )
    assert collect_tuples(
        gazetteer.geocode_reports(warehouse), "support", "latitude"
    ) == [(5, 45.1)]


def test_gazetteer_applies_directional_offsets_from_a_learned_town(spark, tmp_path):
    degrees_per_mile = 1 / 69.09
    offsets = {n: n % 7 - 3 for n in range(1, 31)}
    reports = [
        report(
            n,
            location_details=f"{abs(miles)} miles {'north' if miles > 0 else 'south'} of Elm.",
        )
        for n, miles in offsets.items()
    ]
    ungeocoded = [
        report(91, location_details="Ten miles east of ELM, by a pond"),
        report(92),
        report(93, state=None),
    ]
    entries = [
        entry(n, 60 + miles * degrees_per_mile, 20.0) for n, miles in offsets.items()
    ]
    warehouse = make_warehouse(
        spark, tmp_path, report_history=reports + ungeocoded, geocoded_history=entries
    )
    geocoded = collect_tuples(
        gazetteer.geocode_reports(warehouse),
        "report_number",
        "basis",
        "latitude",
        "longitude",
    )
    assert sorted(geocoded) == [
        (
            91,
            "directions",
            pytest.approx(60, abs=0.001),
            pytest.approx(20 + 20 * degrees_per_mile, abs=0.001),
        ),
        (92, "county", pytest.approx(60), pytest.approx(20)),
        (93, "none", None, None),
    ]


def test_gazetteer_distinguishes_landmarks_within_a_county(spark, tmp_path):
    reports = [
        report(n, location_details=f"Near {('Elm', 'Oak')[n % 2]} ridge.")
        for n in range(32)
    ]
    entries = [entry(n, 45 + n % 2 + n / 10_000) for n in range(30)]
    warehouse = make_warehouse(
        spark, tmp_path, report_history=reports, geocoded_history=entries
    )
    assert sorted(
        collect_tuples(gazetteer.geocode_reports(warehouse), "clue", "latitude")
    ) == [
        ("north / pine / elm ridge", pytest.approx(45, abs=0.01)),
        ("north / pine / oak ridge", pytest.approx(46, abs=0.01)),
    ]


def test_road_and_town_geocoding_has_lower_holdout_error_than_county(warehouse):
    gazetteer.geocode_reports(warehouse)
    errors = dict(
        collect_tuples(
            warehouse.current("gazetteer_errors").where("ample"), "basis", "error_km"
        )
    )
    assert max(errors["road_near_town"], errors["town"]) < errors["county"] / 2


def test_weather_claims_are_verified_against_recorded_weather(spark):
    expected = {
        "About 4:15 am, light rain.": (4, "night", "rain", "rain", "contradicted"),
        "12 a.m.; cold and still": (0, "night", "calm,cold", "cold", "contradicted"),
        "Just after DUSK; clear, no rain or fog": (
            None,
            "dusk",
            "clear",
            None,
            "consistent",
        ),
        "15:30, foggy": (15, "afternoon", "fog", None, "unverifiable"),
        "12:30 pm in a clearing": (12, "midday", None, None, "no_claim"),
        "no heavy rain": (None, None, None, None, "no_claim"),
        "No sign of rain at 11:30": (11, "midday", None, None, "no_claim"),
        "not at all cold but cloudy": (
            None,
            None,
            "overcast",
            "overcast",
            "contradicted",
        ),
        "Edge of a clear-cut, mid-morning": (None, "morning", None, None, "no_claim"),
        "11:30 at night": (23, "night", None, None, "no_claim"),
        None: (None, None, None, None, "no_claim"),
    }
    weather_json = '{"days": [{"precip": 0, "cloudcover": 5, "tempmin": 70}]}'
    verified_df = verify_weather_claims(
        table(
            spark,
            "report_history",
            (report(n, time_and_conditions=t) for n, t in enumerate(expected)),
        ),
        table(spark, "geocoded_history", map(entry, range(len(expected)))),
        table(
            spark,
            "weather_cache",
            [
                {
                    "hexid": CELL,
                    "timestamp": NOON,
                    "date_pulled": DAY,
                    "data": weather_json,
                }
            ],
        ),
    )
    assert {
        text: tuple(rest) for _, text, *rest in collect_tuples(verified_df)
    } == expected
