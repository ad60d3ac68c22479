"""Tests for parsing scraped lines, the legacy dump and weather payloads. Bad data is synthetic."""

import json
from datetime import date, datetime

import pytest

from sightline.analytics.fields import compute_field_drift, infer_field_types
from sightline.operators import records, weather
from sightline.plans.warehouse import build_weather
from sightline.sources.csv_files import write_csv
from sightline.sources.data_folder import DataFolder
from tests.support import (
    CELL,
    DAY,
    SPARK_JOB_ERRORS,
    NOON,
    assert_same_rows,
    collect_tuples,
    table,
)


def make_lines_df(spark, lines):
    rows = (
        {"line_id": n, "batch_date": DAY, "line": line} for n, line in enumerate(lines)
    )
    return table(spark, "scraped_lines", rows)


def make_dump_df(spark, payloads):
    rows = ({"record_id": n, "payload": payload} for n, payload in enumerate(payloads))
    return table(spark, "legacy_records", rows)


def make_cache_df(spark, payloads):
    rows = (
        {"hexid": CELL, "timestamp": NOON, "date_pulled": DAY, "data": d}
        for d in payloads
    )
    return table(spark, "weather_cache", rows)


@pytest.mark.parametrize(
    "reason, lines",
    [
        (
            "malformed",
            ["", " ", "null", "7", '"x"', "[]", "[{}]", '{"year": "19', "{'year': 1}"],
        ),
        (
            "malformed",
            ["{} x", "{}{}", "{},{}", "{}}", "{}]}", '{"a": 1,}', '{"year": NaN}'],
        ),
        (
            "malformed",
            ['{"year": "a\tb"}', '{"other": "a\tb"}', '{"year": "\\x"}', '{"a": 01}'],
        ),
        (
            "malformed",
            [
                '{"year":"a"}],"x":[1',
                '{},"x":{}',
                '{}},"sealed":{"x":{}',
                '{}}} {"a":1',
            ],
        ),
        (
            "bad_number",
            [
                json.dumps({"report_number": value, "pulled_datetime": "never"})
                for value in [
                    "",
                    "x",
                    "-5",
                    " 5",
                    "5\n",
                    "٥",
                    5.0,
                    2**63,
                    str(2**63),
                    True,
                    [],
                    {},
                ]
            ],
        ),
        (
            "bad_time",
            [
                json.dumps({"pulled_datetime": value})
                for value in [
                    *(
                        "2023-02-29T00:00:00",
                        "2024-01-01T24:00:00",
                        "2024-01-01T00:00:60",
                    ),
                    *(
                        "2024-01-01 00:00:00",
                        "2024-01-01T00:00:00Z",
                        "2024-1-1T00:00:00",
                        "",
                        5,
                    ),
                ]
            ],
        ),
        (
            None,
            ["{}", ' {"report_number": null, "pulled_datetime": null, "YEAR": "x"} '],
        ),
        (None, ['{"corrupt": "x", "values": 1}']),
    ],
)
def test_reject_reasons(spark, reason, lines):
    parsed_df = records.parse_lines(make_lines_df(spark, lines)).drop("batch_date")
    assert collect_tuples(parsed_df) == [
        (n, reason, *[None] * 19) for n in range(len(lines))
    ]


def test_accepted_lines_preserve_values(spark):
    lines = [
        '{"report_number": "042", "year": 1998, "a_&_g_references": "", "a_and_g_references": "x"}',
        '{"report_number": -5, "year": [1, {"b": null, "a": true}],'
        ' "a_&_g_references": " \\u00e9\\n"}',
        '{"report_number": "9223372036854775807", "year": "a", "year": "null"}',
        '{"pulled_datetime": "2024-03-10T02:30:00"}',
    ]
    accepted_df = records.get_accepted_lines(make_lines_df(spark, lines))
    assert collect_tuples(
        accepted_df, "report_number", "year", "a_and_g_references", "pulled_datetime"
    ) == [
        (42, "1998", "", None),
        (-5, '[1,{"b":null,"a":true}]', " é\n", None),
        (2**63 - 1, "null", None, None),
        (None, None, None, datetime(2024, 3, 10, 2, 30)),
    ]


def test_migration_drops_only_empty_and_malformed_records(spark):
    valid_payloads = [
        '{"YEAR": ""}',
        '{"YEAR": ""}',
        '{"REPORT_NUMBER": "x"}',
        '{"A_&_G_References": 5}',
    ]
    dump_df = make_dump_df(
        spark,
        [
            *valid_payloads,
            "{}",
            '{"REPORT_NUMBER": null}',
            '{"year": "1"}',
            '{"YEAR": "1',
        ],
    )
    migrated_df, malformed_df = records.migrate_records(dump_df, NOON)
    expected = [
        ("", None, None, NOON),
        ("", None, None, NOON),
        (None, None, None, NOON),
        (None, None, "5", NOON),
    ]
    columns = "year", "report_number", "a_and_g_references", "pulled_datetime"
    assert_same_rows(migrated_df.select(*columns), expected)
    assert collect_tuples(malformed_df, "record_id") == [(7,)]


def test_field_types_are_inferred_from_all_values(spark):
    payloads = [
        '{"int": 1, "mixed": 1, "wide": 1, "real": 1.0, "void": null, "list": [], "Int": "1"}',
        '{"int": null, "mixed": true, "wide": 9223372036854775808, "map": {"a": 1}, "flag": true}',
        '{"twice": "a", "twice": 2, "": 1e3, "map": {}}',
        '{"cut": 1',
    ]
    assert_same_rows(
        infer_field_types(make_dump_df(spark, payloads), "payload"),
        [
            *[
                ("int", "bigint", 2, 1),
                ("mixed", "string", 2, 0),
                ("wide", "double", 2, 0),
            ],
            *[
                ("real", "double", 1, 0),
                ("void", "string", 1, 1),
                ("list", "array", 1, 0),
            ],
            *[
                ("Int", "string", 1, 0),
                ("map", "struct", 2, 0),
                ("flag", "boolean", 1, 0),
            ],
            *[("twice", "bigint", 1, 0), ("", "double", 1, 0)],
        ],
    )


def test_field_drift_lists_all_fields_for_each_day_with_records(spark):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    dated_lines = [
        (day1, "{}"),
        (day2, '{"year": 0, "new": ""}'),
        (day2, '{"year": null}'),
        (day3, "x"),
    ]
    lines_df = table(
        spark,
        "scraped_lines",
        ({"batch_date": d, "line": line} for d, line in dated_lines),
    )
    assert_same_rows(
        compute_field_drift(lines_df),
        [
            *[(day1, "year", 0, 0.0, day2, True), (day1, "new", 0, 0.0, day2, False)],
            *[(day2, "year", 1, 0.5, day2, True), (day2, "new", 0, 0.0, day2, False)],
        ],
    )


PAYLOAD_CASES = {
    '{"days": [{"temp": 5, "preciptype": ["rain", "snow"]}, {"temp": 6}]}': (
        5.0,
        '["rain","snow"]',
        None,
    ),
    '{"days": [{"temp": "-1.5", "preciptype": "rain"}, 7]}': (-1.5, "rain", None),
    '{"days": [{"temp": 1e10, "preciptype": ""}]}': (1e10, "", None),
    '{"days": [{"temp": "null", "preciptype": "null"}]}': (None, None, None),
    '{"days": [{"temp": "warm", "preciptype": 3}]}': (None, "3", "non_numeric_measure"),
    '{"days": [{"temp": "NaN"}]}': (None, None, "non_numeric_measure"),
    '{"days": [{"temp": "1f"}]}': (None, None, "non_numeric_measure"),
    '{"days": [{"temp": true}]}': (None, None, "non_numeric_measure"),
    '{"days": [{"temp": 5}]': (None, None, "malformed"),
    '{"days": [{"temp": 5}]} x': (None, None, "malformed"),
    '{"days": [null, {"temp": 5}]}': (None, None, None),
    '{"days": {"temp": 5}}': (None, None, None),
    '{"days": []}': (None, None, None),
    "{}": (None, None, None),
    "": (None, None, "malformed"),
}


def test_parses_payloads_leniently_and_reports_reject_reasons(spark):
    cache_df = make_cache_df(spark, [*PAYLOAD_CASES, None])
    parsed = collect_tuples(
        weather.parse_weather(cache_df), "temperature_mid", "precip_type"
    )
    assert parsed == [expected[:2] for expected in PAYLOAD_CASES.values()]
    expected_reasons = {
        payload: reason for payload, (*_, reason) in PAYLOAD_CASES.items() if reason
    }
    actual_reasons = dict(
        collect_tuples(
            weather.get_invalid_payloads(weather.parse_weather_with_errors(cache_df)),
            "data",
            "reject_reason",
        )
    )
    assert actual_reasons == expected_reasons


@pytest.mark.parametrize("payload", ['{"days": [', '{"days": [{"dew": "damp"}]}'])
def test_strict_build_fails_on_invalid_payload_and_preserves_existing_table(
    spark, tmp_path, payload
):
    warehouse = DataFolder(spark, tmp_path)
    write_csv(make_cache_df(spark, ["{}", None]), warehouse.csv_path("weather_cache"))
    assert build_weather(warehouse, strict=True).count() == 1
    write_csv(
        make_cache_df(spark, ["{}", payload]), warehouse.csv_path("weather_cache")
    )
    with pytest.raises(SPARK_JOB_ERRORS, match="unreadable weather payload"):
        build_weather(warehouse, strict=True)
    assert warehouse.current("weather").count() == 1
    assert build_weather(warehouse).count() == spark.table("weather").count() == 2
    assert collect_tuples(
        warehouse.quarantine("weather_payloads").current(), "data"
    ) == [(payload,)]
