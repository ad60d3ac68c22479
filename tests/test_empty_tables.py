"""Test that every query handles empty input tables."""

import inspect

import pytest

from sightline.queries import (
    insights,
    maps,
    models,
    nearness,
    pages,
    quality,
    reports,
    streams,
    warehouse,
    weather,
)
from tests.rough_tables import INPUT_TABLES
from tests.support import write_table

QUERIES = [
    function
    for module in (
        insights,
        maps,
        models,
        nearness,
        pages,
        quality,
        reports,
        streams,
        warehouse,
        weather,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

# These queries return a row per check, column or version, or a grand total, even on empty input.
EXPECTED_ROW_COUNTS = {
    quality.source_checks: 23,
    quality.weather_checks: 22,
    warehouse.build_warehouse: 47,
    insights.approx_column_profile: 31,
    insights.sighting_counts_rollup: 1,
    maps.snapshot_publish: 4,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(folder, name, [])
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_on_empty_tables(spark, empty_tables, query):
    assert len(query(spark, empty_tables).collect()) == EXPECTED_ROW_COUNTS.get(
        query, 0
    )
