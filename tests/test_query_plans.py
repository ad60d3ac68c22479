"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from sightline.operators.enrich import get_changed_rows
from sightline.operators.key_index import KeyIndex
from sightline.operators.merge import MAP_RULE
from sightline.operators.records import get_accepted_lines, split_valid_lines
from sightline.operators.skew import HOT_KEY_ROWS_SETTING, deduplicate_for_keys
from sightline.plans.reports import scrape_sites
from sightline.queries import insights, pages, quality, weather
from sightline.queries.inputs import load_recorded_web
from sightline.sources.tables import load
from sightline.sources.web import RecordedWebClient
from tests.support import write_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_merge_shuffles_once_after_partial_deduplication(spark, given_tables, plan_of):
    input_dfs = (
        load(spark, given_tables, name)
        for name in ("geocoded_history", "geocoded_batches")
    )
    _, before_shuffle = plan_of(MAP_RULE.merge(*input_dfs)).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def reduce_requested_entries(spark, tables_dir):
    keys_df = load(spark, tables_dir, "geocoded_batches").select("number").distinct()
    return deduplicate_for_keys(
        load(spark, tables_dir, "geocoded_history"), keys_df, MAP_RULE.reduce
    )


@pytest.mark.parametrize(
    "setting",
    [{HOT_KEY_ROWS_SETTING: "8"}, {"spark.sql.autoBroadcastJoinThreshold": "-1"}],
)
def test_small_key_set_is_broadcast_before_deduplication(
    spark, given_tables, configure, plan_of, setting
):
    configure(setting)
    _, before_shuffle = re.split(
        "Limit .* Partial", plan_of(reduce_requested_entries(spark, given_tables))
    )
    assert "BroadcastHashJoin" in before_shuffle


def test_large_key_set_join_reuses_deduplication_shuffle(
    spark, given_tables, as_if_large, plan_of
):
    plan = plan_of(reduce_requested_entries(spark, given_tables))
    assert plan.count("Exchange") == 2
    assert re.search(r"(?s)SortMergeJoin.*WindowGroupLimit [^\n]* Partial", plan)


def test_wide_row_comparison_scans_each_side_once(spark, tmp_path, plan_of):
    write_table(tmp_path, "reports_enriched", [{"number": 1}])
    existing_df, new_df = (load(spark, tmp_path, "reports_enriched") for _ in range(2))
    assert plan_of(get_changed_rows(existing_df, new_df)).count("FileScan") == 2


def test_json_is_parsed_once_when_filtering_on_parsed_fields(
    spark, given_tables, plan_of
):
    plan = plan_of(get_accepted_lines(load(spark, given_tables, "scraped_lines")))
    assert plan.count("from_json") == 1


def test_page_parsing_pushes_down_status_filter_and_runs_once(
    spark, given_tables, plan_of
):
    plan = plan_of(pages.parse_report_pages(spark, given_tables))
    assert plan.count("MapInArrow") == 1
    assert "EqualTo(status,200)" in plan


@pytest.mark.parametrize(
    "query",
    [weather.missing_cache_keys, quality.source_checks, insights.yearly_state_trend],
)
def test_unused_text_columns_are_pruned(spark, given_tables, plan_of, query):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(query(spark, given_tables)))
    )
    assert (
        read_schemas and "observed" not in read_schemas and "data:" not in read_schemas
    )


def test_request_budget_uses_top_k_instead_of_global_sort(spark, given_tables, plan_of):
    plan = plan_of(weather.weather_request_plan(spark, given_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def with_read_counter(spark, df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_crawl_reads_each_recorded_page_once(spark, given_tables, tmp_path):
    fetches_df = load(spark, given_tables, "site_pages")
    counted_df, rows_read = with_read_counter(spark, fetches_df)
    client = RecordedWebClient(counted_df, load(spark, given_tables, "robots_files"))
    seed_urls = load_recorded_web(spark, given_tables).index_urls()
    assert scrape_sites(client, seed_urls, tmp_path / "out").count()
    assert rows_read.value == fetches_df.count()


def test_crawl_for_visit_log_skips_record_extraction(spark, given_tables):
    input_files = pages.crawl_levels(spark, given_tables).inputFiles()
    columns = spark.read.parquet(*input_files, mergeSchema=True).columns
    assert "hrefs" in columns and "record" not in columns


def test_splits_accepted_and_rejected_lines_in_one_pass(spark, given_tables):
    counted_df, rows_read = with_read_counter(
        spark, load(spark, given_tables, "scraped_lines")
    )
    assert (
        sum(df.count() for df in split_valid_lines(counted_df)) == rows_read.value > 0
    )


def test_single_key_lookup_prunes_index_to_one_partition(spark, plan_of):
    index = KeyIndex(spark.range(1000).selectExpr("id", "-id AS value"), ["id"])
    matched_df = index.rows_for(spark.range(7, 8))
    assert re.search(r"PartitionFilters: \[.*bucket#\w+ = \d+", plan_of(matched_df))
    assert matched_df.collect() == [(7, -7)]
