"""Parse calendar dates from the reports' free-text year, month and date fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.text import extract_group, strip

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# Supported day formats: 14 or 14th, 10/14/1998, 1998-10-14, October 14.
_DAY_PATTERNS = (
    r"(\d\d?)(?:st|nd|rd|th)?",
    r"\d\d?/(\d\d?)/\d{4}",
    r"\d{4}-\d\d?-(\d\d?)",
    r"[A-Za-z]+ (\d\d?)",
)


def parse_year(text: Column) -> Column:
    """Extract the first sequence of exactly four digits as the year."""
    return extract_group(text, r"(?<!\d)(\d{4})(?!\d)").cast("int")


def parse_month(text: Column) -> Column:
    """Return the month number (1-12) if the text starts with an English month abbreviation."""
    prefix = F.lower(extract_group(strip(text), r"\A([A-Za-z]{3})"))
    return F.nullifzero(F.array_position(F.lit(_MONTHS), prefix)).cast("int")


def parse_day(text: Column) -> Column:
    """Return the day of the month if the entire text matches a supported format."""
    combined_pattern = rf"(?is)\A(?:{'|'.join(_DAY_PATTERNS)}|.*)\z"
    return F.nullifzero(
        F.regexp_replace(strip(text), combined_pattern, "0$1$2$3$4").cast("int")
    )


def parse_sighting_dates(reports: DataFrame) -> DataFrame:
    """Parse each report's year, month and date where possible, and record the date precision."""
    precision_sql = """CASE
        WHEN sighting_date IS NOT NULL THEN 'day'
        WHEN sighting_year IS NULL THEN 'none'
        WHEN sighting_month IS NULL THEN 'year'
        ELSE 'month'
    END AS date_precision"""
    timestamp_sql = "try_make_timestamp_ntz(nullifzero(sighting_year), sighting_month, day, 0, 0, 0)"
    return (
        reports.select(
            "report_number",
            parse_year(F.col("year")).alias("sighting_year"),
            parse_month(F.col("month")).alias("sighting_month"),
            parse_day(F.col("date")).alias("day"),
        )
        .withColumn("sighting_date", F.to_date(F.expr(timestamp_sql)))
        .drop("day")
        .selectExpr("*", precision_sql)
    )
