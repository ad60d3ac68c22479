"""Schema definitions for the warehouse tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT, _DOUBLE = FloatType(), DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _select_fields(schema: StructType, *names: str) -> list[StructField]:
    return [schema[name] for name in names]


REPORT_CLASSES = ("Class A", "Class B", "Class C")

# Year, month and date are free text entered by the witness, so they are stored as strings.
REPORTS = _build_schema(
    year=_TEXT,
    season=_TEXT,
    month=_TEXT,
    date=_TEXT,
    state=_TEXT,
    county=_TEXT,
    location_details=_TEXT,
    nearest_town=_TEXT,
    nearest_road=_TEXT,
    observed=_TEXT,
    also_noticed=_TEXT,
    other_witnesses=_TEXT,
    other_stories=_TEXT,
    time_and_conditions=_TEXT,
    environment=_TEXT,
    report_number=_LONG,
    report_class=_TEXT,
    a_and_g_references=_TEXT,
    pulled_datetime=_TIME,
)
REPORT_CONTENT_COLUMNS = [name for name in REPORTS.names if name != "pulled_datetime"]

MAP_ENTRIES = _build_schema(
    number=_LONG,
    title=_TEXT,
    classification=_TEXT,
    timestamp=_TIME,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    hexid=_TEXT,
    extraction_date=_DATE,
)

WEATHER_KEY = ["hexid", "timestamp"]

# A null `data` value marks a failed API call.
WEATHER_CACHE = _build_schema(
    hexid=_TEXT, timestamp=_TIME, date_pulled=_DATE, data=_TEXT
)

WEATHER = _build_schema(
    hexid=_TEXT,
    timestamp=_TIME,
    temperature_high=_FLOAT,
    temperature_low=_FLOAT,
    temperature_mid=_FLOAT,
    dew_point=_FLOAT,
    humidity=_FLOAT,
    cloud_cover=_FLOAT,
    moon_phase=_FLOAT,
    precip_intensity=_FLOAT,
    precip_probability=_FLOAT,
    precip_type=_TEXT,
    pressure=_FLOAT,
    summary=_TEXT,
    conditions=_TEXT,
    uv_index=_FLOAT,
    visibility=_FLOAT,
    wind_bearing=_FLOAT,
    wind_speed=_FLOAT,
)

SIGHTINGS = StructType(
    [
        *_select_fields(
            REPORTS, "observed", "location_details", "county", "state", "season"
        ),
        *_select_fields(MAP_ENTRIES, "title", "latitude", "longitude"),
        *_select_fields(REPORTS, "date"),
        *_select_fields(MAP_ENTRIES, "number", "classification", "hexid"),
        *_select_fields(
            WEATHER, "temperature_high", "temperature_mid", "temperature_low"
        ),
        *WEATHER.fields[WEATHER.names.index("dew_point") :],
    ]
)

TABLES = {
    "report_history": REPORTS,
    "geocoded_history": MAP_ENTRIES,
    "geocoded_batches": MAP_ENTRIES,
    "weather_cache": WEATHER_CACHE,
    "weather": WEATHER,
    "reports_enriched": SIGHTINGS,
    "scraped_lines": _build_schema(line_id=_LONG, batch_date=_DATE, line=_TEXT),
    "legacy_records": _build_schema(record_id=_LONG, payload=_TEXT),
    "site_pages": _build_schema(
        fetch_id=_LONG, host=_TEXT, url=_TEXT, fetched_at=_TIME, status=_INT, html=_TEXT
    ),
    "robots_files": _build_schema(host=_TEXT, body=_TEXT),
    "map_documents": _build_schema(document_id=_LONG, downloaded_at=_TIME, kml=_TEXT),
    "map_archives": _build_schema(
        archive_id=_LONG, downloaded_at=_TIME, content=BinaryType()
    ),
    "weather_responses": _build_schema(
        response_id=_LONG,
        hexid=_TEXT,
        timestamp=_TIME,
        called_at=_TIME,
        status=_INT,
        body=_TEXT,
    ),
}

SOURCE_TABLES = ("report_history", "geocoded_history", "weather_cache")


def external_name(column: str) -> str:
    """Return the column name used in page labels, JSON keys and CSV headers."""
    return "a_&_g_references" if column == "a_and_g_references" else column
