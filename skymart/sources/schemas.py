"""Explicit schemas for the inputs and the mart. Declaring them avoids a schema inference pass over the data."""

from collections.abc import Mapping

from pyspark.sql.types import (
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

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def layout(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


# An on-time record, as reported by the carriers.
ONTIME_REPORT = layout(
    {
        "year": INT,
        "month": INT,
        "fl_date": DATE,
        "op_unique_carrier": TEXT,
        "tail_num": TEXT,
        "op_carrier_fl_num": LONG,
        "origin_airport_id": LONG,
        "origin": TEXT,
        "origin_city_name": TEXT,
        "origin_state_abr": TEXT,
        "origin_state_fips": INT,
        "origin_state_nm": TEXT,
        "dest_airport_id": LONG,
        "dest": TEXT,
        "dest_city_name": TEXT,
        "dest_state_abr": TEXT,
        "dest_state_fips": INT,
        "dest_state_nm": TEXT,
        "crs_dep_time": INT,
        "dep_time": INT,
        "dep_delay": DOUBLE,
        "dep_delay_new": DOUBLE,
        "crs_arr_time": INT,
        "arr_time": INT,
        "arr_delay": DOUBLE,
        "arr_delay_new": DOUBLE,
        "cancelled": DOUBLE,
        "cancellation_code": TEXT,
        "diverted": DOUBLE,
        "crs_elapsed_time": DOUBLE,
        "taxi_out": DOUBLE,
        "air_time": DOUBLE,
        "distance": DOUBLE,
        "carrier_delay": DOUBLE,
        "weather_delay": DOUBLE,
        "nas_delay": DOUBLE,
        "security_delay": DOUBLE,
        "late_aircraft_delay": DOUBLE,
    }
)

# Monthly traffic for one airport pair, as reported by the carriers.
TRAFFIC_REPORT = layout(
    {
        "year": INT,
        "month": INT,
        "departures_scheduled": DOUBLE,
        "departures_performed": DOUBLE,
        "payload": DOUBLE,
        "seats": DOUBLE,
        "passengers": DOUBLE,
        "freight": DOUBLE,
        "mail": DOUBLE,
        "distance": DOUBLE,
        "airline_id": LONG,
        "unique_carrier": TEXT,
        "unique_carrier_name": TEXT,
        "origin_airport_id": LONG,
        "origin": TEXT,
        "origin_state_abr": TEXT,
        "origin_state_nm": TEXT,
        "dest_airport_id": LONG,
        "dest": TEXT,
        "dest_state_abr": TEXT,
        "dest_state_nm": TEXT,
        "aircraft_type": INT,
        "class": TEXT,
        "data_source": TEXT,
    }
)

# The 41 fields of the epidemic file in file order, as (column name, source header name, data type).
_EPIDEMIC_FIELDS = (
    ("date", "date", TEXT),
    ("country", "country", TEXT),
    ("state", "state", TEXT),
    ("county", "county", TEXT),
    ("fips", "fips", INT),
    ("lat", "lat", TEXT),
    ("long", "long", TEXT),
    ("location_id", "locationId", TEXT),
    ("cases", "actuals.cases", INT),
    ("deaths", "actuals.deaths", INT),
    ("positive_tests", "actuals.positiveTests", INT),
    ("negative_tests", "actuals.negativeTests", INT),
    ("contact_tracers", "actuals.contactTracers", INT),
    ("hospital_beds_capacity", "actuals.hospitalBeds.capacity", INT),
    ("hospital_beds_usage_total", "actuals.hospitalBeds.currentUsageTotal", INT),
    ("hospital_beds_usage_covid", "actuals.hospitalBeds.currentUsageCovid", INT),
    ("unused1", "unused1", TEXT),
    ("icu_beds_capacity", "actuals.icuBeds.capacity", INT),
    ("icu_beds_usage_total", "actuals.icuBeds.currentUsageTotal", INT),
    ("icu_beds_usage_covid", "actuals.icuBeds.currentUsageCovid", INT),
    ("unused2", "unused2", TEXT),
    ("new_cases", "actuals.newCases", INT),
    ("vaccines_distributed", "actuals.vaccinesDistributed", INT),
    ("vaccinations_initiated", "actuals.vaccinationsInitiated", INT),
    ("vaccinations_completed", "actuals.vaccinationsCompleted", INT),
    ("test_positivity_ratio", "metrics.testPositivityRatio", DOUBLE),
    ("test_positivity_ratio_details", "metrics.testPositivityRatioDetails", TEXT),
    ("case_density", "metrics.caseDensity", DOUBLE),
    ("contact_tracer_capacity_ratio", "metrics.contactTracerCapacityRatio", DOUBLE),
    ("infection_rate", "metrics.infectionRate", DOUBLE),
    ("infection_rate_ci90", "metrics.infectionRateCI90", DOUBLE),
    ("unused3", "unused3", TEXT),
    ("unused4", "unused4", TEXT),
    ("icu_capacity_ratio", "metrics.icuCapacityRatio", DOUBLE),
    ("risk_level_overall", "riskLevels.overall", INT),
    ("vaccinations_initiated_ratio", "metrics.vaccinationsInitiatedRatio", DOUBLE),
    ("vaccinations_completed_ratio", "metrics.vaccinationsCompletedRatio", DOUBLE),
    ("new_deaths", "actuals.newDeaths", INT),
    ("vaccines_administered", "actuals.vaccinesAdministered", INT),
    ("risk_level_case_density", "riskLevels.caseDensity", INT),
    ("cdc_transmission_level", "cdcTransmissionLevel", INT),
)
EPIDEMIC_DAILY = layout(
    {column: data_type for column, _, data_type in _EPIDEMIC_FIELDS}
)
EPIDEMIC_HEADER_NAMES = {
    column: header_name for column, header_name, _ in _EPIDEMIC_FIELDS
}

FLIGHTS = layout(
    {"record_id": LONG, **get_field_types(ONTIME_REPORT), "landed_at": TIME}
)
SEGMENTS = layout({**get_field_types(TRAFFIC_REPORT), "landed_at": TIME})
LANDED_LINES = layout(
    {"file_path": TEXT, "line_no": LONG, "modified_at": TIME, "line": TEXT}
)
CODE_LOOKUP = layout({"code": TEXT, "description": TEXT})
ORIGIN_STATES = layout(
    {
        "origin_state": TEXT,
        "latitude": TEXT,
        "longitude": TEXT,
        "origin_state_name": TEXT,
    }
)
DEST_STATES = layout(
    {"dest_state": TEXT, "latitude": TEXT, "longitude": TEXT, "dest_state_name": TEXT}
)

TABLES = {
    "flights": FLIGHTS,
    "segments": SEGMENTS,
    "epidemic_daily": EPIDEMIC_DAILY,
    "landed_lines": LANDED_LINES,
    "carriers": CODE_LOOKUP,
    "service_classes": CODE_LOOKUP,
    "origin_states": ORIGIN_STATES,
    "dest_states": DEST_STATES,
}

# The published schema. Consumers resolve columns by position, so the column order must not change.
FACT = layout(
    {
        "op_unique_carrier": TEXT,
        "carrier_delay": DOUBLE,
        "weather_delay": DOUBLE,
        "nas_delay": DOUBLE,
        "security_delay": DOUBLE,
        "late_aircraft_delay": DOUBLE,
        "arr_delay": DOUBLE,
        "dep_delay": DOUBLE,
        "dest_state_nm": TEXT,
        "origin_state_nm": TEXT,
        "year": INT,
        "month": INT,
        "unique_carrier_name": TEXT,
        "passengers": DOUBLE,
        "seats": DOUBLE,
        "occupancy_ratio": DOUBLE,
        "freight": DOUBLE,
        "mail": DOUBLE,
        "distance": DOUBLE,
        "data_source": TEXT,
        "carrier_origin": TEXT,
        "dest_state_abr": TEXT,
        "origin_state_abr": TEXT,
    }
)
MART = layout(
    {
        **get_field_types(FACT),
        "covidyear": INT,
        "covidmonth": INT,
        "state": TEXT,
        "originstatecases": LONG,
        "originstatedeaths": LONG,
        "originstatenewcases": LONG,
        "originstatenewdeaths": LONG,
        "originstatevaccadmin": LONG,
        "deststatecases": LONG,
        "deststatedeaths": LONG,
        "deststatenewcases": LONG,
        "deststatenewdeaths": LONG,
        "deststatevaccadmin": LONG,
    }
)

# All mart measures are exposed to dashboards as 32-bit floats.
DASHBOARD_MART = layout(
    {
        name: FloatType() if data_type in (DOUBLE, LONG) else data_type
        for name, data_type in get_field_types(MART).items()
    }
)
