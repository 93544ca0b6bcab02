"""Declared columns of the input tables, and the column names that the whole library shares."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

TIME = "timestamp_local"
LABEL = "total_consumption_wh"
PREDICTED = "predicted"
ROOM = ("homeid", "roomid")
METER = (*ROOM, "type")
TRAIN, SCORE = "train", "score"

_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def _schema(columns: str) -> StructType:
    pairs = (column.split() for column in columns.split(","))
    return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])


SCHEMAS = {
    "readings": _schema(
        "row_id bigint, timestamp_local string, homeid bigint, roomid bigint, type string, total_consumption_wh double"
    ),
    "scoring_rows": _schema(
        "id bigint, timestamp_local string, homeid bigint, roomid bigint, type string, predicted double"
    ),
    "weather": _schema(
        "row_id bigint, date_hour string, locationid string, weather_type string, value string"
    ),
    "homes": _schema(
        """homeid bigint, location string, residents bigint, starttime string, endtime string, income_band string,
        hometype string, equivalised_income string, occupancy string, urban_rural_class string,
        urban_rural_name string, build_era string, smart_monitors string, smart_automation string,
        occupied_days bigint, occupied_nights bigint, entry_floor string, outdoor_space string, outdoor_drying string"""
    ),
    "rooms": _schema(
        """roomid bigint, homeid bigint, type string, secondarytype string, storey bigint, externalwindows bigint,
        externaldoors bigint, externalwalls bigint, floorarea bigint, height bigint, radiators bigint, trvs string,
        clothesdrying string, windowsopen bigint, thermostat bigint, othertype string, stairup bigint,
        stairupdoor double, stairdown bigint, stairdowndoor double, mezzanine bigint"""
    ),
    "persons": _schema(
        """personid bigint, homeid bigint, primaryparticipant bigint, relationtoprimary string, gender string,
        ageband string, workingstatus string, weeklyhoursofwork string, education string,
        ageleavingeducation double, signedup bigint, startdate string, highest_earner bigint"""
    ),
    "appliances": _schema(
        """applianceid bigint, homeid bigint, roomid bigint, applianceclass string, powertype string,
        appliancetype string, appliancesubtype string, number bigint"""
    ),
    "other_appliances": _schema(
        "otherapplianceid bigint, homeid bigint, appliance_name string, number string"
    ),
    "csv_lines": _schema(
        "file_name string, line_no bigint, dataset string, line string"
    ),
}

DATASETS = tuple(name for name in SCHEMAS if name != "csv_lines")
REQUESTS = "requests"
REQUEST_SCHEMA = _schema(
    "timestamp_local string, homeid bigint, roomid bigint, type string"
)


def delivered_schema(dataset: str) -> StructType:
    """The columns that a CSV file of `dataset` holds: all but `row_id`, which is the line's position."""
    return StructType([field for field in SCHEMAS[dataset] if field.name != "row_id"])


def attributes(table: str, kind: type | None = None) -> tuple[str, ...]:
    """Names that the non-key columns of `homes` or `rooms` have on an enriched row, optionally of one type."""
    return tuple(
        "room_type" if field.name == "type" else field.name
        for field in SCHEMAS[table]
        if field.name not in ROOM and (kind is None or isinstance(field.dataType, kind))
    )
