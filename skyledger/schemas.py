"""Declared schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Ingested records, typed but not cleaned. A *_seq column is the record's position in the source.
STORED_SCHEMAS: Mapping[str, Schema] = {
    "flights": {
        "flight_number": "string",
        "origin_iata": "string",
        "destination_iata": "string",
        "airline": "string",
        "aircraft_id": "string",
        "flight_year": "string",
        "flight_month": "string",
        "loaded_at": "timestamp_ntz",
    },
    "airports": {
        "airport_seq": "bigint",
        "airport_iata": "string",
        "airport_name": "string",
        "city": "string",
        "country": "string",
        "lat": "double",
        "lon": "double",
    },
    "aircrafts": {
        "aircraft_seq": "bigint",
        "aircraft_id": "string",
        "aircraft_name": "string",
        "aircraft_type": "string",
    },
    "passengers": {
        "passenger_seq": "bigint",
        "passenger_id": "string",
        "first_name": "string",
        "last_name": "string",
        "birth_date": "string",
    },
    "tickets": {
        "ticket_seq": "bigint",
        "flight_number": "bigint",
        "passenger_id": "string",
        "seat_number": "string",
        "cabin": "string",
        "issued_at": "timestamp_ntz",
    },
    "flight_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "endpoint": "string",
        "flight_param": "string",
    },
}

# Raw text: whole input files, and the lines of the airports CSV.
FILES_SCHEMA: Schema = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_text": "string",
}
LINES_SCHEMA: Schema = {"line_no": "bigint", "line_text": "string"}
CHANGED_FILES_SCHEMA: Schema = {**FILES_SCHEMA, "is_deleted": "boolean"}

# The declared fields of each feed, named as in the source files.
RECORD_SCHEMAS: Mapping[str, Schema] = {
    "flights": {
        "flightNumber": "string",
        "originIATA": "string",
        "destinationIATA": "string",
        "airline": "string",
        "aircraftID": "string",
    },
    "airports": {
        "airportIATA": "string",
        "name": "string",
        "city": "string",
        "country": "string",
        "lat": "double",
        "lon": "double",
    },
    "aircrafts": {"aircraftID": "string", "name": "string", "aircraftType": "string"},
    "passengers": {
        "passengerID": "string",
        "firstName": "string",
        "lastName": "string",
        "birthDate": "string",
    },
    "tickets": {
        "flightNumber": "bigint",
        "passengerID": "string",
        "seatNumber": "string",
        "cabin": "string",
        "issuedAt": "string",
    },
}

# Extra (undeclared) fields are preserved as strings: JSON-encoded, or verbatim for CSV sources.
OTHER_FIELDS_SCHEMA: Schema = {"otherFields": "map<string,string>"}

# The published flights. Downstream consumers depend on these names: name_x is the aircraft's name,
# name_y and country_x belong to the origin, name and country_y to the destination.
ENRICHED_FLIGHTS_SCHEMA: Schema = {
    **RECORD_SCHEMAS["flights"],
    "year": "string",
    "month": "string",
    "age": "bigint",
    "passengerCount": "bigint",
    "name_x": "string",
    "aircraftType": "string",
    "name_y": "string",
    "originCity": "string",
    "country_x": "string",
    "originLat": "double",
    "originLon": "double",
    "name": "string",
    "destinationCity": "string",
    "country_y": "string",
    "destinationLat": "double",
    "destinationLon": "double",
    "distance": "double",
}

# The declared fields of the published snapshots. The leading position columns record source order.
SNAPSHOT_SCHEMAS: Mapping[str, Schema] = {
    "flights": ENRICHED_FLIGHTS_SCHEMA,
    "airports": {"line_no": "bigint", **RECORD_SCHEMAS["airports"]},
    "aircrafts": {
        "file_path": "string",
        "record_no": "bigint",
        **RECORD_SCHEMAS["aircrafts"],
    },
    "passengers": {
        "file_path": "string",
        "record_no": "bigint",
        **RECORD_SCHEMAS["passengers"],
        "age": "bigint",
    },
    "tickets": {
        "file_path": "string",
        "line_no": "bigint",
        **RECORD_SCHEMAS["tickets"],
    },
}

# The declared fields exposed to consumers, without the source position columns.
LISTING_SCHEMAS: Mapping[str, Schema] = {
    **RECORD_SCHEMAS,
    "flights": ENRICHED_FLIGHTS_SCHEMA,
    "passengers": {**RECORD_SCHEMAS["passengers"], "age": "bigint"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
