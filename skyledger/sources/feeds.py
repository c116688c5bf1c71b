"""Read any feed of a delivery by name, and rename its columns to match the stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from skyledger.sources.aircrafts import parse_aircrafts
from skyledger.sources.airports import parse_airports
from skyledger.sources.delivery import Delivery, DataFrameDelivery
from skyledger.sources.entries import filter_loaded
from skyledger.sources.flights import parse_flights
from skyledger.sources.passengers import parse_passengers
from skyledger.sources.tickets import parse_tickets
from skyledger.workspace import materialize, run_concurrently

# The feeds used to enrich flights, followed by all feeds. The stored tables have the same names.
DETAIL_FEEDS = ("airports", "aircrafts", "passengers", "tickets")
FEEDS = ("flights", *DETAIL_FEEDS)

# The required join key of each feed.
KEY_FIELDS = {
    "flights": "flightNumber",
    "airports": "airportIATA",
    "aircrafts": "aircraftID",
    "passengers": "passengerID",
    "tickets": "flightNumber",
}

# Each feed's mapping from source field names to stored column names.
STORED_NAMES = {
    "flights": {
        "flightNumber": "flight_number",
        "originIATA": "origin_iata",
        "destinationIATA": "destination_iata",
        "airline": "airline",
        "aircraftID": "aircraft_id",
        "year": "flight_year",
        "month": "flight_month",
    },
    "airports": {
        "airportIATA": "airport_iata",
        "name": "airport_name",
        "city": "city",
        "country": "country",
        "lat": "lat",
        "lon": "lon",
    },
    "aircrafts": {
        "aircraftID": "aircraft_id",
        "name": "aircraft_name",
        "aircraftType": "aircraft_type",
    },
    "passengers": {
        "passengerID": "passenger_id",
        "firstName": "first_name",
        "lastName": "last_name",
        "birthDate": "birth_date",
    },
    "tickets": {
        "flightNumber": "flight_number",
        "passengerID": "passenger_id",
        "seatNumber": "seat_number",
        "cabin": "cabin",
        "issuedAt": "issued_at",
    },
}


def read_feed(delivery: Delivery, feed: str, other_fields: bool = False) -> DataFrame:
    """Parse one feed into entries. Flights include unknown fields only with ``other_fields``."""
    match feed:
        case "flights":
            return parse_flights(delivery.files(feed), other_fields)
        case "airports":
            return parse_airports(delivery.lines(feed))
        case "aircrafts":
            return parse_aircrafts(delivery.files(feed))
        case "passengers":
            return parse_passengers(delivery.files(feed))
        case "tickets":
            return parse_tickets(delivery.lines(feed))
    raise ValueError(f"Unknown feed {feed!r}; expected one of {FEEDS}")


def read_feed_with_skipped_files(delivery: Delivery, feed: str) -> DataFrame:
    """Read a feed for reporting, including empty files and hidden files (marked ``ignored``)."""
    entries = read_feed(delivery, feed)
    if feed == "airports":
        return entries
    skipped_files = delivery.overlooked_files(feed)
    empty_file_delivery = DataFrameDelivery(
        delivery.spark, delivery.root, skipped_files.where("NOT hidden")
    )
    hidden_entries = skipped_files.where("hidden").selectExpr(
        "file_path", "'ignored' AS status"
    )
    return entries.union(read_feed(empty_file_delivery, feed)).unionByName(
        hidden_entries, allowMissingColumns=True
    )


def parse_once(delivery: Delivery, feed: str, other_fields: bool = False) -> DataFrame:
    """Materialize the result of :func:`read_feed`, for jobs that read it several times."""
    return materialize(read_feed(delivery, feed, other_fields).drop("fieldNames"))


def parse_feeds(
    delivery: Delivery, feeds: Sequence[str], other_fields: bool = False
) -> dict[str, DataFrame]:
    """Run :func:`parse_once` on several feeds concurrently."""
    parse_tasks = (partial(parse_once, delivery, feed, other_fields) for feed in feeds)
    return dict(zip(feeds, run_concurrently(delivery.spark, *parse_tasks)))


def to_stored_records(entries: DataFrame, feed: str) -> DataFrame:
    """Return a feed's loaded records with the stored table's column names."""
    return filter_loaded(entries).withColumnsRenamed(STORED_NAMES[feed])


def rename_to_feed_columns(df: DataFrame, feed: str) -> DataFrame:
    """Rename stored columns to the field names used by the feed and its snapshot."""
    return df.withColumnsRenamed(
        {stored_name: name for name, stored_name in STORED_NAMES[feed].items()}
    )
