"""Tests reports against hand-computed results, as an independent check on their SQL definitions."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    get_pinned_job,
    run_selected_jobs,
    write_tables,
)

# Synthetic data. Flight number 1 is used twice. Flight 3 has no tickets and references an unknown
# destination and aircraft. Passenger R and flight 9 are orphan references in the tickets table.
# The distance from A to B is 5 degrees, and from B to C is 4.
INPUT_TABLES = {
    "airports": [
        (1, "A", "", "", "X", 0.0, 0.0),
        (2, "B", "", "", "Y", 3.0, 4.0),
        (3, "C", "", "", "X", 3.0, 0.0),
    ],
    "aircrafts": [(1, "J1", "", "Jet"), (2, "J2", "", "Jet"), (3, "T1", "", "Prop")],
    "flights": [
        ("1", "A", "B", "Andes", "J1", "2020", "01"),
        ("2", "B", "C", "Andes", "J1", "2020", "01"),
        ("1", "A", "B", "Andes", "T1", "2021", "01"),
        ("3", "C", "Z", "Sur", "X9", "2021", "02"),
    ],
    "passengers": [
        (1, "P", "", "Ruiz", "5 de marzo de 1990"),
        (2, "Q", "", "Paz", "1 de julio de 2010"),
    ],
    "tickets": [
        (1, 1, "P", "1A", None, datetime(2019, 12, 1)),
        (2, 1, "Q", "1A", None, datetime(2020, 6, 1)),
        (3, 1, "R", "2B", None, None),
        (4, 2, "P", "3C", None, datetime(2023, 1, 1)),
        (5, 9, "Q", "4D", None, datetime(2020, 1, 1)),
    ],
}

EXPECTED = {
    "flight_number_stats": [
        (1, 3, 3, 1, 2, 23.5, 24),
        (2, 1, 1, 0, 1, 34.0, 34),
        (9, 1, 1, 0, 1, 13.0, 13),
    ],
    "all_flight_manifests": [
        (1, 1, 2, "Q", "Paz", 13, "1A"),
        (1, 2, 1, "P", "Ruiz", 34, "1A"),
        (2, 1, 1, "P", "Ruiz", 34, "3C"),
        (9, 1, 2, "Q", "Paz", 13, "4D"),
    ],
    "route_traffic": [
        ("A", "B", 2, 1, 6, 23.5, 5.0),
        ("B", "C", 1, 1, 1, 34.0, 4.0),
        ("C", "Z", 1, 1, 0, None, None),
    ],
    "airline_traffic_rollup": [
        ("month", "Andes", "2020", "01", 2, 2, 4, 9.0),
        ("month", "Andes", "2021", "01", 1, 1, 3, 5.0),
        ("month", "Sur", "2021", "02", 1, 1, 0, None),
        ("year", "Andes", "2020", None, 2, 2, 4, 9.0),
        ("year", "Andes", "2021", None, 1, 1, 3, 5.0),
        ("year", "Sur", "2021", None, 1, 1, 0, None),
        ("airline", "Andes", None, None, 3, 2, 7, 14.0),
        ("airline", "Sur", None, None, 1, 1, 0, None),
        ("total", None, None, None, 4, 3, 7, 14.0),
    ],
    "airport_monthly_traffic": [
        ("A", "2020", "01", 1, 0, 3, None, 3),
        ("B", "2020", "01", 1, 1, 4, None, 4),
        ("C", "2020", "01", 0, 1, 1, None, 1),
        ("A", "2021", "01", 1, 0, 3, 3, 3),
        ("B", "2021", "01", 0, 1, 3, 4, 3),
        ("C", "2021", "02", 1, 0, 0, None, 0),
        ("Z", "2021", "02", 0, 1, 0, None, 0),
    ],
    "country_flows": [
        ("2020", "X", "Y", 1, 3, 3, 1.0),
        ("2020", "Y", "X", 1, 1, 1, 1.0),
        ("2021", "X", "Y", 1, 3, 3, 1.0),
    ],
    "top_routes_per_airline": [
        ("Andes", "2020", 1, "A", "B", 1, 3),
        ("Andes", "2020", 2, "B", "C", 1, 1),
        ("Andes", "2021", 1, "A", "B", 1, 3),
        ("Sur", "2021", 1, "C", "Z", 1, 0),
    ],
    "aircraft_type_usage": [("Jet", 2, 1, 2, 4.5, 2.0), ("Prop", 1, 0, 1, 5.0, 3.0)],
    "one_stop_connections": [("Andes", "2020", "A", "C", 1, 1, "B")],
    "route_service_spells": [
        ("Andes", "A", "B", "2020-01", "2020-01", 1, 1, None),
        ("Andes", "A", "B", "2021-01", "2021-01", 1, 1, 11),
        ("Andes", "B", "C", "2020-01", "2020-01", 1, 1, None),
        ("Sur", "C", "Z", "2021-02", "2021-02", 1, 1, None),
    ],
    "age_bands_by_airline": [
        ("Andes", "2020", 1, 2, 0, 0, 0, 1),
        ("Andes", "2021", 1, 1, 0, 0, 0, 1),
    ],
    "age_at_flight": [
        ("2020", "01", "1", 3, 1, 0, 1, 19.0),
        ("2020", "01", "2", 1, 0, 0, 0, 29.0),
        ("2021", "01", "1", 3, 1, 0, 1, 20.0),
    ],
    "passenger_travel_totals": [
        ("P", 2, 3, 14.0, 2, "Andes"),
        ("Q", 2, 2, 10.0, 1, "Andes"),
        ("R", 1, 2, 10.0, 1, "Andes"),
    ],
    "passenger_itineraries": [
        *(
            (passenger_id, 1, "2020", "01", "1", "A", "B", None, None)
            for passenger_id in "PQR"
        ),
        *(
            (passenger_id, 2, "2021", "01", "1", "A", "B", 12, False)
            for passenger_id in "QR"
        ),
        ("P", 2, "2020", "01", "2", "B", "C", 0, True),
        ("P", 3, "2021", "01", "1", "A", "B", 12, False),
    ],
    "passenger_cohorts": [
        ("Andes", "2020", year, 3, 3, 1.0) for year in ("2020", "2021")
    ],
    "seat_conflicts": [(1, "1A", 2, "P", "Q")],
    "reused_flight_numbers": [("1", 2, 2, "2020-01", "2021-01", 1, 3, 3)],
    "unpooled_ticket_counts": [
        ("2020", "01", "1", 3, 1),
        ("2021", "01", "1", 3, 2),
        ("2020", "01", "2", 1, 1),
        ("2021", "02", "3", 0, 0),
    ],
    "orphan_references": [
        ("flight_destination", "Z", 1),
        ("flight_aircraft", "X9", 1),
        ("flight_tickets", "3", 1),
        ("ticket_flight", "9", 1),
        ("ticket_passenger", "R", 1),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("few"), **INPUT_TABLES)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_results(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_unpooled_counts_sum_to_pooled_count_per_flight_number(spark, data_dir):
    unpooled_df = get_pinned_job("unpooled_ticket_counts")(spark, data_dir)
    totals = (
        unpooled_df.groupBy("flight_number", "pooled_count").sum("own_count").collect()
    )
    assert totals and all(pooled == summed for _, pooled, summed in totals)
