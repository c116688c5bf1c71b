"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import pi

import pytest

from tests.support import assert_same_rows, get_pinned_job, write_tables

KM_PER_DEGREE = 6371 * pi / 180


def make_tickets(manifests: dict[int | None, str]) -> list[tuple]:
    """Build ticket rows from a mapping of flight number to single-letter passenger IDs."""
    tickets = [
        (flight, passenger_id)
        for flight, ids in manifests.items()
        for passenger_id in ids
    ]
    return [(seq, *ticket) for seq, ticket in enumerate(tickets)]


def make_flights(
    routes: str, airline: str | None = "Andes", year: str = "2020"
) -> list[tuple]:
    """Build flight rows from space-separated origin/destination letter pairs, e.g. "AB BC"."""
    return [
        ("1", origin, dest, airline, None, year, "01")
        for origin, dest in routes.split()
    ]


def make_airports(*locations: tuple) -> list[tuple]:
    return [
        (seq, code, "", "", "", lat, lon)
        for seq, (code, lat, lon) in enumerate(locations)
    ]


# Report name -> (input tables, expected rows). All names and dates are synthetic.
CASES = {
    "answer_flight_requests": (
        {
            "tickets": make_tickets({7: "PQPR"}),
            "passengers": [(1, "P", "", "de Paz"), (2, "Q", "", "Zapata")],
            "flight_requests": [
                (1, None, "tickets", " +007 "),
                (1, None, "tickets", " +007 "),
                (2, None, "manifest", "7"),
                (3, None, "tickets", "9" * 30),
                (4, None, "tickets", "7.0"),
                (5, None, "seats", "7"),
            ],
        },
        [
            (1, "ok", 4, "P", "R"),
            (2, "ok", 2, "Q", "P"),
            (3, "empty", 0, None, None),
            (4, "invalid", None, None, None),
            (5, "invalid", None, None, None),
        ],
    ),
    "co_traveller_pairs": (
        {
            "tickets": make_tickets(
                {1: "PQRR", 2: "PQR", 3: "PQ", 4: "P", 5: "Q", None: "PR"}
            )
        },
        [("P", "Q", 3, 3 / 5)],
    ),
    "similar_manifests": (
        {
            "tickets": make_tickets(
                {1: "ABCDEF", 2: "ABCDEFF", 3: "ABCDXY", 4: "ABCD", 5: "ABCUVW"}
            )
        },
        [(1, 2, 6, 1.0), (1, 3, 4, 0.5), (2, 3, 4, 0.5)],
    ),
    "duplicate_dimension_keys": (
        {
            "airports": make_airports(
                ("A", 0.0, 0.0), ("A", 0.0, 0.0), ("A", 1.0, None)
            ),
            "aircrafts": [(1, "J1", "old"), (2, "J1", "new"), (3, None), (4, None)],
            "passengers": [(1, "P"), (2, "P"), (3, "Q")],
            "flights": make_flights("AA AB"),
            "tickets": make_tickets({1: "PPQ"}),
        },
        [
            ("airports", "A", 3, 2, 3, 6),
            ("aircrafts", "J1", 2, 2, 0, 0),
            ("passengers", "P", 2, 1, 2, 2),
        ],
    ),
    "lookup_seats": (
        {
            "passengers": [(1, "P"), (2, "P"), (3, "Q"), (4, "R"), (5, None)],
            "tickets": [
                (9, 7400, "P", "1A"),
                (1, 7400, "P", "2B"),
                (2, 7400, "Q", "3C"),
                (3, 7400, "Q", None),
                (4, 7401, "R", "4D"),
                (5, 7400, None, "5E"),
            ],
        },
        [
            (1, "P", "1A"),
            (2, "P", "1A"),
            (3, "Q", None),
            (4, "R", "N/A"),
            (5, None, "N/A"),
        ],
    ),
    "match_duplicate_passengers": (
        {
            "passengers": [
                (1, "P", "José", "Núñez", "5 de marzo de 1990"),
                (2, "Q", " JOSE", "nunez ", "05 de Marzo de 1990"),
                (3, "Q", "Jose", "Nunes", "5 de marzo de 1990"),
                (4, "R", "Jose", "Nnuez", "5 de marzo de 1990"),
                (5, "S", "Jose", "Nunez", "6 de marzo de 1990"),
            ]
        },
        [(1, 2, "P", "Q", 0), (1, 3, "P", "Q", 1)],
    ),
    "nearest_alternate_airports": (
        {
            "airports": make_airports(
                ("A", 50.0, 50.0), ("A", 0.0, 0.0), ("B", 0.0, 2.0), ("C", 0.0, -2.0)
            ),
            "flights": make_flights("AB CZ") + make_flights("AZ", year="2021"),
        },
        [
            ("Andes", "2020", "A", 1, "B", 2.0),
            ("Andes", "2020", "A", 2, "C", 2.0),
            ("Andes", "2020", "B", 1, "A", 2.0),
            ("Andes", "2020", "B", 2, "C", 4.0),
            ("Andes", "2020", "C", 1, "A", 2.0),
            ("Andes", "2020", "C", 2, "B", 4.0),
        ],
    ),
    "order_flights": (
        {
            "flights": [
                (number, "A", "B", "Andes", None, "2020", month)
                for number, month in [
                    ("1", "02"),
                    (None, "01"),
                    ("99", "01"),
                    ("100", "01"),
                ]
            ]
        },
        [
            (1, "2020", "01", "100"),
            (2, "2020", "01", "99"),
            (3, "2020", "01", None),
            (4, "2020", "02", "1"),
        ],
    ),
    "passenger_ages": (
        {
            "passengers": [
                (1, "P", "", "", "15 de junio de 2000"),
                (2, "P", "", "", "16  DE JUNIO de 2000"),
                (3, "Q", "", "", "1 de enero de 2026"),
                (4, "R", "", "", "29 de febrero de 1900"),
                (5, "S", "", "", "15 de junio de 2000 "),
            ]
        },
        [
            (1, "P", date(2000, 6, 15), 24),
            (2, "P", date(2000, 6, 16), 23),
            (3, "Q", date(2026, 1, 1), -2),
            (4, "R", None, None),
            (5, "S", None, None),
        ],
    ),
    "refresh_birthday_changes": (
        {
            "passengers": [
                (1, "P", "", "", "29 de febrero de 2000"),
                (2, "Q", "", "", "1 de marzo de 1990"),
                (3, "R", "", "", "28 de febrero de 2000"),
            ],
            "tickets": make_tickets({1: "PR", 2: "PQQ", 3: "R"}),
        },
        [(1, 24, 25, 1), (2, 31, 32, 3)],
    ),
    "route_great_circle": (
        {
            "airports": make_airports(
                ("E", 0.0, 179.0),
                ("W", 0.0, -179.0),
                ("N", 90.0, 179.0),
                ("X", 91.0, 0.0),
            ),
            "flights": make_flights("EW EW EN EE EX"),
        },
        [
            ("E", "W", 2, 358.0, 2 * KM_PER_DEGREE, True),
            ("E", "N", 1, 90.0, 90 * KM_PER_DEGREE, False),
            ("E", "E", 1, 0.0, 0.0, False),
        ],
    ),
    "route_network_components": (
        {
            "flights": [
                *make_flights("CB CA DD"),
                *make_flights("DC", airline="Sur"),
                *make_flights("AD", airline=None),
            ]
        },
        [
            ("Andes", "2020", "A", "A", 3),
            ("Andes", "2020", "B", "A", 3),
            ("Andes", "2020", "C", "A", 3),
            ("Andes", "2020", "D", "D", 1),
            ("Sur", "2020", "C", "C", 2),
            ("Sur", "2020", "D", "C", 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(name, folder):
        return get_pinned_job(name)(
            spark, write_tables(folder, **CASES[name][0])
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_results(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
