"""A small dataset covering the edge cases that the schemas allow.

All people, places and files are synthetic, and many files are intentionally malformed.
Each table is skewed, with one hot key accounting for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from itertools import cycle, pairwise

NAN, INF = float("nan"), float("inf")

CODES = [
    "HUB",
    "NAN",
    "NIL",
    "hub",
    "ÑAÑ",
    *(f"A{letter}A" for letter in "BCDEFGHIJKLMNOP"),
]
AIRLINES = ["Andes", "Andes", "Brisa", "Brisa", "ANDES", "Andes ", "Ñandú", "", None]
MONTHS = [
    *(("2021", f"{month:02}") for month in (1, 2, 11, 12)),
    *(("2022", f"{month:02}") for month in (1, 2, 3, 12)),
    *[
        ("2023", "01"),
        ("2023", "02"),
        ("2022", "13"),
        ("22", "1"),
        ("late", ""),
        ("a=b/c", "01"),
    ],
]
FIRST_NAMES = ["Ana", "ANA ", "Aná", "Aná", "José", "Jose", "Ωμέγα", "", " ", None]
LAST_NAMES = [
    *["Núñez", "Núñez", "NUNEZ ", "Nunes", "Nuez", "Nuñezz", "Unnez", "Zapata"],
    *[
        "de Paz",
        "Álvarez",
        "Ｚen",
        "😀",
        "😀a",
        "Ørn",
        "Orn",
        "x" * 150,
        "x" * 151,
        "",
        None,
    ],
]
BIRTH_DATES = [
    *[
        "5 de marzo de 1990",
        "05 DE Marzo  de\t1990",
        " 5 de marzo de 1990",
        "5 de marzo de 1990 ",
    ],
    *[
        "29 de febrero de 2000",
        "1 de marzo de 1975",
        "15 de junio de 2006",
        "16 de junio de 2006",
    ],
    *[
        "1 de enero de 1900",
        "1 de febrero de 2022",
        "2 de febrero de 2022",
        "3 de mayo de 2030",
    ],
    *[
        "10 de octubre de 1582",
        "1 de enero de 0001",
        "1 de enero de 0000",
        "31 de abril de 1980",
    ],
    *[
        "7 de julio de 1959",
        "5 de marzo de 1990\n",
        "5 de marzo de 90",
        "1990-03-05",
        "",
        None,
    ],
]
FLIGHT_PARAMS = [
    *["7400", "7400", "07400", "+7400", " 7400 ", "-7400", "7", "007", "101", "999"],
    *["0" * 30 + "7", "9" * 25, "9223372036854775807"],
    *["7400.0", "74 00", "\t7400", "7400\n", "٧٤٠٠", "abc", "", "+"],
]

AIRPORT_LINES = [
    "airportIATA,name,city,country,lat,lon",
    "HUB,Hub Airport,Hub,NA,1.23456789012345,-2",
    "",
    "NAN,Beta Airport, North,Beta,Bland,3.0,4.0",
    'ABA,"Gamma, ""Old"" Field", Gamma ,Gland,+5.,.5',
    "ACA,Delta, South,Delta,Dland,7.5,",
    "ADA,Too, Many, Commas,City,Land,1,2",
    'AEA,"Never closed,City,Land,1,2',
    'AFA,"Also never closed"",City,Land,1,2',
    'AGA,5" Strip,"Closed"early,"",unknown,NaN',
    "AHA,Short,City",
    ",,,,,",
    " ",
    '"AIA","East, Gate",Upper, Town,Iland,-0.0,179.99',
    "HUB,Hub Again,Hub,NA,10,20",
]
FLIGHT_FILES = {
    "flights/2024/01/flight_data.json": """[
      {"flightNumber": "7400", "originIATA": "HUB", "destinationIATA": "NAN",
       "airline": "\\u00d1and\\u00fa ", "aircraftID": "AC1", "year": "1999", "gate": "G1"},
      {"aircraftID": "AC2", "flightNumber": 101, "destinationIATA": null, "gate": 7},
      {"flightNumber": "007", "originIATA": "ABA", "destinationIATA": "ACA", "crew": {"size": 4}},
      {"flightNumber": 123456789012345678901234567890, "FlightNumber": "1", "gate": null},
      {}, {}
    ]\n""",
    "flights/2021/01/a b+c%20_flight_data.json": '[{"flightNumber": "7400", "airline": "Old"}]',
    "flights/2021/01/b_flight_data.json": (
        '[{"flightNumber": "7400", "airline": "First"}, {"flightNumber": "7400", "airline": null},'
        ' {"flightNumber": "555", "airline": "Lost", "airline": "Kept"}]'
    ),
    "flights/more/2024/02/flight_data.json": ' [{"flightNumber": "7", "aircraftID": "AC9"}] ',
    "flights/2024/02/none_flight_data.json": "[]",
    "flights/2024/02/empty_flight_data.json": "",
    "flights/2024/02/cut_flight_data.json": '[{"flightNumber": "1"}, {"flightNu',
    "flights/2024/02/object_flight_data.json": '{"flightNumber": "2"}',
    "flights/2024/02/null_flight_data.json": "null",
    "flights/2024/02/hole_flight_data.json": '[{"flightNumber": "3"}, null]',
    "flights/2024/02/number_flight_data.json": '[{"flightNumber": "4"}, 4]',
    "flights/2024/02/nested_flight_data.json": '[[{"flightNumber": "5"}]]',
    "flights/2024/02/twice_flight_data.json": '[{"flightNumber": "6"}]\n[{"flightNumber": "6"}]',
    "flights/2024/02/tail_flight_data.json": '[{"flightNumber": "8"}], "more": 1',
    "flights/2024/02/brace_flight_data.json": '[{"flightNumber": "8"}]}',
    "flights/2024/02/quotes_flight_data.json": "[{'flightNumber': '9'}]",
    "flights/2024/02/FLIGHT_DATA.JSON": '[{"flightNumber": "10"}]',
    "flights/2024/02/flight_data.json.bak": "not even JSON",
}
_XML_ROW_TEMPLATE = "<row><aircraftID>{}</aircraftID><name>{}</name><aircraftType>{}</aircraftType></row>"
AIRCRAFT_FILES = {
    "aircrafts/a_aircrafts.xml": _XML_ROW_TEMPLATE.format(
        "AC1", " A &amp; B&#237; ", "Jet"
    )
    * 2
    + _XML_ROW_TEMPLATE.format("AC2", "<![CDATA[</row> & more]]>", "")
    + f"<retired>{_XML_ROW_TEMPLATE.format('AC3', 'Nested', 'Jet')}</retired><!-- <row/> -->",
    "aircrafts/b_aircrafts.xml": "<root>\n"
    + _XML_ROW_TEMPLATE.format("AC1", "Renamed", "Jet")
    + "<row><name>First</name><name>Second</name><builtYear>2001</builtYear></row><row/>"
    + "<row><aircraftID>AC9</aircraftID><name>Half<b>bold</b>tail</name><aircraftType/></row>"
    + "\n</root>\n",
    "aircrafts/c_aircrafts.xml": '<?xml version="1.0" encoding="ISO-8859-1"?>\n<root>'
    + "".join(
        _XML_ROW_TEMPLATE.format("AC1", name, "Jet")
        for name in ("Ñ", "Ñ", "Renamed", "Ñ")
    )
    + "</root>",
    "aircrafts/declared_aircrafts.xml": '<?xml version="1.0"?>'
    + _XML_ROW_TEMPLATE.format("AC4", "A", "B"),
    "aircrafts/padded_aircrafts.xml": f" <root>{_XML_ROW_TEMPLATE.format('AC5', 'A', 'B')}</root> ",
    "aircrafts/mismatch_aircrafts.xml": _XML_ROW_TEMPLATE.format("AC6", "A", "B")
    + "<row><name></nom></row>",
    "aircrafts/ampersand_aircrafts.xml": _XML_ROW_TEMPLATE.format(
        "AC7", "A & B", "Jet"
    ),
    "aircrafts/cut_aircrafts.xml": "<root>" + _XML_ROW_TEMPLATE.format("AC8", "A", "B"),
    "aircrafts/empty_aircrafts.xml": "",
}
PASSENGER_FILES = {
    "passengers/a_passengers.yaml": """# an export
batch: 1
passengers:
  - passengerID: P1
    firstName: ' Ana '
    lastName: No
    birthDate: 5 de marzo de 1990
    remarks: |
      two
      lines
  - {passengerID: 010, lastName: Núñez, birthDate: 1990-03-05, loyaltyTier: null, miles: 1200}
  - {passengerID: '010', firstName: ~, birthDate: 3 de mayo de 2030, miles: 7.5}
  - {lastName: Nobody}
  - {}
""",
    "passengers/b_passengers.yaml": """passengers:
  - &shared {passengerID: P2, firstName: José, lastName: Zapata, birthDate: 16 de junio de 2006}
  - {<<: *shared, passengerID: P1}
  - *shared
""",
    "passengers/none_passengers.yaml": "passengers: []\n",
    "passengers/empty_passengers.yaml": "",
    "passengers/null_passengers.yaml": "passengers:\n",
    "passengers/keyless_passengers.yaml": "people:\n  - {passengerID: P3}\n",
    "passengers/scalar_passengers.yaml": "passengers:\n  - {passengerID: P4}\n  - P5\n",
    "passengers/cut_passengers.yaml": "passengers:\n  - {passengerID: 'P6",
    "passengers/twice_passengers.yaml": "passengers: []\n---\npassengers: []\n",
    "passengers/code_passengers.yaml": "passengers:\n  - {lastName: !!python/name:os.getcwd ''}\n",
}
TICKET_FILES = {
    "tickets/a_tickets.csv": (
        "flightNumber,passengerID,seatNumber,cabin,issuedAt\n"
        "7400,P1,1A,economy,2024-01-01 10:00:00\n"
        '"007", P2 ,,first,\n'
        "\n"
        "7400,P2\n"
        "7400,P3,3C,economy,2024-01-01 10:00:00,\n"
        '7400,"P4,4D\n'
        "X1,P1,5E,,\n"
        "1234567890123456789,P1,6F,,\n"
        ",,,,\n"
        "7400,P1,2B,economy,2024-01-02 10:00:00"
    ),
    "tickets/b_tickets.csv": (
        "passengerID,remarks,flightNumber,bags\r\n"
        'P2,"aisle, ""please""",7400,2\r\n'
        "\r\n"
        "8,,101,\r\n"
        "P1,,+7400,1\r\n"
    ),
    "tickets/header_tickets.csv": "flightNumber,passengerID,unused\n",
    "tickets/blank_tickets.csv": "\n7400,P1,1A\n",
    "tickets/empty_tickets.csv": "",
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def add_sequence_numbers(rows):
        """Prepend shuffled, non-contiguous sequence numbers that can exceed 32 bits."""
        return [
            (seq * 10**8 + seq % 7, *row)
            for seq, row in zip(_random_permutation(rng, len(rows)), rows)
        ]

    def random_timestamp():
        return datetime(2021, 1, 1) + timedelta(
            rng.randrange(12) * 73, 0, rng.choice([0, 0, 1])
        )

    int_flight_numbers = [7, 0, -5, 2**40, *range(100, 160)]
    airport_codes = [*CODES, "XXX", "", None]
    aircraft_ids = [*(f"AC{i}" for i in range(2, 30)), None]
    passenger_ids = [*(f"P{i}" for i in range(2, 120)), "010", "8", "", "é", None]
    flight_numbers = [*map(str, int_flight_numbers[:-5]), "007", "X1", "99", "", None]
    coordinates = [
        (float(rng.randint(-9, 9) * 10), rng.uniform(-180, 180)) for _ in range(12)
    ]
    coordinates += [(0.0, 0.0)] * 5 + [
        (0.0, 180.0),
        (95.0, 700.0),
        (None, 1.0),
        (NAN, 1.0),
        (1.0, INF),
    ]

    flights = [
        (
            sample_skewed("7400", flight_numbers),
            sample_skewed("HUB", airport_codes),
            rng.choice(["HUB", *airport_codes]),
            rng.choice(AIRLINES),
            sample_skewed("AC1", aircraft_ids),
            *sample_skewed(MONTHS[0], MONTHS),
            random_timestamp(),
        )
        for _ in range(300)
    ]
    airport_chain = [f"I{i:02}" for i in _random_permutation(rng, 9)]
    flights += [
        ("99", *leg, "Isla", "AC2", "2022", "05", random_timestamp())
        for leg in pairwise(airport_chain)
    ]
    airports = [
        (
            code,
            f"{code} Airport",
            rng.choice([" Town", "", None]),
            rng.choice(["NA", "Perú", None]),
        )
        + rng.choice(coordinates)
        for code in [*CODES, "HUB", "ABA", None]
    ]
    airports += [
        (code, "Strip", "Isle", "Isles", 1.0, float(i))
        for i, code in enumerate(airport_chain)
    ]
    aircrafts = [
        (
            sample_skewed("AC1", aircraft_ids),
            rng.choice(["One", " ", None]),
            rng.choice(["Jet", "Prop", None]),
        )
        for _ in range(36)
    ]
    passengers = [
        (
            sample_skewed("P1", passenger_ids),
            rng.choice(FIRST_NAMES),
            rng.choice(LAST_NAMES),
            sample_skewed(BIRTH_DATES[0], BIRTH_DATES),
        )
        for _ in range(200)
    ]
    tickets = [
        (
            sample_skewed(7400, [*int_flight_numbers, None]),
            sample_skewed("P1", passenger_ids),
            rng.choice(["1A", "1B", "2A", "", "N/A", None]),
            rng.choice(["economy", "business", "first", None]),
            rng.choice([random_timestamp(), random_timestamp(), None]),
        )
        for _ in range(900)
    ]
    # Overlapping passenger sets: a tour group that shrinks by two on each successive flight.
    tickets += [
        (200 + i, f"T{member}") for i in range(5) for member in range(12 - 2 * i)
    ]
    requests = [
        (
            request_id,
            datetime(2024, 6, 1, 23) + timedelta(minutes=10 * rng.randrange(12)),
            rng.choice(["tickets", "tickets", "manifest", "manifest", "Tickets"]),
            rng.choice(FLIGHT_PARAMS),
        )
        for request_id in range(120)
    ]
    return {
        "flights": flights + flights[:10],
        "airports": add_sequence_numbers(airports),
        "aircrafts": add_sequence_numbers([*aircrafts, ("IDLE", "Idle", "Glider")]),
        "passengers": add_sequence_numbers(passengers + passengers[:10]),
        "tickets": add_sequence_numbers(tickets + tickets[:30]),
        "flight_requests": requests + requests[:1] * 60,
        "airport_lines": list(enumerate(AIRPORT_LINES, 1)),
        "flight_files": _build_file_rows(FLIGHT_FILES),
        "aircraft_files": _build_file_rows(AIRCRAFT_FILES),
        "passenger_files": _build_file_rows(PASSENGER_FILES),
        "ticket_files": _build_file_rows(TICKET_FILES),
    }


def _random_permutation(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(count), count)


def _build_file_rows(files: dict[str, str]) -> list[tuple]:
    """Build file rows whose modification times include ties and don't follow filename order."""
    modified_times = cycle(datetime(2024, 2, day) for day in (3, 1, 3))
    return list(zip(files, modified_times, files.values()))
