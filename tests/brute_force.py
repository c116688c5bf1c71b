"""Pure Python reference implementations for jobs that can't be expressed in SQL.

They favor simplicity over speed and are independent of Spark.
"""

import csv
import io
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from datetime import date, datetime
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import yaml

from skyledger.functions.dates import SPANISH_MONTHS
from skyledger.pinned import AS_OF_DATE
from skyledger.schemas import RECORD_SCHEMAS
from skyledger.sources.delivery import PACKED_TABLES
from tests.support import read_table_rows


class Record(NamedTuple):
    """A record parsed from a source file. Records sort from oldest to newest."""

    modified_at: datetime | None
    file_path: str
    position: int
    fields: dict

    def known(self, feed: str) -> tuple:
        return tuple(self.fields.get(name) for name in RECORD_SCHEMAS[feed])

    @property
    def month(self) -> tuple[str, ...]:
        return tuple(self.file_path.split("/")[-3:-1])


def birth_date(text: str | None) -> date | None:
    match = re.fullmatch(
        r"( \d|\d\d?)\s+de\s+(\w+)\s+de\s+(\d{4})", text or "", re.A | re.I
    )
    try:
        return date(
            int(match[3]), SPANISH_MONTHS.index(match[2].lower()) + 1, int(match[1])
        )
    except (TypeError, ValueError):
        return None


def age(date_of_birth: date | None, as_of: date = AS_OF_DATE) -> int | None:
    if date_of_birth is None:
        return None
    had_birthday = date_of_birth.replace(year=2000) <= as_of.replace(year=2000)
    return (
        as_of.year - date_of_birth.year
        if had_birthday
        else as_of.year - date_of_birth.year - 1
    )


def normalize_name(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", name or "")
    return (
        "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        .lower()
        .strip(" ")
    )


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line, or return None if an unterminated quote would consume the next line."""
    rows = list(csv.reader([line, "next"]))
    return rows[0] if len(rows) == 2 else None


def format_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def as_text(value: object) -> str | None:
    if isinstance(value, bool):
        return "true" if value else "false"
    return None if value is None else str(value)


def document(feed: str, text: str) -> list[dict] | None:
    """Parse a JSON, XML or YAML file into records, or return None if it is malformed."""
    parse = {
        "flights": json.loads,
        "aircrafts": _parse_xml_rows,
        "passengers": _parse_yaml_items,
    }[feed]
    try:
        items = parse(text)
    except (ValueError, KeyError, TypeError, ExpatError, yaml.YAMLError):
        return None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    return [{name: as_text(value) for name, value in item.items()} for item in items]


def lacks_root(text: str) -> bool:
    return not re.search(r"\A<root>|</root>\Z", text)


def _parse_yaml_items(text: str) -> object:
    return yaml.safe_load(text)["passengers"]


def _parse_xml_rows(text: str) -> list[dict]:
    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    def get_leading_text(node):
        end = min(map(node.childNodes.index, get_child_elements(node)), default=None)
        return "".join(child.data for child in node.childNodes[:end]) or None

    root = minidom.parseString(
        f"<root>{text}</root>" if lacks_root(text) else text
    ).documentElement
    return [
        {
            child.tagName: get_leading_text(child)
            for child in reversed(get_child_elements(row))
        }
        for row in get_child_elements(root)
        if row.tagName == "row"
    ]


def parse_ticket_lines(text: str) -> Iterator[tuple[int, dict | None]]:
    """Yield (line number, record) for each data line. The record is None for rejected lines."""
    header, *lines = [parse_csv_line(line) for line in re.split(r"\r?\n", text)]
    for line_no, fields in enumerate(lines, 2):
        if fields is None or len(fields) > len(header):
            yield line_no, None
        elif fields:
            record = dict.fromkeys(header) | {k: v for k, v in zip(header, fields) if v}
            if "flightNumber" in record:
                digits = re.fullmatch("[0-9]{1,18}", record["flightNumber"] or "")
                record["flightNumber"] = int(digits[0]) if digits else None
            yield line_no, record


def repair_airport_fields(line: str) -> list[str] | None:
    match parse_csv_line(line):
        case [code, name, first_half, second_half, *rest] if len(rest) >= 3:
            return [code, name, f"{first_half},{second_half}", *rest]
        case fields:
            return fields


def _read_airport_records(data_dir: str) -> Iterator[Record]:
    for line_no, line in sorted(read_table_rows(data_dir, "airport_lines"))[1:]:
        fields = repair_airport_fields(line)
        if fields and len(fields) <= 6:
            record = {
                name: value
                for name, value in zip(RECORD_SCHEMAS["airports"], fields)
                if value
            }
            for axis in ("lat", "lon"):
                number = re.fullmatch(r"[-+]?[0-9.]+", record.get(axis, ""))
                record[axis] = float(number[0]) if number else None
            yield Record(None, "airports.csv", line_no, record)


def records(data_dir: str, feed: str) -> list[Record]:
    """Return all records ingested from a feed, oldest first."""
    if feed == "airports":
        return list(_read_airport_records(data_dir))
    parsed_records = []
    for path, modified_at, text in read_table_rows(data_dir, PACKED_TABLES[feed]):
        if feed == "flights" and not path.endswith("flight_data.json"):
            continue
        is_csv = feed == "tickets"
        items = (
            parse_ticket_lines(text)
            if is_csv
            else enumerate(document(feed, text) or [], 1)
        )
        parsed_records += [
            Record(modified_at, path, position, item)
            for position, item in items
            if item is not None
        ]
    return sorted(parsed_records, key=lambda record: record[:3])


def delivery_as_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Convert a delivery's records to rows of the stored tables, omitting timestamps."""
    tables = {
        "flights": [
            (*r.known("flights"), *r.month) for r in records(data_dir, "flights")
        ]
    }
    for feed, num_columns in {
        "airports": 6,
        "aircrafts": 3,
        "passengers": 4,
        "tickets": 4,
    }.items():
        in_file_order = sorted(records(data_dir, feed), key=lambda record: record[1:3])
        tables[feed] = [
            (seq, *r.known(feed)[:num_columns]) for seq, r in enumerate(in_file_order)
        ]
    return tables


def connected_components(groups: Iterable[Iterable[Hashable]]) -> list[set]:
    """Merge overlapping groups into disjoint sets."""
    component_by_member = {}
    for group in groups:
        components = sorted(
            (component_by_member.get(member, {member}) for member in group),
            key=len,
            reverse=True,
        )
        for component in components:
            if component is not components[0] or len(component) == 1:
                components[0].update(component)
                component_by_member.update(dict.fromkeys(component, components[0]))
    return list(
        {
            id(component): component for component in component_by_member.values()
        }.values()
    )


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, list]:
    """Group the values of (key, value) pairs by key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)
