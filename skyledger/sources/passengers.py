"""Parse passenger files: YAML documents with a list of mappings under the key ``passengers``."""

import json
from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.schemas import RECORD_SCHEMAS
from skyledger.sources.entries import Record, parse_entries_in_python

try:
    import yaml
except ImportError:
    yaml = None

_KNOWN_FIELDS = tuple(RECORD_SCHEMAS["passengers"])


def parse_passengers(files: DataFrame) -> DataFrame:
    """Parse passenger files into entries, using the safe YAML loader so no code is executed."""
    if yaml is None:
        raise ImportError("Reading passenger files needs PyYAML")
    return parse_entries_in_python(
        files, col("file_text"), _parse_passenger_records, _KNOWN_FIELDS
    )


def _safe_load(text: str) -> object:
    """Load YAML like ``yaml.safe_load``, bypassing the slow generic constructor for strings."""
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)(text)
    default_construct = loader.construct_object

    def construct_with_fast_path(node: yaml.Node, deep: bool = False) -> object:
        is_string = node.tag == "tag:yaml.org,2002:str" and isinstance(node.value, str)
        return node.value if is_string else default_construct(node, deep)

    loader.construct_object = construct_with_fast_path
    return loader.get_single_data()


def _parse_passenger_records(text: str) -> Iterator[Record]:
    try:
        document = _safe_load(text)
    # Explicit tags on invalid values, such as ``!!bool maybe``, raise built-in exceptions.
    except (
        yaml.YAMLError,
        LookupError,
        AttributeError,
        TypeError,
        RecursionError,
    ) as error:
        raise ValueError(f"invalid YAML: {error}") from error
    items = document.get("passengers") if isinstance(document, dict) else None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ValueError("no list of mappings under the key passengers")
    for item in items:
        fields = (
            ("null" if key is None else _as_text(key), value)
            for key, value in item.items()
        )
        yield {
            name: (_as_text if name in _KNOWN_FIELDS else _as_json)(value)
            for name, value in fields
        }


def _as_text(value: object) -> str | None:
    """Convert a YAML value to text: ``No`` becomes ``false``, ``010`` becomes ``8``, lists JSON."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, date):
        return str(value)
    return json.dumps(value, default=str, ensure_ascii=False, skipkeys=True)


def _as_json(value: object) -> str | None:
    """Serialize a YAML value as JSON. Unsupported values, like dates or infinity, become strings."""
    to_compact_json = partial(
        json.dumps, default=str, ensure_ascii=False, separators=(",", ":")
    )
    try:
        return (
            None
            if value is None
            else to_compact_json(value, skipkeys=True, allow_nan=False)
        )
    except ValueError:
        return to_compact_json(str(value))
