"""Parser for aircraft files: XML ``<row>`` elements, with or without an enclosing ``<root>``.

Spark's XML reader silently drops rows from rootless files, treats nested rows as records, and
can't validate a file as a whole, so files are parsed with ElementTree on the executors.
"""

from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.schemas import RECORD_SCHEMAS
from skyledger.sources.entries import Record, parse_entries_in_python


def parse_aircrafts(files: DataFrame) -> DataFrame:
    """Parse aircraft files into entries. ``wrapped`` flags files that had a ``<root>`` added."""
    flagged_files = files.selectExpr(
        "*",
        "NOT (startswith(file_text, '<root>') OR endswith(file_text, '</root>')) AS wrapped",
    )
    xml_text = expr("if(wrapped, concat('<root>', file_text, '</root>'), file_text)")
    return parse_entries_in_python(
        flagged_files, xml_text, _parse_top_level_rows, RECORD_SCHEMAS["aircrafts"]
    )


def _parse_top_level_rows(text: str) -> Iterator[Record]:
    """Yield a record per ``<row>`` directly under the root, keeping the first value of each tag."""
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError as error:
        raise ValueError(f"malformed XML: {error}") from error
    for row in root.iterfind("row"):
        record = {}
        for child in row:
            record.setdefault(child.tag, child.text or None)
        yield record
