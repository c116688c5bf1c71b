"""Parse the airports CSV, repairing lines where an unquoted comma adds an extra field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.csv import field_at, split_csv
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.numbers import decimal_to_double
from skyledger.schemas import RECORD_SCHEMAS

FIELDS = list(RECORD_SCHEMAS["airports"])


def repair_airport_lines(lines: DataFrame, split_field: str = "city") -> DataFrame:
    """Add ``field_count``, ``status``, the repaired ``fields``, and a ``reason`` if malformed.

    A line with too many fields is assumed to have an unquoted comma in ``split_field``, whose two
    parts are merged. Only one comma is repaired per line. Published data has always assumed the
    city; pass ``name`` for deliveries where the comma is known to be in the airport's name.
    """
    num_fields = len(FIELDS)
    split_index = FIELDS.index(split_field)
    split_df = lines.withColumn(
        "written", with_pushdown_barrier(split_csv(col("line_text")))
    )
    repaired_df = split_df.selectExpr(
        *lines.columns,
        "array_size(written) AS field_count",
        f"""CASE WHEN array_size(written) = 0 THEN 'blank'
                 WHEN array_size(written) < {num_fields} THEN 'short'
                 WHEN array_size(written) = {num_fields} THEN 'ok'
                 WHEN array_size(written) = {num_fields + 1} THEN 'repaired'
                 ELSE 'malformed' END AS status""",
        f"""if(array_size(written) > {num_fields},
               concat(slice(written, 1, {split_index}),
                      array(array_join(slice(written, {split_index + 1}, 2), ',')),
                      slice(written, {split_index + 3}, array_size(written))),
               written) AS fields""",
        f"""CASE WHEN written IS NULL THEN 'unclosed quoted field'
                 WHEN array_size(written) > {num_fields + 1} THEN 'too many fields' END AS reason""",
    )
    return repaired_df.selectExpr(
        "*", "line_no AS position", "if(reason IS NULL, NULL, line_text) AS raw_text"
    )


def parse_airports(lines: DataFrame, split_field: str = "city") -> DataFrame:
    """Repair the airports CSV and parse it into entries.

    Only empty fields are treated as null, because NAN is a valid IATA code.
    """
    is_header = col("line_no") == lines.select(F.min("line_no")).scalar()
    field_exprs = {name: field_at("fields", index) for index, name in enumerate(FIELDS)}
    field_exprs.update(
        lat=decimal_to_double(field_exprs["lat"]),
        lon=decimal_to_double(field_exprs["lon"]),
    )
    return (
        repair_airport_lines(lines.withColumn("is_header", is_header), split_field)
        .withColumns(field_exprs)
        .selectExpr(
            "file_path",
            "position",
            """CASE WHEN is_header OR status = 'blank' THEN 'skipped'
                    WHEN status = 'malformed' THEN 'rejected'
                    ELSE 'loaded' END AS status""",
            "reason",
            "raw_text",
            *FIELDS,
        )
    )
