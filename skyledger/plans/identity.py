"""Duplicate detection and entity resolution for passenger records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, expr, log10

from skyledger.functions.text import normalize_name, one_edit_blocking_keys
from skyledger.operators.components import build_edges_by_keys, with_component
from skyledger.operators.joins import (
    blocked_join,
    match_on_signature,
    salted_join,
    skew_join,
    with_suffix,
)
from skyledger.plans.blocks import with_parsed_birth_date
from skyledger.sinks.tables import replace_table
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize, resolve_output_dir

_PERSON_KEY = ["born", "first", "last"]


def _normalize_identifiable_records(passengers: DataFrame) -> DataFrame:
    """Normalize names into ``first`` and ``last``, keeping records with both and a birth date."""
    normalized = with_parsed_birth_date(passengers).select(
        "passenger_seq",
        "passenger_id",
        "born",
        normalize_name(col("first_name")).alias("first"),
        normalize_name(col("last_name")).alias("last"),
    )
    return materialize(
        normalized.where("born IS NOT NULL AND first != '' AND last != ''")
    )


def find_similar_surnames(spellings: DataFrame) -> DataFrame:
    """Find surname pairs at edit distance 1 among people with the same birth date and first name.

    Only surnames that share a blocking key are compared, so a common placeholder birth date
    costs no more than any other date.
    """
    # Most (birth date, first name) blocks hold a single surname and need no blocking keys.
    # Larger blocks need more selective keys.
    candidate_blocks = spellings.groupBy("born", "first").count().where("count > 1")
    blocking_keys = materialize(
        skew_join(spellings, candidate_blocks, ["born", "first"])
        .withColumn(
            "key",
            explode(one_edit_blocking_keys(col("last"), ceil(log10("count")) + 1)),
        )
        .selectExpr("spelling", "xxhash64(born, first, key) AS key")
    )
    candidate_pairs = (
        match_on_signature(blocking_keys, "key", "spelling").drop("key").distinct()
    )
    for side in "ab":
        candidate_pairs = skew_join(
            candidate_pairs, with_suffix(spellings, side), f"spelling_{side}"
        )
    return candidate_pairs.where(
        "born_a = born_b AND first_a = first_b AND levenshtein(last_a, last_b, 1) = 1"
    ).selectExpr("born_a AS born", "first_a AS first", "last_a", "last_b")


def find_duplicate_pairs(passengers: DataFrame) -> DataFrame:
    """Pair records with different ids, equal birth date and first name, and surnames within one edit.

    Distinct spellings are matched first and then expanded to ids and records, so the cost scales
    with the output size regardless of how many duplicates a record has.
    """
    records = _normalize_identifiable_records(
        passengers.where("passenger_id IS NOT NULL")
    )
    ids = records.groupBy(*_PERSON_KEY, "passenger_id").agg(
        expr("min(passenger_seq) AS spelling")
    )
    spellings = materialize(
        ids.groupBy(*_PERSON_KEY).agg(
            expr("min(spelling) AS spelling"), expr("count(*) AS ids")
        )
    )
    exact_matches = spellings.where("ids > 1").select("born", "first", "last", "last")
    block_cols = ["born", "first"]
    records_a, records_b = (with_suffix(records, side, block_cols) for side in "ab")
    matches = skew_join(
        records_a,
        find_similar_surnames(spellings).union(exact_matches),
        [*block_cols, "last_a"],
    )
    ids_b = with_suffix(ids, "b", block_cols)
    matched_ids = (
        blocked_join(
            materialize(matches),
            ids_b,
            [*block_cols, "last_b"],
            spread_by="passenger_seq_a",
        ).where("passenger_id_a != passenger_id_b")
        # Exact matches appear in both directions, so keep only one.
        .where("last_a != last_b OR passenger_id_a < passenger_id_b")
    )
    return skew_join(
        matched_ids, records_b, [*block_cols, "last_b", "passenger_id_b"]
    ).selectExpr(
        "least(passenger_seq_a, passenger_seq_b) AS seq_a",
        "greatest(passenger_seq_a, passenger_seq_b) AS seq_b",
        "if(seq_a = passenger_seq_a, passenger_id_a, passenger_id_b) AS id_a",
        "if(seq_a = passenger_seq_a, passenger_id_b, passenger_id_a) AS id_b",
        "int(last_a != last_b) AS edit_distance",
    )


def match_duplicate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people registered under two ids, ignoring case, accents and one edit in the surname."""
    return find_duplicate_pairs(read_table(spark, data_dir, "passengers"))


def resolve_persons(passengers: DataFrame) -> DataFrame:
    """Assign each record to a person using connected components.

    Records are linked if they share a passenger id, or both a normalized name and a birth date.
    """
    records = passengers.select("passenger_seq", "passenger_id")
    edges = build_edges_by_keys(records, "passenger_seq", ["passenger_id"]).union(
        build_edges_by_keys(
            _normalize_identifiable_records(passengers), "passenger_seq", _PERSON_KEY
        )
    )
    resolved = with_component(records, "passenger_seq", edges)
    component_stats = resolved.groupBy("component").agg(
        expr("count(*) AS record_count"),
        expr("count(DISTINCT passenger_id) AS id_count"),
    )
    return salted_join(
        resolved, component_stats, "component", spread_by="passenger_seq"
    ).selectExpr("passenger_seq", "component AS person_seq", "record_count", "id_count")


def passenger_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve passenger records into persons and write the mapping as a table."""
    persons = resolve_persons(read_table(spark, data_dir, "passengers"))
    return replace_table(
        persons, f"{resolve_output_dir(spark, output_dir)}/passenger_identities"
    )
