"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Within each LSH bucket, members are compared with a single centre instead of pairwise.
3. A star misses pairs that are similar to each other but not to the centre. If a bucket's members
   still span several components, an exact prefix filter finds edges between those components.

Every edge is verified against the full shingle sets, which are built only for documents that share
a bucket. Shingles are compared as 64-bit hashes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    size,
)

from skyledger.llm import minhash
from skyledger.llm.expressions import clean_text
from skyledger.operators.components import with_component
from skyledger.operators.joins import skew_join
from skyledger.workspace import materialize, materialize_with_metric

# Broadcast join threshold for id tables. Above it, the join has to shuffle the texts.
_MAX_BROADCAST_IDS = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    band_rows: int = 5,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per id with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``, the
    number of input rows with that id.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Documents are linked if their Jaccard similarity is
    at least ``percent`` / 100. ``component_id`` is the smallest id in the component, and ``kept``
    marks that document. With the default bands, a pair at 80% similarity shares no bucket with a
    probability of 3 in a million.

    Null, empty and blank texts have no shingles and no edges. Rows with the same id are treated as
    copies of one document, and rows with a null id are ignored. Other columns are not read.
    """
    texts = docs.select(col(id_column).alias("id"), clean_text(text).alias("text"))
    texts = texts.where("id IS NOT NULL")
    sketch = minhash.sketch(col("text"), shingle_words, bands, band_rows)
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )

    star_edges = materialize(_build_star_edges(sketches))
    candidate_ids = star_edges.select(
        explode(array("id", "centre")).alias("id")
    ).distinct()
    shingles = minhash.shingle_set(col("text"), shingle_words).alias("shingles")
    shingle_sets = materialize(
        _join_ids(texts, "id", candidate_ids, "semi").select("id", shingles)
    )

    edges = star_edges.selectExpr("id AS a", "centre AS b").distinct()
    groups = with_component(
        shingle_sets.select("id").distinct(),
        "id",
        _verify_candidate_pairs(edges, shingle_sets, percent),
    )
    groups = _merge_missed_groups(groups, star_edges, shingle_sets, percent)
    return _assign_groups(sketches, groups).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    **similarity_options: int,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all columns.

    Rows that share a kept id are deduplicated to one. Rows with a null id or no words are retained.
    """
    groups = near_duplicate_groups(docs, id_column, text, **similarity_options)
    duplicates, num_repeated_ids = materialize_with_metric(
        groups.where("NOT kept OR n_rows > 1"), "count_if(kept)"
    )
    ids = col(id_column).alias("id")
    unique_df = _join_ids(docs, id_column, duplicates.select(ids), "anti")
    if not num_repeated_ids:
        return unique_df
    repeated_df = _join_ids(
        docs, id_column, duplicates.where("kept").select(ids), "semi"
    )
    return unique_df.union(repeated_df.dropDuplicates([id_column]))


def _join_ids(df: DataFrame, id_column: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join wide rows with an ``id`` table, broadcasting it if it is small enough."""
    ids, num_ids = materialize_with_metric(ids)
    lookup_df = broadcast(ids) if num_ids <= _MAX_BROADCAST_IDS else ids
    return df.join(lookup_df, df[id_column] == ids["id"], how)


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and ``centre`` for every bucket member except the centre.

    The centre is the member with the most collisions across all its buckets. It is the most
    representative text in its cluster, so its star links the most documents and is reused by many
    bands.
    """
    members = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), first("buckets").alias("buckets"))
        .select("id", explode("buckets").alias("bucket"))
    )
    shared_buckets = (
        members.groupBy("bucket").agg(count("id").alias("met")).where("met > 1")
    )
    members = materialize(skew_join(members, shared_buckets, "bucket"))
    collision_counts = members.groupBy("id").agg(F.sum("met").alias("typicality"))
    centres = (
        members.join(collision_counts, "id")
        .groupBy("bucket")
        .agg(expr("max(struct(typicality, id)).id AS centre"))
    )
    return skew_join(members.drop("met"), centres, "bucket").where("id != centre")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Filter (``a``, ``b``) pairs to those whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        pairs = skew_join(pairs, shingle_sets.toDF(side, f"set_{side}"), side)
    intersection_size = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return pairs.where(
        (100 + percent) * intersection_size >= percent * total_size
    ).drop("set_a", "set_b")


def _merge_missed_groups(
    groups: DataFrame, star_edges: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Merge groups linked by two non-centre members of a bucket, which the star edges miss."""
    members = star_edges.join(groups, "id")
    split_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS divided"))
        .where("divided")
    )
    unresolved = (
        skew_join(members, split_buckets, "bucket", "semi")
        .select("id", "component")
        .distinct()
    )
    unresolved, num_unresolved = materialize_with_metric(
        shingle_sets.join(unresolved, "id").dropDuplicates(["id"])
    )
    if not num_unresolved:
        return groups
    candidates = _cross_group_candidates(
        materialize(_prefix_shingles(unresolved, percent)), percent
    )
    verified_pairs = _verify_candidate_pairs(
        candidates, unresolved.select("id", "shingles"), percent
    )
    edges, num_edges = materialize_with_metric(
        verified_pairs.selectExpr("component AS a", "other AS b")
    )
    if not num_edges:
        return groups
    return with_component(groups.toDF("id", "group"), "group", edges).drop("group")


def _prefix_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """Return each document's prefix: shingles that could be the rarest it shares with a match.

    ``room`` is the positional filter's upper bound on the size of that match, since the overlap is
    limited to this shingle and the more frequent ones after it (Xiao, Wang, Lin and Yu, 2008).
    """
    doc_shingles = docs.select("id", explode("shingles").alias("shingle"))
    shared_shingles = (
        doc_shingles.groupBy("shingle").agg(count("*").alias("uses")).where("uses > 1")
    )
    sorted_shingles = (
        skew_join(doc_shingles, shared_shingles, "shingle")
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(uses, shingle))).shingle AS shared"))
        .join(
            docs.selectExpr("id", "component", "bigint(size(shingles)) AS size"), "id"
        )
    )
    prefix_length = (
        f"greatest(size(shared) - int((size * {percent} + 99) div 100) + 1, 0)"
    )
    return sorted_shingles.selectExpr(
        "id",
        "component",
        "size",
        "bigint(size(shared)) AS n_shared",
        f"posexplode(slice(shared, 1, {prefix_length})) AS (rarer, shingle)",
    ).selectExpr(
        "shingle",
        "id",
        "component",
        "size",
        f"(n_shared - rarer) * {100 + percent} div {percent} - size AS room",
    )


def _cross_group_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return pairs of ``a`` in ``component`` and ``b`` in ``other`` that pass the prefix filter.

    Documents are first joined with per-group aggregates, so pairs within a group are never generated.
    """
    smaller_prefixes = prefixes.where("size <= room").toDF(
        "shingle", "b", "other", "size_b", "room_b"
    )
    group_bounds = smaller_prefixes.groupBy("shingle", "other").agg(
        F.min("size_b").alias("size_b"), F.max("room_b").alias("room_b")
    )
    pair_filter = "(size_b, other) < (size AS size_b, component AS other)"
    pair_filter += " AND other != component AND size_b <= room AND size <= room_b"
    group_matches = (
        skew_join(prefixes, group_bounds, "shingle")
        .where(pair_filter)
        .drop("size_b", "room_b")
    )
    return (
        skew_join(group_matches, smaller_prefixes, ["shingle", "other"])
        .where(f"{pair_filter} AND 100 * size_b >= {percent} * size")
        .selectExpr("id AS a", "b", "component", "other")
        .distinct()
    )


def _assign_groups(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each document to the group of the smallest id with the same shingle set."""
    digest_components = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"))
        .join(groups, "id", "left")
        .selectExpr("digest", "coalesce(component, id) AS component")
    )
    return (
        skew_join(sketches.drop("buckets"), digest_components, "digest", "left")
        .groupBy("id")
        .agg(
            F.max("size").alias("n_shingles"),
            F.min(coalesce("component", "id")).alias("component_id"),
            count("*").alias("n_rows"),
        )
        .selectExpr(
            "id", "n_shingles", "component_id", "id = component_id AS kept", "n_rows"
        )
    )
