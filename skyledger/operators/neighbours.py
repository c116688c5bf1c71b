"""Exact k-nearest-neighbour search in 2D without an all-pairs comparison.

A point's neighbours along a Z-order curve give a search radius guaranteed to contain its k nearest
neighbours. Only the few grid cells that overlap this radius are searched. The cell size scales
with the radius, so dense and sparse regions cost the same.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, array_sort, col, expr, get, lead, least, lit

from skyledger.functions.geo import planar_distance, point_from_columns
from skyledger.operators.joins import skew_join
from skyledger.operators.picking import top_n_per_key
from skyledger.workspace import materialize

_AXES = ("lat", "lon")
# Grid coordinates are clamped to +/- this bound. Clamping never increases a pairwise distance.
_BOUNDARY_ROWS = 512
_CURVE_BITS = 20
# Absorbs floating-point error in the radius and keeps it positive for coincident points.
_MARGIN = 1e-9


def nearest_neighbours(
    points: DataFrame, within: Sequence[str], id_col: str, k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours among points with the same ``within`` values.

    ``id_col`` must be unique within each group, and ``lat`` and ``lon`` must be finite. The result
    has ``position``, ``neighbour`` and ``distance``; ties are broken by the smaller ID.

    Each group is Z-order sorted in a single task, which suits groups drawn from a list of places.
    """
    clamp_exprs = (
        f"greatest(least({axis}, {_BOUNDARY_ROWS}), -{_BOUNDARY_ROWS}) AS grid_{axis}"
        for axis in _AXES
    )
    points = materialize(
        _with_search_radius(points.selectExpr("*", *clamp_exprs), within, id_col, k)
    )

    # Among coincident points, only the first k + 1 by ID can be nearest neighbours.
    eligible = top_n_per_key(points, [*within, *_AXES], [id_col], k + 1).drop(
        "cell_size"
    )
    cell_sizes = points.select(*within, "cell_size").distinct()
    grid_index = skew_join(eligible, cell_sizes, within).selectExpr(
        *within,
        "cell_size",
        "floor(grid_lat / cell_size) AS cell_lat",
        "floor(grid_lon / cell_size) AS cell_lon",
        f"{id_col} AS neighbour",
        "lat AS neighbour_lat",
        "lon AS neighbour_lon",
    )
    probes = points
    for axis in _AXES:
        min_cell, max_cell = (
            f"floor((grid_{axis} {sign} radius) / cell_size)" for sign in "-+"
        )
        probes = probes.withColumn(
            f"cell_{axis}", expr(f"explode(sequence({min_cell}, {max_cell}))")
        )
    candidates = (
        skew_join(probes, grid_index, [*within, "cell_size", "cell_lat", "cell_lon"])
        .where(f"neighbour != {id_col}")
        .withColumn(
            "distance",
            planar_distance((col("lat"), col("lon")), point_from_columns("neighbour")),
        )
        .select(*within, id_col, "neighbour", "distance")
    )
    nearest = top_n_per_key(candidates, [*within, id_col], ["distance", "neighbour"], k)
    return nearest.select(*within, id_col, "position", "neighbour", "distance")


def _with_search_radius(
    points: DataFrame, within: Sequence[str], id_col: str, k: int
) -> DataFrame:
    """Add a ``radius`` covering ``k`` other points (or all, if fewer) and a matching ``cell_size``."""
    window = Window.partitionBy(*within).orderBy(expr(_z_order()), id_col)
    point = col("lat"), col("lon")
    distances = [
        planar_distance(
            point, (lead("lat", offset).over(window), lead("lon", offset).over(window))
        )
        for offset in range(-k, k + 1)
        if offset
    ]
    kth_distance = get(array_sort(array(*distances)), k - 1)
    return points.withColumn(
        "radius", least(kth_distance, lit(2 * _BOUNDARY_ROWS)) + _MARGIN
    ).withColumn("cell_size", expr("pow(2, ceil(log2(radius)))"))


def _z_order() -> str:
    """Return SQL for a point's Z-order (Morton) code, interleaving its grid coordinates' bits."""
    scale = ((1 << _CURVE_BITS) - 1) / (2 * _BOUNDARY_ROWS)
    return " | ".join(
        f"shiftleft(floor((grid_{axis} + {_BOUNDARY_ROWS}) * {scale}d) & {1 << bit}, {bit + offset})"
        for offset, axis in enumerate(_AXES)
        for bit in range(_CURVE_BITS)
    )
