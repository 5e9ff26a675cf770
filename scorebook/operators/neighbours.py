"""Exact k-nearest neighbours for all points in a low-dimensional unit cube.

Points that are close along a space-filling curve are also close in space, so a few such candidates
bound the radius containing each point's true neighbours (Zhang, Li and Jestes, "Efficient Parallel
kNN Joins for Large Data in MapReduce", EDBT 2012). Each point then runs a range query on a grid
whose cell width is close to that radius. Dense regions use finer grids, which keeps the work per
point roughly constant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ordering import order_groups, top_n_per_group
from scorebook.operators.scratch import materialize, materialize_with_metrics
from scorebook.operators.skew import salted_join, get_shuffle_partitions

CURVE_BITS = 14
# A Z-order curve loses locality at cell boundaries. Shifted copies put those boundaries elsewhere.
CURVE_SHIFTS = (0.0, 1 / 3, 2 / 3)
FINEST_LEVEL = 30
ROUNDING_MARGIN = 1e-12


def find_nearest_neighbours(
    points: DataFrame, k: int, grid_dimensions: int
) -> DataFrame:
    """Return `id, place, neighbour_id, distance` for each point's `k` nearest other points.

    `points` has a unique `id` and a `point` array of coordinates from 0 to 1. Distance ties are
    broken by id. Only the first `grid_dimensions` coordinates are used for spatial indexing, which
    affects performance but never the result.
    """
    # Deduplicate identical points into sites so each is searched once. Only a site's lowest
    # k + 1 ids can be returned as neighbours.
    eligible = top_n_per_group(points, ["point"], ["id"], k + 1)
    sites = eligible.groupBy("point").agg(
        F.min("id").alias("site"), F.collect_list("id").alias("ids")
    )
    sites = materialize(sites)

    candidates = _find_within_radius(
        sites, _compute_search_radii(sites, k, grid_dimensions), grid_dimensions
    )
    candidates = candidates.select(
        "point", "distance", F.explode("ids").alias("neighbour_id")
    )
    nearest = top_n_per_group(
        candidates, ["point"], ["distance", "neighbour_id"], k + 1
    )
    nearest = nearest.groupBy("point").agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
            "nearest"
        )
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate.neighbour_id != F.col("id")
    )
    exploded = salted_join(points, nearest, "point", spread_by="id").select(
        "id", F.posexplode(F.slice(neighbours, 1, k)).alias("at", "other")
    )
    rank = (F.col("at") + 1).alias("place")
    return exploded.select("id", rank, "other.neighbour_id", "other.distance")


def _compute_search_radii(sites: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Return a `radius` per site that covers at least `k` other sites, or all if there are fewer."""
    shifts = F.posexplode(F.lit(list(CURVE_SHIFTS))).alias("curve", "by")
    curves = sites.select("site", "point", shifts)
    curves = curves.withColumn(
        "key", _z_order_key(F.col("point"), F.col("by"), dimensions)
    )
    ranked = (
        order_groups(curves, [], ["curve", "key", "site"]).numbered("position").rows
    )
    nearby_position = F.explode(
        F.sequence(F.col("position") - k, F.col("position") + k)
    )
    other_sites = ranked.select("position", F.col("point").alias("other"))
    pairs = ranked.select("point", nearby_position.alias("position")).join(
        other_sites, "position"
    )
    # Each site's candidates include the site itself, at distance 0.
    candidates = pairs.groupBy("point").agg(F.collect_set("other").alias("others"))
    distances = F.sort_array(
        F.transform("others", lambda other: _euclidean_distance(F.col("point"), other))
    )
    cube_diagonal = F.sqrt(F.size("point"))
    radius = F.coalesce(F.get(distances, k), cube_diagonal) + ROUNDING_MARGIN
    return candidates.select("point", radius.alias("radius"))


def _find_within_radius(
    sites: DataFrame, queries: DataFrame, dimensions: int
) -> DataFrame:
    """Return the `distance` and `ids` of every site within the radius of each query `point`."""
    radius, level = F.col("radius"), F.col("level")
    # Cells at level n are 2^-n wide. Pick the level whose width is one to two times the radius.
    queries = queries.withColumn(
        "level", F.least(F.floor(-F.log2(radius)), F.lit(FINEST_LEVEL))
    )
    queries, metrics = materialize_with_metrics(queries, levels=F.collect_set("level"))

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate * F.pow(F.lit(2.0), level))

    cell_cols = [f"cell_{axis}" for axis in range(dimensions)]
    for axis, name in enumerate(cell_cols):
        centre = F.col("point")[axis]
        cell_range = F.sequence(
            to_cell_index(centre - radius), to_cell_index(centre + radius)
        )
        queries = queries.withColumn(name, F.explode(cell_range))
    probes = queries.select(
        "point", "radius", F.struct("level", *cell_cols).alias("cell")
    )

    levels = F.lit(list(metrics["levels"])).cast("array<bigint>")
    site_cell = (
        to_cell_index(F.col("other")[axis]).alias(name)
        for axis, name in enumerate(cell_cols)
    )
    grid = sites.repartition(get_shuffle_partitions(sites.sparkSession), "site")
    grid = grid.withColumnRenamed("point", "other").withColumn(
        "level", F.explode(levels)
    )
    grid = grid.withColumn("cell", F.struct("level", *site_cell))

    pairs = salted_join(grid, probes, "cell", spread_by="site")
    pairs = pairs.withColumn(
        "distance", _euclidean_distance(F.col("point"), F.col("other"))
    )
    return pairs.where(F.col("distance") <= radius)


def _z_order_key(point: Column, shift: Column, dimensions: int) -> Column:
    """Compute the Z-order (Morton) key by interleaving the bits of the coordinates."""
    cells = [
        F.floor((point[axis] + shift) * 2 ** (CURVE_BITS - 1))
        for axis in range(dimensions)
    ]
    # Parsing the binary digits in base 2^dimensions spaces them `dimensions` bits apart.
    spread_bits = [
        F.conv(F.bin(cell), 2**dimensions, 10).cast("bigint") for cell in cells
    ]
    return sum(F.shiftleft(bits, axis) for axis, bits in enumerate(spread_bits))


def _euclidean_distance(point: Column, other: Column) -> Column:
    squared_diffs = F.zip_with(point, other, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
