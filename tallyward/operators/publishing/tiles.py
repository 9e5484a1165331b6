"""Split boundaries and results into web map tiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyward.functions.measures import bounding_box, mercator_x, mercator_y
from tallyward.functions.shapes import map_rings, point
from tallyward.functions.vector_tile import (
    clip_to_tile,
    encode_features,
    encode_geometry,
    encode_tile,
)
from tallyward.operators.analysis.tallies import precinct_winners
from tallyward.operators.analysis.turnout import (
    election_years,
    compute_precinct_turnout,
)
from tallyward.operators.common.relational import (
    computed_once,
    fan_out,
    lookup,
    force_shuffle_join,
    anti_join,
)
from tallyward.operators.geography.spatial import parse_shapes, with_shape
from tallyward.operators.geography.vintages import (
    build_effective_periods,
    join_effective_boundary,
)
from tallyward.runtime import materialize, run_concurrently
from tallyward.schemas import ELECTION_PRECINCT_KEY

INDEX_ZOOMS = (10, 12, 14)
PYRAMID_ZOOMS = (10, 11, 12, 13)
FEATURES_PER_CHUNK = 5_000
LAYER_NAME = "precincts"

TILE_KEY = ["zoom", "tile_x", "tile_y"]

# Each clipping step splits a polygon fragment into at most 4 ** _ZOOM_STEP tiles.
_ZOOM_STEP = 4
_ZOOMS_PER_ZIP = 8
_IN_WEB_MERCATOR_BOUNDS = (
    "box.min_x > -180 and box.max_x < 180 and box.min_y > -85 and box.max_y < 85"
)
_ELECTION_TILE_KEY = ["election_id", *TILE_KEY]
_PROPERTY_FIELDS = ["name", "text", "number"]


def filter_to_web_mercator_bounds(boundaries: DataFrame) -> DataFrame:
    """Return the boundaries that lie entirely within Web Mercator bounds, adding `shape` and `box`."""
    with_bbox = computed_once(parse_shapes(boundaries), box=bounding_box("shape"))
    return with_bbox.filter(_IN_WEB_MERCATOR_BOUNDS)


def explode_tiles(df: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Explode each row into one row per (zoom, tile_x, tile_y) that its `box` covers."""

    def explode_tile_range(low: Column, high: Column) -> Column:
        return explode(
            sequence(
                *[floor(bound * F.pow(2, "zoom")).cast("int") for bound in (low, high)]
            )
        )

    bbox = col("box")
    return (
        df.withColumn("zoom", explode(lit(list(zooms))))
        .withColumn(
            "tile_x", explode_tile_range(mercator_x(bbox.min_x), mercator_x(bbox.max_x))
        )
        .withColumn(
            "tile_y", explode_tile_range(mercator_y(bbox.max_y), mercator_y(bbox.min_y))
        )
    )


def build_tile_index(
    boundaries: DataFrame, zooms: Sequence[int] = INDEX_ZOOMS
) -> DataFrame:
    """Build an index of the boundaries that a map must fetch for each tile."""
    return explode_tiles(filter_to_web_mercator_bounds(boundaries), zooms).select(
        *TILE_KEY, "precinct_geometry_id", "valid_from_year"
    )


@dataclass(frozen=True)
class TilePyramid:
    """Vector tile pyramid holding per-election `precincts` with their properties and per-tile `geometries`.

    Each boundary is clipped and encoded once per tile, regardless of how many elections use it.
    """

    precincts: DataFrame
    geometries: DataFrame
    boundaries: DataFrame
    zooms: Sequence[int]

    @classmethod
    def of(
        cls,
        results: DataFrame,
        boundaries: DataFrame,
        zooms: Sequence[int] = PYRAMID_ZOOMS,
    ) -> Self:
        precincts, geometries = run_concurrently(
            results.sparkSession,
            lambda: materialize(_build_feature_properties(results, boundaries)),
            lambda: materialize(_encode_tile_geometries(boundaries, zooms)),
        )
        return cls(precincts, geometries, boundaries, zooms)

    def tiles(self, features_per_chunk: int = FEATURES_PER_CHUNK) -> DataFrame:
        """Return one row per election and tile, with `layer`, `feature_count`, `file_path` and `tile_data` bytes.

        Oversized tiles are salted into chunks that are encoded in parallel; only the encoded bytes are merged.
        """
        chunk_counts = self.geometries.groupBy(*TILE_KEY).agg(
            ceil(count("*") / features_per_chunk).alias("n")
        )
        oversized_tiles = materialize(chunk_counts.filter("n > 1"))
        zero = expr("0L")
        unsalted = anti_join(self.geometries, oversized_tiles.drop("n")).withColumn(
            "stretch", zero
        )
        layers = self._stretches(unsalted).select(
            *_ELECTION_TILE_KEY,
            size("features").cast("bigint").alias("feature_count"),
            array(encode_features("features", zero, zero)).alias("data"),
        )
        if not oversized_tiles.isEmpty():
            salt = expr("pmod(xxhash64(precinct_geometry_id), n)")
            salted = lookup(
                self.geometries, oversized_tiles, TILE_KEY, "inner"
            ).withColumn("stretch", salt)
            layers = layers.union(_encode_chunks(materialize(self._stretches(salted))))
        return layers.select(
            *_ELECTION_TILE_KEY,
            lit(LAYER_NAME).alias("layer"),
            "feature_count",
            concat(concat_ws("/", *_ELECTION_TILE_KEY), lit(".mvt")).alias("file_path"),
            encode_tile(LAYER_NAME, "data").alias("tile_data"),
        )

    def omissions(self) -> DataFrame:
        """Count the `precincts` that appear in no tile, by election, zoom level and `reason`."""
        visible_zooms = self.geometries.groupBy("precinct_geometry_id").agg(
            collect_set("zoom").alias("zooms")
        )
        reason_expr = f"if(shape is null, 'no_shape', if({_IN_WEB_MERCATOR_BOUNDS}, 'too_small', 'off_map')) as reason"
        omitted_boundaries = (
            self.boundaries.join(visible_zooms, "precinct_geometry_id", "left")
            .withColumn(
                "lost", array_except(lit(list(self.zooms)), coalesce("zooms", array()))
            )
            .filter("size(lost) > 0")
            .transform(with_shape)
            .transform(computed_once, box=bounding_box("shape"))
            .selectExpr("precinct_geometry_id", "lost", reason_expr)
        )
        not_rendered = self.precincts.join(omitted_boundaries, "precinct_geometry_id")
        unmatched = self.precincts.filter("precinct_geometry_id is null").select(
            "election_id",
            lit(list(self.zooms)).alias("lost"),
            lit("no_boundary").alias("reason"),
        )
        omitted = unmatched.union(not_rendered.select(*unmatched.columns)).withColumn(
            "zoom", explode("lost")
        )
        return omitted.groupBy("election_id", "zoom", "reason").agg(
            count("*").alias("precincts")
        )

    def _stretches(self, geometries: DataFrame) -> DataFrame:
        """Collect `features` by election, tile and chunk (the `stretch` column of `geometries`).

        A tile is partitioned together with its descendants over the next few zoom levels, so a precinct's
        properties are shuffled once for all of them.
        """
        ancestor = _ancestor_tile(f"(zoom - {min(self.zooms)}) % {_ZOOM_STEP}")
        partition_key = xxhash64(*ancestor, "stretch").alias("branch")
        grouped_geometries = geometries.groupBy(
            "precinct_geometry_id", partition_key
        ).agg(collect_list(struct(*TILE_KEY, "stretch", "geometry")).alias("drawings"))
        matched_precincts = self.precincts.filter("precinct_geometry_id is not null")
        feature = struct("precinct_geometry_id", "geometry", "properties")
        return (
            lookup(
                matched_precincts,
                force_shuffle_join(grouped_geometries),
                ["precinct_geometry_id"],
                "inner",
            )
            .transform(fan_out, "election_id", "branch")
            .selectExpr("* except (drawings)", "inline(drawings)")
            .groupBy(*_ELECTION_TILE_KEY, "stretch", "branch")
            .agg(sort_array(collect_list(feature)).alias("features"))
        )


def build_zip_members(tiles: DataFrame) -> DataFrame:
    """Convert `TilePyramid.tiles` rows to members of `<election>/<zoom>-<x>-<y>.zip` archives.

    Each archive is named after a tile at zoom 0, 8 or 16 and covers that tile and seven levels of descendants.
    """
    zip_name = concat(
        concat_ws("-", *_ancestor_tile(f"zoom % {_ZOOMS_PER_ZIP}")), lit(".zip")
    )
    return tiles.select(
        concat_ws("/", "election_id", zip_name).alias("file_path"),
        col("file_path").alias("name"),
        col("tile_data").alias("data"),
    )


def _ancestor_tile(levels_up: str) -> list[Column]:
    """Return the zoom, x and y of each tile's ancestor; `levels_up` is a SQL expression for the zoom offset."""
    return [
        expr(f"zoom - {levels_up}"),
        *(expr(f"shiftright(tile_{axis}, {levels_up})") for axis in "xy"),
    ]


def _encode_chunks(chunks: DataFrame) -> DataFrame:
    """Return each oversized tile's `feature_count` and, as `data`, its encoded chunks in order."""
    preceding_window = (
        Window.partitionBy(*_ELECTION_TILE_KEY)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    properties = flatten("features.properties")
    key_count, text_count, number_count = (
        size(array_compact(array_distinct(properties[field])))
        for field in _PROPERTY_FIELDS
    )
    offsets = chunks.select(
        *_ELECTION_TILE_KEY,
        "stretch",
        F.sum(key_count).over(preceding_window).alias("keys"),
        F.sum(text_count + number_count).over(preceding_window).alias("values"),
    )
    encoded = encode_features(
        "features", zeroifnull("keys"), zeroifnull("values")
    ).alias("data")
    return (
        chunks.join(offsets, [*_ELECTION_TILE_KEY, "stretch"], "left")
        .select(
            *_ELECTION_TILE_KEY,
            size("features").alias("size"),
            struct("stretch", encoded).alias("part"),
        )
        .groupBy(*_ELECTION_TILE_KEY)
        .agg(
            F.sum("size").alias("feature_count"),
            sort_array(collect_list("part")).data.alias("data"),
        )
    )


def clip_to_tiles(boundaries: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Clip each `polygon` of each boundary to every tile it intersects at the given `zooms`.

    Clipping starts at the root tile and descends a few zoom levels at a time, dropping empty fragments. The
    cost therefore scales with the tiles that a shape intersects rather than those in its bounding box.
    """

    def project_ring(ring: Column) -> Column:
        return transform(ring, lambda p: point(mercator_x(p.x), mercator_y(p.y)))

    def explode_child_tiles(axis: str, zoom: int) -> Column:
        """Explode the `axis` indices at `zoom` that lie in the fragment's tile and overlap its bounding box."""
        first = f"greatest(int(box.min_{axis} * {2**zoom}), shiftleft(tile_{axis}, {zoom} - zoom))"
        last = f"least(int(box.max_{axis} * {2**zoom}), shiftleft(tile_{axis} + 1, {zoom} - zoom) - 1)"
        return expr(f"explode(if({first} <= {last}, sequence({first}, {last}), null))")

    polygons = posexplode(map_rings("shape", project_ring)).alias(
        "polygon_no", "polygon"
    )
    root_tile = dict.fromkeys(TILE_KEY, lit(0))
    fragments = (
        filter_to_web_mercator_bounds(boundaries)
        .select("precinct_geometry_id", polygons)
        .withColumns(root_tile)
    )
    output_levels = []
    for zoom in sorted(
        {*zooms, *range(min(zooms) % _ZOOM_STEP, max(zooms), _ZOOM_STEP)}
    ):
        clipped = (
            computed_once(fragments, box=bounding_box(array("polygon")))
            .withColumn("tile_x", explode_child_tiles("x", zoom))
            .withColumn("tile_y", explode_child_tiles("y", zoom))
            .withColumn("zoom", lit(zoom))
            .transform(
                computed_once, clipped=clip_to_tile("polygon", struct(*TILE_KEY))
            )
            .filter("clipped is not null")
            .selectExpr(
                "precinct_geometry_id", "polygon_no", "clipped as polygon", *TILE_KEY
            )
        )
        # A very large precinct spans many tiles, so repartition its fragments to avoid skew.
        fragments = fan_out(clipped, *TILE_KEY, "precinct_geometry_id")
        if zoom in zooms:
            output_levels.append(fragments := materialize(fragments))
    return reduce(DataFrame.union, output_levels)


def _encode_tile_geometries(boundaries: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Encode each boundary's `geometry` for every tile in which it is visible."""
    sorted_polygons = sort_array(collect_list(struct("polygon_no", "polygon"))).polygon
    per_tile = clip_to_tiles(boundaries, zooms).groupBy(
        *TILE_KEY, "precinct_geometry_id"
    )
    shapes = per_tile.agg(sorted_polygons.alias("shape"))
    encoded = computed_once(
        shapes, geometry=encode_geometry("shape", struct(*TILE_KEY))
    )
    return encoded.filter("length(geometry) > 0").drop("shape")


def _build_feature_properties(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the boundary id, if any, and `properties` (id, turnout, winners, margins) per election and precinct."""

    def build_properties_sql(
        text_name: str, text_value: str, number_name: str, number_value: str
    ) -> str:
        return f"""filter(
            array(struct({text_name} as name, {text_value} as text, double(null) as number),
                  struct({number_name} as name, string(null) as text, round({number_value}, 3) as number)),
            entry -> isnotnull(entry.text) or isnotnull(entry.number))"""

    outcome_sql = build_properties_sql(
        "'winner_' || contest_id", "winner", "'margin_' || contest_id", "margin"
    )
    contest_outcomes = (
        precinct_winners(results)
        .repartition(*ELECTION_PRECINCT_KEY)
        .groupBy(*ELECTION_PRECINCT_KEY)
        .agg(expr(f"sort_array(flatten(collect_list({outcome_sql}))) as outcomes"))
    )
    precinct_sql = build_properties_sql(
        "'precinct_id'", "precinct_id", "'turnout'", "turnout"
    )
    precincts = lookup(
        compute_precinct_turnout(results), election_years(results), ["election_id"]
    )
    return (
        join_effective_boundary(precincts, build_effective_periods(boundaries))
        .join(force_shuffle_join(contest_outcomes), ELECTION_PRECINCT_KEY, "left")
        .selectExpr(
            "election_id",
            "precinct_geometry_id",
            f"{precinct_sql} || nvl(outcomes, array()) as properties",
        )
    )
