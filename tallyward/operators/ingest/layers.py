"""Parse delivered GeoJSON layers into features and validate them before loading.

`layers` has file_path, valid_from_year, valid_to_year and file_text, with one row per file. If lines_before
is present, a row may be a file part starting at that feature offset. File-level values are aggregated from
small per-part summaries, so they do not depend on how the file was split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_entries,
    min_by,
    named_struct,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallyward.functions.csv_text import strip_byte_order_mark
from tallyward.functions.json_text import (
    NUMBER_MARKER,
    unquote_numbers,
    is_json,
    quote_member_numbers,
    quote_number_list,
    read_json,
)
from tallyward.functions.shapes import (
    GEOJSON_TYPES,
    flatten_points,
    geojson_positions,
    valid_shape_or_null,
    point_count,
    polygons_from_positions,
    shape_to_wkt,
)
from tallyward.functions.sweeps import crosses_itself
from tallyward.functions.text import ID_DIGITS, ZERO_ID, is_digits, join_precinct_id
from tallyward.operators.common.relational import (
    computed_once,
    fan_out,
    top_n_per_group,
    lookup,
)
from tallyward.runtime import stored

# Properties that may hold a feature's precinct id, in priority order. "ward+precinct" requires both.
ID_FIELDS = (
    "precinct_id",
    "PRECINCT_ID",
    "ward+precinct",
    "precinct",
    "PRECINCT",
    "ID",
)

FEATURE_KEY = ["file_path", "feature_position"]
_FEATURES_PER_BATCH = 256

# GeoJSON is parsed one level at a time so that a malformed feature or geometry does not affect the others.
_COLLECTION_SCHEMA = "type string, features array<string>"
_FEATURE_SCHEMA = "properties map<string, string>, geometry string"
_GEOMETRY_SCHEMA = "type string, coordinates string"


def parse_layers(layers: DataFrame) -> DataFrame:
    """Replace file_text with geojson_type and `features` (JSON strings); both are null if parsing fails."""
    text = strip_byte_order_mark("file_text")
    quoted_json = quote_member_numbers(quote_number_list(text, "coordinates"))
    document = when(is_json(text), read_json(quoted_json, _COLLECTION_SCHEMA))
    return computed_once(layers, document=document).selectExpr(
        "* except (file_text, document)",
        "if(document.features is null, null, document.type) as geojson_type",
        "document.features",
    )


def _parse_feature(text: Column) -> Column:
    return read_json(text, _FEATURE_SCHEMA)


def _feature_offset(layers: DataFrame) -> Column:
    return zeroifnull("lines_before") if "lines_before" in layers.columns else lit(0)


def _with_file_counts(parts: DataFrame, tallies: Column) -> DataFrame:
    """Set `tallies` to a small array of (`key`, `n`) counts, summed by key across all parts of the file."""
    parts = computed_once(parts.drop("tallies"), tallies=tallies)
    if "lines_before" not in parts.columns:
        return parts
    parts = stored(parts, "layer-parts")
    key_counts = (
        parts.select("file_path", inline("tallies"))
        .groupBy("file_path", "key")
        .sum("n")
    )
    by_file = key_counts.toDF("file_path", "key", "n").groupBy("file_path")
    file_counts = by_file.agg(collect_list(struct("key", "n")).alias("tallies"))
    return lookup(parts.drop("tallies"), file_counts, ["file_path"])


def _with_id_field(layers: DataFrame) -> DataFrame:
    """Parse `features` and detect each file's id_field. Both are null if any part of the file is unreadable."""

    def has_keys(*keys: str) -> Column:
        return size(array_except(lit(list(keys)), "tallies.key")).eqNullSafe(0)

    property_names = expr(
        "flatten(array_compact(transform(features, f -> map_keys(f.properties))))"
    )
    id_names = array_intersect(
        lit([name for field in ID_FIELDS for name in field.split("+")]), property_names
    )
    part_flags = (
        when(isnull("features"), lit(["unreadable"]))
        .when(size("features") > 0, array_append(id_names, "filled"))
        .otherwise(array())
    )
    id_field = coalesce(
        *[when(has_keys(*field.split("+")), field) for field in ID_FIELDS]
    )
    is_readable = ~has_keys("unreadable")
    is_first_part = col("features_before") == 0
    return (
        parse_layers(layers)
        .withColumnRenamed("features", "texts")
        .withColumn("features_before", _feature_offset(layers))
        .transform(computed_once, features=transform("texts", _parse_feature))
        .drop("texts")
        .transform(
            _with_file_counts,
            transform(part_flags, lambda key: _count_entry(key, lit(1))),
        )
        .filter(
            when(is_readable & has_keys("filled"), size("features") > 0).otherwise(
                is_first_part
            )
        )
        .withColumn("features", when(is_readable, col("features")))
        .transform(computed_once, id_field=when(is_readable, id_field))
    )


def _count_entry(key: Column, count: Column) -> Column:
    return named_struct(lit("key"), key, lit("n"), count)


def resolve_ids(layers: DataFrame) -> DataFrame:
    """Extract `features` and raw_ids, adding the file's id_field, commonest_length, will_pad and any `problem`.

    An empty or unreadable file yields a single row.
    """

    def extract_raw_id(feature: Column) -> Column:
        def get_property(name: Column) -> Column:
            return unquote_numbers(try_element_at(feature.properties, name))

        composite_id = join_precinct_id(
            get_property(lit("ward")), get_property(lit("precinct"))
        )
        return when(expr("id_field = 'ward+precinct'"), composite_id).otherwise(
            get_property(col("id_field"))
        )

    def count_ids_of_length(length: Column) -> Column:
        return _count_entry(
            length, size("lengths") - size(array_remove("lengths", length))
        )

    # Count ids by length. Non-numeric ids are also counted under the sentinel key -1.
    non_numeric_count = size("raw_ids") - size(
        F.filter("raw_ids", lambda raw_id: is_digits(raw_id))
    )
    length_counts = transform(array_distinct("lengths"), count_ids_of_length)
    id_counts = array_append(length_counts, _count_entry(lit(-1), non_numeric_count))
    mode_length_sql = "array_min(transform(filter(tallies, t -> t.key >= 0), t -> struct(-t.n, t.key))).key"
    will_pad_sql = f"forall(tallies, t -> t.key >= 0 or t.n = 0) and commonest_length <=> {ID_DIGITS - 1}"
    problem = when(isnull("features"), "unreadable").when(
        isnull("id_field"), "no_id_field"
    )
    return (
        computed_once(
            _with_id_field(layers), raw_ids=transform("features", extract_raw_id)
        )
        .transform(computed_once, lengths=array_compact(transform("raw_ids", F.length)))
        .transform(_with_file_counts, id_counts)
        .transform(computed_once, commonest_length=expr(mode_length_sql))
        .transform(computed_once, will_pad=expr(will_pad_sql), problem=problem)
        .drop("lengths", "tallies", "lines_before")
    )


def explode_features(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode `resolve_ids` output to one row per feature: feature_position, raw_id, properties and geometry."""
    explode_fn = posexplode_outer if keep_empty_files else posexplode
    exploded = files.select(
        "*", explode_fn(arrays_zip("features", "raw_ids")).alias("index", "feature")
    )
    return exploded.selectExpr(
        "* except (features, features_before, raw_ids, index, feature)",
        "int(features_before) + index + 1 as feature_position",
        "feature.raw_ids as raw_id",
        "feature.features.*",
    )


def extract_identified_features(layers: DataFrame) -> DataFrame:
    """Return the features from readable files that have an id field."""
    return explode_features(resolve_ids(layers).filter("problem is null"))


def with_shapes(features: DataFrame, drop_heights: bool = False) -> DataFrame:
    """Replace geometry with raw `polygons`, a validated `shape`, is_multi, and shape_problem if it is invalid.

    A point with a Z coordinate invalidates its shape unless `drop_heights` truncates it to X and Y.
    raised_points counts these points.

    Parsing coordinates is the expensive step, and one file may hold an entire vintage, so features are
    first repartitioned across tasks in batches.
    """
    repartitioned = fan_out(
        features, "file_path", expr(f"feature_position div {_FEATURES_PER_BATCH}")
    )
    parsed = computed_once(repartitioned, parts=read_json("geometry", _GEOMETRY_SCHEMA))
    geometry_type = col("parts.type")
    coordinates = ltrim("parts.coordinates", lit(NUMBER_MARKER))
    with_positions = computed_once(
        parsed, positions=geojson_positions(geometry_type, coordinates)
    )
    with_polygons = computed_once(
        with_positions, polygons=polygons_from_positions("positions", drop_heights)
    )
    problem = (
        when(isnull("geometry"), "no_geometry")
        .when(isnull(geometry_type) | ~geometry_type.isin(GEOJSON_TYPES), "wrong_type")
        .when(isnull("shape"), "bad_ring")
    )
    return (
        computed_once(with_polygons, shape=valid_shape_or_null(col("polygons")))
        .withColumns(
            {"is_multi": geometry_type == "MultiPolygon", "shape_problem": problem}
        )
        .withColumn(
            "raised_points",
            array_size(F.filter(flatten_points("positions"), lambda p: size(p) > 2)),
        )
        .drop("geometry", "parts", "positions")
    )


def drop_z_coordinates(layers: DataFrame) -> DataFrame:
    """Return each feature's 2D WKT geometry, point_count and number of points whose Z coordinate was dropped.

    All three are null if the feature has no valid shape even after dropping Z coordinates.
    """
    shapes_2d = with_shapes(explode_features(resolve_ids(layers)), drop_heights=True)
    return shapes_2d.select(
        *FEATURE_KEY,
        "valid_from_year",
        shape_to_wkt("shape", col("is_multi")).alias("geometry_wkt"),
        point_count("shape").alias("point_count"),
        when(isnotnull("shape"), col("raised_points")).alias("flattened_points"),
    )


def property_text(properties: Column | str) -> Column:
    """Format properties as `name=value; ...` sorted by name, or return null if there are none."""
    pairs = transform(
        sort_array(map_entries(properties)),
        lambda entry: concat(
            entry.key, lit("="), coalesce(unquote_numbers(entry.value), lit("null"))
        ),
    )
    return when(size(properties) > 0, array_join(pairs, "; "))


def profile_layers(layers: DataFrame) -> DataFrame:
    """Return each file's GeoJSON type, feature count and first feature's properties."""
    first_feature = when(_feature_offset(layers) == 0, get("features", 0))
    aggregations = {
        "geojson_type": F.max("geojson_type"),
        "feature_count": F.sum(size("features")),
        "first_properties": F.max(
            property_text(_parse_feature(first_feature).properties)
        ),
    }
    is_readable = bool_and(isnotnull("features"))
    by_file = parse_layers(layers).groupBy("file_path")
    return by_file.agg(
        *[when(is_readable, value).alias(name) for name, value in aggregations.items()]
    )


def id_problem(id_column: str) -> Column:
    """Return `empty` for a null or empty id, `zero` for an all-zero id, and null otherwise."""
    return expr(
        f"case coalesce({id_column}, '') when '' then 'empty' when '{ZERO_ID}' then 'zero' end"
    )


def audit_keys(layers: DataFrame) -> DataFrame:
    """Return one row per file with its counts of duplicate, empty and all-zero ids."""
    file_columns = ["file_path", "problem", "id_field"]
    id_counts = (
        explode_features(resolve_ids(layers), keep_empty_files=True)
        .groupBy(*file_columns, "raw_id")
        .agg(F.count("feature_position").alias("features"))
        .withColumn("id_problem", id_problem("raw_id"))
    )
    metrics = {
        "duplicate_ids": "count_if(features > 1)",
        "duplicate_features": "sum(if(features > 1, features, 0))",
        "empty_ids": "sum(if(id_problem = 'empty', features, 0))",
        "zero_ids": "sum(if(id_problem = 'zero', features, 0))",
    }
    return (
        id_counts.groupBy(*file_columns)
        .agg(
            expr("if(problem = 'unreadable', null, sum(features))").alias(
                "feature_count"
            ),
            *[
                expr(f"if(problem is null, {sql}, null)").alias(name)
                for name, sql in metrics.items()
            ],
        )
        .withColumn("status", coalesce("problem", lit("audited")))
        .select("file_path", "status", "id_field", "feature_count", *metrics)
    )


def count_id_lengths(layers: DataFrame) -> DataFrame:
    """Count each file's raw ids by length and report whether the load will pad them."""
    return (
        extract_identified_features(layers)
        .groupBy(
            "file_path",
            F.length("raw_id").alias("id_length"),
            "commonest_length",
            "will_pad",
        )
        .count()
        .selectExpr(
            "file_path",
            "id_length",
            "count as feature_count",
            "coalesce(id_length = commonest_length, false) as is_commonest",
            "will_pad",
        )
    )


def duplicate_ids(features: DataFrame) -> DataFrame:
    """Find duplicate raw ids in each vintage, within or across its files."""
    file_id_counts = features.groupBy("valid_from_year", "raw_id", "file_path").agg(
        F.count("*").alias("features"), F.min("feature_position").alias("position")
    )
    return (
        file_id_counts.groupBy("valid_from_year", "raw_id")
        .agg(
            F.sum("features").alias("feature_count"),
            F.count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
            min_by("position", "file_path").alias("first_position"),
        )
        .filter("feature_count > 1")
    )


def duplicate_features(
    features: DataFrame, ids_per_file: int | None = None
) -> DataFrame:
    """Return all features sharing a raw id within a file, including the first, with the id's feature_count.

    If `ids_per_file` is set, keep only that many of each file's most frequent ids, ranked in id_rank.
    """
    key_columns = ["file_path", "raw_id"]
    features = stored(
        features.select(*FEATURE_KEY, "raw_id", "properties"), "feature-ids"
    )
    duplicates = (
        features.groupBy(*key_columns)
        .agg(F.count("*").alias("feature_count"))
        .filter("feature_count > 1")
    )
    if ids_per_file is not None:
        rank_order = [desc("feature_count"), asc_nulls_last("raw_id")]
        duplicates = top_n_per_group(
            duplicates, ["file_path"], rank_order, ids_per_file, "id_rank"
        )
    return lookup(features, duplicates, key_columns, "inner")


def find_invalid_ids(features: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find delivered features and stored boundaries whose id is empty or all zeros."""
    layer_rows = features.withColumns(
        {"origin": lit("layer"), "problem": id_problem("raw_id")}
    )
    stored_rows = boundaries.withColumns(
        {"origin": lit("stored"), "problem": id_problem("precinct_id")}
    )
    return (
        layer_rows.unionByName(stored_rows, allowMissingColumns=True)
        .select(
            "origin", *FEATURE_KEY, "precinct_geometry_id", "valid_from_year", "problem"
        )
        .filter("problem is not null")
    )


def audit_shapes(layers: DataFrame) -> DataFrame:
    """Return the features with invalid geometry, each with the first problem detected."""
    is_out_of_range = exists(
        flatten_points("shape"), lambda p: (F.abs(p.x) > 180) | (F.abs(p.y) > 90)
    )
    geometry_problem = when(is_out_of_range, "out_of_range").when(
        crosses_itself("shape"), "self_crossing"
    )
    shapes = with_shapes(explode_features(resolve_ids(layers))).select(
        *FEATURE_KEY, "shape", "shape_problem"
    )
    audited = computed_once(shapes, problem=coalesce("shape_problem", geometry_problem))
    return audited.filter("problem is not null").select(*FEATURE_KEY, "problem")
