"""Test exported files by reading them as downstream consumers would."""

import gzip
import json
import math
import struct
from collections import defaultdict
from pathlib import Path

import pytest

from tallyward.functions.vector_tile import EXTENT
from tallyward.operators.publishing import tiles
from tallyward.sources.archive import Archive
from tallyward.sources.text_files import PLAIN_BYTES_SETTING
from tests.support.archives import group_rows, read
from tests.support.geometry import BoundaryMap, box, wkt
from tests.support.results import (
    get_latest_year,
    margin,
    result_rows,
    group_rows_by_precinct,
    get_sole_winner,
    tally_votes,
    compute_turnouts,
)


def read_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("[!._]*")
        if path.is_file()
    }


@pytest.fixture
def strip(build):
    """Archive of seven adjacent precincts in a row, with synthetic candidates."""
    names = ['Ann "Nan" Lee', "Bo, Jr.", "registered", "ballots"]
    votes = [
        (5, 11, f"0100{n}", name, count)
        for n in range(7)
        for name, count in zip(names, (n, 3, 20, 10))
    ]
    shapes = [
        wkt(
            [box(n / 100, 0.001, 0.01, 0.02), box(n / 100 + 0.002, 0.005, 0.004, 0.004)]
        )
        for n in range(7)
    ]
    return build(
        election_results=result_rows(*votes),
        precinct_geometries=[
            (n, f"0100{n}", 2020, None, shape) for n, shape in enumerate(shapes)
        ],
    )


@pytest.fixture
def pack(spark):
    """Yield a callable that forces subsequent map exports to use the large-map code path."""
    yield lambda: spark.conf.set(PLAIN_BYTES_SETTING, "0")
    spark.conf.unset(PLAIN_BYTES_SETTING)


def read_varint(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            return value
    return None


def packed(data):
    stream = iter(data)
    return list(iter(lambda: read_varint(stream), None))


def message(data):
    """Decode a protobuf message into lists of values keyed by field number."""
    fields, stream = defaultdict(list), iter(data)
    while tag := read_varint(stream):
        get_length = {1: lambda: 8, 2: lambda: read_varint(stream)}.get(tag & 7)
        fields[tag >> 3].append(
            bytes(next(stream) for _ in range(get_length()))
            if get_length
            else read_varint(stream)
        )
    return fields


def decode_rings(data):
    stream, rings, x, y = iter(packed(data)), [], 0, 0
    for command in stream:
        if command & 7 == 7:
            rings[-1].append(rings[-1][0])
            continue
        if command & 7 == 1:
            rings.append([])
        for _ in range(command >> 3):
            x, y = (
                coord + (delta >> 1 ^ -(delta & 1))
                for coord, delta in zip((x, y), stream)
            )
            rings[-1].append((x, y))
    return rings


def decode_tile_features(data):
    """Yield the layer name, properties and rings of each feature in a vector tile."""
    for layer in map(message, message(data)[3]):
        assert (layer[15], layer[5]) == ([2], [EXTENT])
        values = [
            value[1][0].decode() if value[1] else struct.unpack("<d", value[3][0])[0]
            for value in map(message, layer[4])
        ]
        for feature in map(message, layer[2]):
            tags = packed(feature[2][0])
            properties = {
                layer[3][key].decode(): values[value]
                for key, value in zip(tags[::2], tags[1::2])
            }
            yield layer[1][0].decode(), properties, decode_rings(feature[4][0])


def test_vector_tiles_include_turnout_and_winners_for_every_mapped_precinct(
    spark, archive
):
    boundary_map = BoundaryMap(archive)
    turnouts = compute_turnouts(archive)
    expected = {}
    for election, rows in group_rows(
        read(archive, "election_results"), lambda row: row["election_id"]
    ).items():
        year = get_latest_year(rows)
        for precinct_id in {row["precinct_id"] for row in rows}:
            if boundary_map.shape_in_force(precinct_id, year):
                expected[election, precinct_id] = {
                    "turnout": turnouts[election].get(precinct_id)
                }
    for (election, contest, precinct_id), rows in group_rows_by_precinct(
        archive
    ).items():
        if properties := expected.get((election, precinct_id)):
            properties[f"winner_{contest}"] = get_sole_winner(tally_votes(rows))
            properties[f"margin_{contest}"] = margin(tally_votes(rows))

    source = Archive(spark, archive)
    actual = {
        (tile.election_id, properties.pop("precinct_id")): properties
        for tile in tiles.TilePyramid.of(
            source.results(), source.boundaries(), zooms=[11]
        )
        .tiles()
        .collect()
        for _, properties, _ in decode_tile_features(tile.tile_data)
    }
    assert actual.keys() == expected.keys()
    for key, properties in expected.items():
        non_null_properties = {
            name: value for name, value in properties.items() if value is not None
        }
        assert actual[key] == pytest.approx(non_null_properties, abs=0.00051)


def test_dense_tile_preserves_layer_and_features(spark, strip):
    pyramid = tiles.TilePyramid.of(
        Archive(spark, strip).results(), Archive(spark, strip).boundaries(), zooms=[8]
    )
    regular_features, dense_features = (
        sorted(decode_tile_features(pyramid.tiles(size).first().tile_data), key=str)
        for size in (100, 2)
    )
    assert (
        dense_features == regular_features
        and [name for name, _, _ in dense_features] == ["precincts"] * 7
    )


def test_distant_exclave_and_long_diagonal_yield_only_intersecting_tiles(spark, build):
    exclave = wkt([box(-87.6, 41.8, 0.001, 0.001)], [box(0.01, 0.01, 0.001, 0.001)])
    diagonal = wkt([[(1, 1), (11, 11), (11, 11.001), (1, 1)]])
    archive = build(
        precinct_geometries=[
            (1, "a", 2020, None, exclave),
            (2, "b", 2020, None, diagonal),
        ]
    )
    clipped_df = tiles.clip_to_tiles(Archive(spark, archive).boundaries(), [13])
    tile_counts = dict(clipped_df.groupBy("precinct_geometry_id").count().collect())
    # The diagonal's bounding box spans 228 by 229 tiles.
    assert tile_counts[1] == 2 and 228 + 229 - 1 <= tile_counts[2] < 500
