"""DuckDB reference queries for the CSV exports and the tile index."""

from tallyward.plans.common_sql import SEGMENTS, VOTE_ROWS, escape_csv_sql

_PERCENT = (
    "if(isnan(option_percent), 'NaN', option_percent::varchar::decimal(38, 2)::varchar)"
)

EXPORT_CONTEST_FILES = f"""
with {VOTE_ROWS},
latest as (
    select * from vote_rows where precinct_id is not null
    qualify result_id = max(result_id) over (partition by election_id, contest_id, precinct_id, option_name)),
options as (select distinct election_id, contest_id, option_name from latest),
precincts as (
    select election_id, contest_id, precinct_id,
           arg_max({escape_csv_sql("ward")} || ',' || {escape_csv_sql("precinct")} || ',' || total_votes, result_id)
               as opening
    from latest group by election_id, contest_id, precinct_id)
select election_id, contest_id, 0::bigint as line_no,
       'ward,precinct,total,'
           || string_agg({escape_csv_sql("option_name")} || ',' || {escape_csv_sql("(option_name || ' Percent')")}, ','
                         order by option_name)
           || ',precinct_id' as line_text
from options group by election_id, contest_id
union all
select election_id, contest_id, row_number() over (partition by election_id, contest_id order by precinct_id),
       opening || ','
           || string_agg(concat(option_votes, ',', {_PERCENT}), ',' order by option_name)
           || ',' || {escape_csv_sql("precinct_id")}
from precincts join options using (election_id, contest_id)
left join latest using (election_id, contest_id, precinct_id, option_name)
group by election_id, contest_id, precinct_id, opening"""

BOUNDARY_TILE_INDEX = f"""
with {SEGMENTS},
corners as (
    select id, valid_from_year, zoom,
           floor(2 ** zoom * (min(a[1]) + 180) / 360)::int as west,
           floor(2 ** zoom * (max(a[1]) + 180) / 360)::int as east,
           floor(2 ** zoom * (1 - asinh(tan(radians(max(a[2])))) / pi()) / 2)::int as north,
           floor(2 ** zoom * (1 - asinh(tan(radians(min(a[2])))) / pi()) / 2)::int as south
    from segments, (values (10), (12), (14)) as zooms(zoom)
    group by id, valid_from_year, zoom
    having max(abs(a[1])) < 180 and max(abs(a[2])) < 85)
select zoom, x::int as tile_x, y::int as tile_y, id as precinct_geometry_id, valid_from_year
from corners, generate_series(west, east) as xs(x), generate_series(north, south) as ys(y)"""
