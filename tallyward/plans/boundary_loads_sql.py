"""DuckDB SQL reference queries for the boundary table rebuild and the turnout sheet audit."""

REBUILD_BOUNDARY_TABLE = """
select precinct_geometry_id, precinct_id, valid_from_year, valid_to_year, geometry_wkt
from precinct_geometries"""

TURNOUT_SHEET_AUDIT = r"""
with sheet as (select row_number() over () as row_no, * exclude (geometry_wkt) from turnout_sheet),
cells as (
    select *, try_cast(regexp_extract(trim(cell), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$')
                       as double) as number,
           try_cast(round(number) as int) as whole,
           column_name not in ('shape_leng', 'shape_area', 'turnout') as is_count
    from sheet unpivot include nulls (cell for column_name in (
        ward, precinct, registered_voters, ballots_cast, shape_leng, shape_area, turnout))),
counts as (
    select row_no, max(whole) filter (column_name = 'ballots_cast') as ballots,
           max(whole) filter (column_name = 'registered_voters' and whole > 0) as voters
    from cells group by all)
select ward_precinct, ward_preci, column_name, cell,
       case when cell is null or trim(cell) = '' then 'empty'
            when number is null then 'not_a_number'
            when is_count and whole is null then 'overflow'
            when is_count and whole != number then 'rounded'
            when column_name = 'ballots_cast' and ballots > voters then 'exceeds_voters'
            when column_name = 'turnout' and abs(number - ballots / voters * 100) > 0.00501 then 'mismatch'
       end as problem
from cells join counts using (row_no)
where problem is not null"""
