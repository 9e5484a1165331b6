"""Shared SQL fragments for the `*_sql` modules, which define each job's expected output in DuckDB SQL.

The jobs never run this SQL. Tests run it over views named after the archive's tables and compare the results
with each job's output.
"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses an M/D/YYYY or M/D/YY string as a date."""
    return f"""case when regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})')
        then try_strptime(regexp_replace({expr}, '/([0-9]{{2}})$', '/20\\1'), '%m/%d/%Y')::date end"""


def parse_integer_sql(expr: str, max_digits: int) -> str:
    """Return SQL that casts a string of up to `max_digits` digits to bigint; other values become null."""
    return f"try_cast(regexp_extract({expr}, '^[0-9]{{1,{max_digits}}}$') as bigint)"


def zero_pad_sql(expr: str, width: int) -> str:
    return f"lpad({expr}, greatest(length({expr}), {width})::int, '0')"


def escape_csv_sql(expr: str) -> str:
    quoted = f"""'"' || replace({expr}, '"', '""') || '"'"""
    return (
        f"""if(regexp_matches({expr}, '[,"\\r\\n]'), {quoted}, coalesce({expr}, ''))"""
    )


ELECTIONS = f"""
entries as (select election_key, if(json_valid(entry_json), entry_json, '{{}}') as entry
            from election_catalog),
elections as (
    select election_key, {parse_integer_sql("(entry ->> 'year')", 9)}::int as year,
           entry ->> 'date' as election_date, entry ->> 'label' as label
    from entries),
races as (
    select election_key, race.key as race_key, race.value ->> '$' as race_name
    from entries, json_each(entry, '$.races') as race
    where json_type(entry, '$.races') = 'OBJECT')"""

VOTE_ROWS = """
vote_rows as (select * from election_results where option_name not in ('registered', 'ballots'))"""

PRECINCT_VOTES = f"""{VOTE_ROWS},
precinct_options as (
    select election_id, contest_id, precinct_id, option_name, sum(option_votes)::bigint as votes,
           sum(sum(option_votes)) over (partition by election_id, contest_id, precinct_id)::bigint
               as all_votes
    from vote_rows where precinct_id is not null
    group by election_id, contest_id, precinct_id, option_name),
shares as (select *, votes / all_votes as vote_share from precinct_options where all_votes > 0)"""

TURNOUTS = """
voters as (
    select election_id, precinct_id, max(ward) as ward,
           sum(option_votes) filter (option_name = 'registered')::bigint as registered,
           sum(option_votes) filter (option_name = 'ballots')::bigint as ballots
    from election_results
    where precinct_id is not null and option_name in ('registered', 'ballots')
    group by all),
turnouts as (select *, ballots / registered as turnout from voters
             where registered > 0 and ballots is not null),
election_years as (select election_id, max(year) as year from election_results group by all)"""


def effective_boundary_sql(precinct_id: str, year: str) -> str:
    """Return a correlated subquery for the precinct_geometry_id effective in the given year."""
    return f"""(
        select max(g.precinct_geometry_id) from precinct_geometries g
        where g.precinct_id = {precinct_id}
          and {year} between g.valid_from_year and coalesce(g.valid_to_year, {year}))"""


_POINT_PATTERN = r"-?[0-9.eE+-]+ -?[0-9.eE+-]+"
_POLYGON_PATTERN = rf"\(\({_POINT_PATTERN}(, {_POINT_PATTERN})*\)(, \({_POINT_PATTERN}(, {_POINT_PATTERN})*\))*\)"

# Only supports conventionally formatted WKT: upper case, with one space after each comma.
SEGMENTS = rf"""
polygon_texts as (
    select precinct_geometry_id as id, valid_from_year, polygon_no, polygon
    from precinct_geometries, unnest(split(geometry_wkt, ')), ((')) with ordinality as p(polygon, polygon_no)
    where regexp_full_match(geometry_wkt, 'POLYGON {_POLYGON_PATTERN}|MULTIPOLYGON \({_POLYGON_PATTERN}(, {_POLYGON_PATTERN})*\)')),
any_rings as (
    select id, valid_from_year, polygon_no, ring_no,
           [split(xy, ' ')::double[] for xy in regexp_extract_all(ring, '{_POINT_PATTERN}')] as points
    from polygon_texts, unnest(split(polygon, '), (')) with ordinality as r(ring, ring_no)),
rings as (
    select * from any_rings
    qualify bool_and(len(points) >= 4 and points[1] = points[-1]) over (partition by id)),
segments as (
    select id, valid_from_year, polygon_no, ring_no, points[1] as origin,
           unnest(points[:-2]) as a, unnest(points[2:]) as b
    from rings)"""

BORDERS = f"""{SEGMENTS},
owned as (select distinct id, valid_from_year, least(a, b) as a, greatest(a, b) as b from segments
          where a != b),
borders as (
    select one.id as geometry_id_a, two.id as geometry_id_b, valid_from_year,
           count(*) as shared_segments, sum(list_distance(a, b)) as shared_length
    from owned one join owned two using (valid_from_year, a, b)
    where one.id < two.id
    group by all)"""
