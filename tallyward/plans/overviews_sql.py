"""DuckDB reference queries for the exact (non-approximate) summary reports."""

from tallyward.plans.common_sql import SEGMENTS, effective_boundary_sql

ELECTION_SUMMARY = """
select year, election_date, count(distinct contest_id) as contest_count,
       count(distinct precinct_id) as precinct_count
from election_results group by all order by year"""

CONTEST_SUMMARY = """
select contest_id, contest_name, year, election_date,
       count(distinct precinct_id) as precinct_count, sum(total_votes)::bigint as total_votes
from election_results group by all order by year, contest_id"""

MAPPING_DATA = """
select year, contest_id, contest_name, precinct_id, ward, precinct, option_name,
       sum(option_votes)::bigint as total_option_votes, sum(total_votes)::bigint as precinct_total_votes
from election_results group by all order by year, contest_id, precinct_id, option_name"""

RESULTS_LOAD_STATS = """
select count(distinct election_id) as elections, count(distinct contest_id) as contests, count(*) as records
from election_results"""

RESULTS_WITH_GEOMETRY = f"""
with placed as (select *, {effective_boundary_sql("m.precinct_id", "m.year")} as precinct_geometry_id
                from ({MAPPING_DATA}) m)
select placed.*, valid_from_year, geometry_wkt
from placed left join precinct_geometries using (precinct_geometry_id)"""

RESULTS_BOUNDARY_COVERAGE = f"""
with placed as (select *, {effective_boundary_sql("r.precinct_id", "r.year")} as boundary from election_results r),
years as (
    select year, count(distinct precinct_id) as result_precincts,
           count(distinct precinct_id) filter (boundary is not null) as mapped_precincts,
           coalesce(sum(option_votes)
                        filter (boundary is null and option_name not in ('registered', 'ballots')), 0)::bigint
               as unmapped_votes
    from placed group by all)
select *, (select count(distinct precinct_id) from precinct_geometries g
           where y.year between valid_from_year and coalesce(valid_to_year, y.year)
             and not exists (from election_results r where r.year = y.year and r.precinct_id = g.precinct_id))
          as unused_boundaries
from years y"""

UNMAPPED_PRECINCTS = f"""
with {SEGMENTS},
places as (
    select year, precinct_id,
           sum(if(option_name in ('registered', 'ballots'), 0, option_votes))::bigint as votes
    from election_results where precinct_id is not null group by all),
placed as (select *, {effective_boundary_sql("p.precinct_id", "p.year")} as in_force from places p),
unmapped as (
    select *, (select max(precinct_geometry_id) from precinct_geometries g
               where ltrim(g.precinct_id, '0') = ltrim(p.precinct_id, '0')
                 and year between valid_from_year and coalesce(valid_to_year, year)) as likely_geometry_id
    from placed p where in_force is null or in_force not in (select id from rings))
select year, precinct_id, votes,
       case when year is null then 'no_year'
            when in_force is not null then 'no_shape'
            when likely_geometry_id is not null then 'leading_zeros'
            when precinct_id in (select precinct_id from precinct_geometries) then 'other_years'
            else 'unknown_id' end as cause,
       coalesce(in_force, likely_geometry_id) as likely_geometry_id
from unmapped"""
