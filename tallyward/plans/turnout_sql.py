"""DuckDB SQL reference queries for the turnout reports."""

from tallyward.plans.common_sql import (
    BORDERS,
    ELECTIONS,
    TURNOUTS,
    VOTE_ROWS,
    effective_boundary_sql,
    parse_date_sql,
)

_TURNOUTS_WITH_BOUNDARY = f"""{TURNOUTS},
placed as (
    select t.*, {effective_boundary_sql("t.precinct_id", "y.year")} as precinct_geometry_id
    from turnouts t join election_years y using (election_id))"""

TURNOUT_ROLLUP = f"""
with {TURNOUTS}
select election_id, area_level, if(area_level = 'ward', ward, null) as ward, count(*) as precinct_count,
       sum(registered)::bigint as registered, sum(ballots)::bigint as ballots,
       sum(ballots) / sum(registered) as turnout
from turnouts, (values ('ward'), ('election')) as levels(area_level)
group by all"""

BALLOT_ROLLOFF = f"""
with {VOTE_ROWS}, {TURNOUTS},
precincts as (select election_id, contest_id, precinct_id, sum(option_votes) as votes from vote_rows
              group by all)
select election_id, contest_id, count(*) as precinct_count, sum(ballots)::bigint as ballots,
       sum(votes)::bigint as votes, (sum(ballots) - sum(votes)) / sum(ballots) as rolloff
from precincts join voters using (election_id, precinct_id)
where ballots > 0
group by all"""

TURNOUT_CHANGE = f"""
with {TURNOUTS},
days as (select election_id, max({parse_date_sql("election_date")}) as election_day from election_results
         group by all)
select precinct_id, election_id, election_day, turnout, lag(election_id) over history as previous_election_id,
       turnout - lag(turnout) over history as turnout_change, avg(turnout) over history as moving_turnout
from turnouts join days using (election_id)
where election_day is not null
window history as (partition by precinct_id order by election_day, election_id rows 2 preceding)"""

PRIMARY_BALLOT_SPLIT = f"""
with {ELECTIONS},
parties as (
    select {parse_date_sql("e.election_date")} as election_day, precinct_id,
           substr(label, instr(label, 'Primary - ') + 10) as party, sum(option_votes)::bigint as ballots
    from election_results join elections e on election_key = election_id::varchar
    where option_name = 'ballots' and precinct_id is not null and contains(label, 'Primary - ')
      and election_day is not null
    group by all)
select *, if(sum(ballots) over polls > 0, ballots / sum(ballots) over polls, null) as party_share
from parties window polls as (partition by election_day, precinct_id)"""

TURNOUT_MAP_CLASSES = f"""
with {_TURNOUTS_WITH_BOUNDARY}
select election_id, precinct_id, turnout,
       (1 + 5 * (rank() over (partition by election_id order by turnout) - 1)
            // count(*) over (partition by election_id))::int as map_class,
       precinct_geometry_id
from placed"""

TURNOUT_SPATIAL_AUTOCORRELATION = f"""
with {_TURNOUTS_WITH_BOUNDARY}, {BORDERS},
units as (
    select *, turnout - avg(turnout) over (partition by election_id) as z
    from placed where precinct_geometry_id in (select id from rings)),
links as (
    select a.election_id, count(*) as links, sum(a.z * b.z) as products
    from borders
    join units a on a.precinct_geometry_id = geometry_id_a
    join units b on b.precinct_geometry_id = geometry_id_b and b.election_id = a.election_id
    group by all)
select election_id, count(*) as precinct_count, coalesce(links, 0) as link_count,
       if(count(distinct turnout) > 1, count(*) / links * products / sum(z * z), null) as morans_i
from units left join links using (election_id)
group by election_id, links, products"""

TURNOUT_HOT_SPOTS = f"""
with {_TURNOUTS_WITH_BOUNDARY}, {BORDERS},
units as (
    select *, (turnout - avg(turnout) over election) / stddev_pop(turnout) over election as z
    from placed where precinct_geometry_id in (select id from rings)
    window election as (partition by election_id)
    qualify min(turnout) over election < max(turnout) over election),
sides as (select geometry_id_a as here, geometry_id_b as there from borders
          union all select geometry_id_b, geometry_id_a from borders)
select a.election_id, a.precinct_id, a.turnout, count(*) as neighbour_count,
       avg(b.turnout) as neighbour_turnout, a.z * avg(b.z) as local_i,
       case when a.z > 0 and avg(b.z) > 0 then 'hot_spot' when a.z > 0 then 'high_outlier'
            when avg(b.z) > 0 then 'low_outlier' else 'cold_spot' end as pattern
from sides
join units a on a.precinct_geometry_id = here
join units b on b.precinct_geometry_id = there and b.election_id = a.election_id
group by a.election_id, a.precinct_id, a.turnout, a.z
having abs(local_i) > 1.5"""
