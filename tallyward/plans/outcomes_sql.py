"""DuckDB reference queries for the election outcome reports."""

from tallyward.plans.common_sql import PRECINCT_VOTES, VOTE_ROWS, parse_date_sql

_OPTIONS = """
options as (
    select election_id, contest_id, option_name, sum(option_votes)::bigint as votes, max(year) as year
    from vote_rows group by all),
contests as (
    select election_id, contest_id, max(year) as year, sum(votes) as contest_votes,
           list(option_name order by votes desc, option_name) as names,
           list(votes order by votes desc) as tallies
    from options group by all)"""

CONTEST_STANDINGS = f"""
with {VOTE_ROWS}, {_OPTIONS}
select election_id, contest_id, option_name, votes,
       if(contest_votes > 0, votes / contest_votes, null) as vote_share,
       list_position(tallies, votes)::int as place, votes > 0 and votes > coalesce(tallies[2], 0) as is_winner
from options join contests using (election_id, contest_id)"""

PRECINCT_WINNERS = f"""
with {PRECINCT_VOTES},
tops as (
    select election_id, contest_id, precinct_id, arg_max(option_name, votes) as leader,
           max(votes) as top_votes,
           coalesce(max(votes, 2)[2], 0) as second_votes, sum(votes)::bigint as precinct_votes
    from precinct_options group by all)
select election_id, contest_id, precinct_id,
       if(top_votes > 0 and top_votes > second_votes, leader, null) as winner,
       top_votes, second_votes, precinct_votes,
       if(precinct_votes > 0, (top_votes - second_votes) / precinct_votes, null) as margin
from tops"""

WARD_VOTE_ROLLUP = f"""
with {VOTE_ROWS},
areas as (
    select election_id, contest_id, area_level, if(area_level = 'ward', ward, null) as ward, option_name,
           sum(option_votes)::bigint as votes, count(distinct precinct_id) as precinct_count
    from vote_rows, (values ('ward'), ('contest')) as levels(area_level)
    group by all)
select *, if(sum(votes) over area > 0, votes / sum(votes) over area, null) as vote_share
from areas window area as (partition by election_id, contest_id, area_level, ward)"""

REFERENDUM_OUTCOMES = f"""
with {VOTE_ROWS},
questions as (
    select *, lower(trim(option_name, ' ')) as side from vote_rows
    qualify bool_and(side in ('yes', 'no')) over (partition by election_id, contest_id)),
precincts as (
    select election_id, contest_id, precinct_id,
           sum(if(side = 'yes', option_votes, 0)) as ayes, sum(if(side = 'no', option_votes, 0)) as noes
    from questions group by all)
select election_id, contest_id, sum(ayes)::bigint as yes_votes, sum(noes)::bigint as no_votes,
       if(yes_votes + no_votes > 0, yes_votes / (yes_votes + no_votes), null) as yes_share,
       if(yes_votes > no_votes, 'passed', if(yes_votes < no_votes, 'failed', 'tied')) as outcome,
       count(precinct_id) filter (ayes > noes) as yes_precincts,
       count(precinct_id) filter (noes > ayes) as no_precincts
from precincts group by election_id, contest_id"""

CLOSEST_CONTESTS = f"""
with {VOTE_ROWS}, {_OPTIONS},
margins as (
    select year, election_id, contest_id, names[1] as leader, names[2] as runner_up,
           tallies[1] - tallies[2] as margin_votes, margin_votes / contest_votes as margin_share
    from contests where year is not null and len(names) > 1 and contest_votes > 0)
select year, row_number() over (partition by year order by margin_share, election_id, contest_id)::int
           as closeness_rank,
       * exclude (year)
from margins qualify closeness_rank <= 10"""

BELLWETHER_PRECINCTS = f"""
with {PRECINCT_VOTES}, {_OPTIONS},
verdicts as (
    select precinct_id, coalesce(max(votes) filter (option_name = names[1]), 0) as for_winner,
           for_winner > coalesce(max(votes) filter (option_name != names[1]), 0) as agreed,
           abs(for_winner / any_value(all_votes) - any_value(tallies[1] / contest_votes)) as gap
    from shares join contests using (election_id, contest_id)
    where tallies[1] > tallies[2]
    group by election_id, contest_id, precinct_id)
select precinct_id, count(*) as contest_count, count(*) filter (agreed) as agreed_count,
       agreed_count / contest_count as agreement_rate, avg(gap) as mean_share_gap
from verdicts group by precinct_id"""

RUNOFF_PAIRS = f"""
with {VOTE_ROWS}, {_OPTIONS},
dated as (
    select election_id, contest_id, max(contest_name) as name, max({parse_date_sql("election_date")}) as day,
           list(distinct option_name) as names, list(distinct precinct_id) as precincts
    from vote_rows group by election_id, contest_id),
finalists as (
    select f.election_id as first_election_id, f.contest_id as first_contest_id,
           r.election_id as runoff_election_id, r.contest_id as runoff_contest_id,
           a.option_name, a.votes as first_votes, b.votes as runoff_votes
    from dated f
    join dated r on r.name = f.name and year(r.day) = year(f.day) and r.day > f.day
    join options a on (a.election_id, a.contest_id) = (f.election_id, f.contest_id)
    join options b
        on (b.election_id, b.contest_id, b.option_name) = (r.election_id, r.contest_id, a.option_name)
    where len(f.names) >= 3 and len(r.names) = 2 and list_has_all(f.names, r.names)
      and list_has_any(f.precincts, r.precincts))
select *, runoff_votes > min(runoff_votes) over pair as won,
       runoff_votes > min(runoff_votes) over pair and first_votes < max(first_votes) over pair
           as came_from_behind
from finalists
window pair as (partition by first_election_id, first_contest_id, runoff_election_id, runoff_contest_id)"""

CANDIDATE_HISTORY = f"""
with {VOTE_ROWS},
runs as (
    select election_id, contest_id,
           regexp_replace(trim(lower(option_name), ' '), ' +', ' ', 'g') as candidate,
           sum(option_votes) as votes, min(year) as first_year, max(year) as last_year
    from vote_rows group by all),
judged as (
    select *, votes > 0 and not exists (
        from runs rival where (rival.election_id, rival.contest_id) = (own.election_id, own.contest_id)
                          and rival.candidate != own.candidate and rival.votes >= own.votes) as won
    from runs own)
select candidate, count(*) as contest_count, count(*) filter (won) as win_count, sum(votes)::bigint as votes,
       min(first_year) as first_year, max(last_year) as last_year
from judged where candidate not in ('', 'yes', 'no', 'write-in')
group by all"""

CANDIDATE_SWING = f"""
with {VOTE_ROWS},
runs as (
    select election_id, contest_id, contest_name, {parse_date_sql("election_date")} as election_day, precinct_id,
           option_name,
           sum(option_votes) as votes
    from vote_rows where precinct_id is not null and contest_name is not null and election_day is not null
    group by all),
shared as (
    select * exclude (votes), votes / sum(votes) over ballot as vote_share from runs
    window ballot as (partition by election_id, contest_id, contest_name, election_day, precinct_id)
    qualify sum(votes) over ballot > 0)
select *, lag(election_id) over career as previous_election_id, lag(vote_share) over career as previous_share,
       vote_share - lag(vote_share) over career as swing
from shared
window career as (partition by precinct_id, contest_name, option_name
                  order by election_day, election_id, contest_id)
qualify previous_election_id is not null"""
