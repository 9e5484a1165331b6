"""DuckDB reference queries for each streaming job's output after all input has been processed."""

from tallyward.plans.common_sql import ELECTIONS, effective_boundary_sql
from tallyward.plans.deliveries_sql import DELIVERED

REPORTS = """
usable as (
    select distinct * replace (make_timestamp(epoch_us(reported_at)) as reported_at),
           epoch_us(received_at) - epoch_us(reported_at) as delay
    from precinct_reports where precinct_id is not null and reported_at is not null),
reports as (
    select * exclude (votes), time_bucket(interval 15 minutes, reported_at) as quarter_hour,
           lag(report_id) over history as previous_report_id, lead(reported_at) over history as superseded_at
    from usable
    window history as (partition by election_id, contest_id, precinct_id order by reported_at, report_id)),
latest as (select * from reports where superseded_at is null),
counts as (
    select report_id, entry.option_name, sum(entry.option_votes)::bigint as option_votes
    from usable, unnest(votes) as entries(entry)
    where entry.option_name is not null and entry.option_votes is not null
    group by all),
vote_counts as (select * from counts where option_name not in ('registered', 'ballots'))"""


def _sole_leader_sql(votes: str) -> str:
    return f"if(max({votes}) > greatest(max({votes}, 2)[2], 0), arg_max(option_name, {votes}), null)"


STREAM_CONTEST_FILES = (
    f"with {DELIVERED} select * exclude (modified_at, option_no) from delivered"
)

STREAM_LATEST_REPORTS = f"""
with {REPORTS}
select election_id, contest_id, precinct_id, option_name, option_votes, report_id, reported_at
from latest join counts using (report_id)"""

STREAM_LIVE_TOTALS = f"""
with {REPORTS},
standing as (select * from latest join vote_counts using (report_id)),
totals as (select election_id, contest_id, option_name, sum(option_votes)::bigint as votes from standing
           group by all),
contests as (
    select election_id, contest_id, sum(votes) as all_votes, {_sole_leader_sql("votes")} as leader from totals
    group by all),
reporting as (select election_id, contest_id, count(distinct precinct_id) as precincts from standing
              group by all)
select totals.*, if(all_votes > 0, votes / all_votes, null) as vote_share, precincts as precincts_reporting,
       option_name is not distinct from leader as is_leading
from totals join contests using (election_id, contest_id) join reporting using (election_id, contest_id)"""

STREAM_LIVE_MAP = f"""
with {REPORTS}, {ELECTIONS},
precincts as (
    select election_id, contest_id, precinct_id, {_sole_leader_sql("option_votes")} as leader,
           sum(option_votes)::bigint as precinct_votes
    from latest join vote_counts using (report_id) group by all)
select election_id, contest_id, precinct_id, race_name as contest_name,
       {effective_boundary_sql("p.precinct_id", "e.year")} as precinct_geometry_id, leader, precinct_votes
from precincts p
join elections e on e.election_key = election_id::varchar
left join races r on r.election_key = e.election_key and race_key = contest_id::varchar"""

STREAM_LEAD_CHANGES = f"""
with {REPORTS},
judgements as (select distinct election_id, contest_id, quarter_hour + interval 15 minutes as as_of
               from reports),
totals as (
    select election_id, contest_id, as_of, option_name, sum(option_votes)::bigint as votes
    from judgements join reports using (election_id, contest_id) left join vote_counts using (report_id)
    where reported_at < as_of and (superseded_at is null or superseded_at >= as_of)
    group by all),
leaders as (
    select election_id, contest_id, as_of, {_sole_leader_sql("votes")} as leader, max(votes) as top_votes
    from totals group by all)
select election_id, contest_id, as_of, leader,
       lag(leader) over (partition by election_id, contest_id order by as_of) as previous_leader,
       if(leader is null, null, top_votes) as leader_votes
from leaders qualify leader is distinct from previous_leader"""

STREAM_REPORT_CORRECTIONS = f"""
with {REPORTS},
sides as (
    select r.report_id, option_name, option_votes as was, 0 as now
    from reports r join counts c on c.report_id = r.previous_report_id
    union all
    select report_id, option_name, 0, option_votes from counts)
select report_id, option_name, election_id, contest_id, precinct_id, previous_report_id,
       sum(was)::bigint as previous_votes, sum(now)::bigint as option_votes
from sides join reports using (report_id)
where previous_report_id is not null
group by all having sum(now) < sum(was)"""

STREAM_REPORTING_WINDOWS = f"""
with {REPORTS}
select election_id, quarter_hour as window_start, count(*) as report_count,
       count(distinct precinct_id) as precinct_count,
       count(*) filter (delay > 600e6) as late_count, floor(max(delay) / 1e6)::bigint as max_delay_seconds
from reports group by all"""

STREAM_OVERVOTE_ALERTS = f"""
with {REPORTS},
cast_votes as (select report_id, sum(option_votes)::bigint as votes from vote_counts group by all),
vote_reports as (select * from reports join cast_votes using (report_id)),
turnout_reports as (select * from reports join counts using (report_id) where option_name = 'ballots')
select v.report_id as vote_report_id, t.report_id as turnout_report_id, election_id, v.contest_id,
       precinct_id,
       votes, option_votes as ballots
from vote_reports v join turnout_reports t using (election_id, precinct_id)
where v.report_id != t.report_id and abs(epoch_us(v.reported_at) - epoch_us(t.reported_at)) <= 600e6
  and votes > option_votes"""
