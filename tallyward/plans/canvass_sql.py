"""DuckDB reference queries for the canvass checks."""

from tallyward.plans.common_sql import (
    PRECINCT_VOTES,
    TURNOUTS,
    VOTE_ROWS,
    parse_integer_sql,
    zero_pad_sql,
)
from tallyward.plans.result_loads_sql import REPAIR_STORED_RESULTS

RECONCILE_PRECINCT_TOTALS = f"""
with {VOTE_ROWS}, {TURNOUTS}
select election_id, contest_id, precinct_id, sum(option_votes)::bigint as option_sum,
       max(total_votes) as stated_total,
       count(*) > count(distinct option_name) as has_repeats, option_sum != stated_total as total_mismatch,
       bool_or(abs(option_percent - if(total_votes > 0, 100 * option_votes::double / total_votes, 0))
               > 0.00501) as percent_mismatch,
       coalesce(option_sum > max(ballots), false) as over_ballots
from vote_rows left join voters using (election_id, precinct_id)
where precinct_id is not null
group by election_id, contest_id, precinct_id
having has_repeats or total_mismatch or percent_mismatch or over_ballots"""

MISSING_OPTION_AUDIT = f"""
with {VOTE_ROWS},
latest as (
    select * from vote_rows where precinct_id is not null
    qualify result_id = max(result_id) over (partition by election_id, contest_id, precinct_id, option_name)),
precincts as (
    select election_id, contest_id, precinct_id, sum(option_votes) as votes, max(total_votes) as stated
    from latest group by all)
select election_id, contest_id, count(*) as precinct_count,
       count(*) filter (stated > votes) as short_precincts, sum(votes)::bigint as counted_votes,
       sum(stated - votes) filter (stated > votes)::bigint as unaccounted_votes
from precincts group by all having short_precincts > precinct_count / 2"""

PRECINCT_KEY_MISMATCHES = f"""
with numbered as (
    select *, {parse_integer_sql("ward", 9)}::varchar as w, {parse_integer_sql("precinct", 9)}::varchar as p
    from election_results),
expected as (select *, {zero_pad_sql("w", 2)} || {zero_pad_sql("p", 3)} as expected_id from numbered)
select election_id, ward, precinct, precinct_id, count(*) as result_rows, expected_id,
       case when coalesce(precinct_id, '') = '' then 'missing'
            when {zero_pad_sql("precinct_id", 5)} != expected_id then 'different'
            else 'lost_zero' end as problem
from expected where precinct_id != expected_id or regexp_full_match(coalesce(precinct_id, ''), '[0-9]{{0,4}}')
group by all"""

OUTLIER_PRECINCT_SHARES = f"""
with {PRECINCT_VOTES},
medians as (
    select election_id, contest_id, option_name, median(vote_share) as median_share
    from shares group by all having count(*) >= 10),
centred as (select * from shares join medians using (election_id, contest_id, option_name)),
spreads as (
    select election_id, contest_id, option_name, median(abs(vote_share - median_share)) as spread
    from centred group by all)
select election_id, contest_id, option_name, precinct_id, vote_share, median_share,
       0.6745 * (vote_share - median_share) / spread as robust_score
from centred join spreads using (election_id, contest_id, option_name)
where spread > 0 and abs(robust_score) > 3.5"""

AUDIT_PRECINCT_SAMPLE = f"""
with {VOTE_ROWS},
frame as (
    select election_id, precinct_id, max(ward) as ward,
           sha256('audit|' || election_id || '|' || precinct_id) as ticket
    from vote_rows where precinct_id is not null group by election_id, precinct_id)
select election_id, precinct_id, ward, count(*) over (partition by election_id, ward) as stratum_size,
       row_number() over (partition by election_id, ward order by ticket)::int as draw_order, ticket
from frame qualify draw_order <= ceil(stratum_size / 20)"""

DOUBLE_COUNTED_CONTESTS = f"""
with {VOTE_ROWS},
options as (
    select election_id, contest_id, option_name, sum(option_votes) as stored,
           sum(if(stays, option_votes, 0)) as repaired, count(*) - count(stays) as dropped
    from vote_rows
    left join (select result_id, true as stays from ({REPAIR_STORED_RESULTS})) using (result_id)
    group by all),
contests as (
    select election_id, contest_id, sum(dropped)::bigint as surplus_rows,
           sum(stored - repaired)::bigint as surplus_votes,
           if(max(stored) > greatest(max(stored, 2)[2], 0), arg_max(option_name, stored), null)
               as stored_winner,
           if(max(repaired) > greatest(max(repaired, 2)[2], 0), arg_max(option_name, repaired), null)
               as repaired_winner
    from options group by all)
select *, stored_winner is distinct from repaired_winner as changes_winner
from contests where surplus_rows > 0"""

MISSING_PRECINCT_RESULTS = f"""
with {VOTE_ROWS},
precincts as (select election_id, precinct_id, max(ward) as ward from election_results
              where precinct_id is not null and ward is not null group by all),
voted as (select distinct election_id, contest_id, precinct_id, true as has_result from vote_rows)
select election_id, contest_id, precinct_id, ward,
       count(has_result) over in_ward as reporting_precincts, count(*) over in_ward as ward_precincts
from precincts
join (select distinct election_id, contest_id from voted) using (election_id)
left join voted using (election_id, contest_id, precinct_id)
window in_ward as (partition by election_id, contest_id, ward)
qualify has_result is null and reporting_precincts > ward_precincts / 2"""

BALLOT_STYLES = f"""
with {VOTE_ROWS},
ballots as (select election_id, precinct_id, list_sort(list(distinct contest_id)) as contests
            from vote_rows where precinct_id is not null group by all)
select election_id, array_to_string(contests, ',') as contest_ids, len(contests) as contest_count,
       count(*) as precinct_count, min(precinct_id) as first_precinct_id
from ballots group by election_id, contests"""
