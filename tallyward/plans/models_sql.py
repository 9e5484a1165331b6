"""DuckDB reference query for option correlations."""

from tallyward.plans.common_sql import PRECINCT_VOTES

OPTION_CORRELATIONS = f"""
with {PRECINCT_VOTES}
select election_id, a.contest_id as contest_a, a.option_name as option_a, b.contest_id as contest_b,
       b.option_name as option_b, count(*) as precinct_count, corr(a.vote_share, b.vote_share) as correlation
from shares a join shares b using (election_id, precinct_id)
where a.contest_id < b.contest_id
group by all
having count(*) >= 20 and min(a.vote_share) < max(a.vote_share) and min(b.vote_share) < max(b.vote_share)"""
