"""DuckDB reference queries for the contents of the results table after each type of load."""

from tallyward.plans.common_sql import ELECTIONS, escape_csv_sql
from tallyward.plans.deliveries_sql import DELIVERED, KEYED
from tallyward.plans.live_sql import REPORTS

_VALUE_COLUMNS = """year, election_date, election_id, contest_id, contest_name, precinct_id, ward, precinct,
       total_votes, option_name, option_votes, option_percent"""
_KEY_COLUMNS = "election_id, contest_id, precinct_id, option_name"
_LOAD_ROW_NUMBER = "row_number() over (order by election_id, contest_id, file_path, option_no, record_no)"
_MAX_RESULT_ID = "(select coalesce(max(result_id), 0) from election_results)"

KEY_CONTEST_FILES = f"""
with {KEYED},
layouts as (
    select file_path, if('precinct_id' in names, names, names || ['precinct_id']) as names
    from keyed where status = 'keyed'),
new_lines as (
    select file_path, record_no,
           [if(name = 'precinct_id', new_id, cells[i]) for name, i in names if name not in ('id', 'ID')]
               as new_cells
    from (select file_path, record_no, cells, new_id from keyed_records
          union all select file_path, 0, names, 'precinct_id' from layouts)
    join layouts using (file_path)),
new_texts as (
    select file_path,
           string_agg(array_to_string([{escape_csv_sql("cell")} for cell in new_cells], ',') || chr(10), ''
                      order by record_no) as keyed_text
    from new_lines group by file_path)
select file_path, status, keyed_text from keyed left join new_texts using (file_path)"""

LOAD_ELECTION_RESULTS = f"""
with {DELIVERED}
select {_LOAD_ROW_NUMBER} as result_id, {_VALUE_COLUMNS} from delivered"""

RESUME_RESULTS_LOAD = f"""
select election_id, count(*) as result_rows, count(distinct contest_id) as contest_count,
       sum(option_votes)::bigint as option_votes, min(result_id) as first_result_id,
       max(result_id) as last_result_id
from ({LOAD_ELECTION_RESULTS})
group by all"""

APPEND_NEW_CONTESTS = f"""
with {DELIVERED}
select result_id, {_VALUE_COLUMNS} from election_results
union all
select {_MAX_RESULT_ID} + {_LOAD_ROW_NUMBER}, {_VALUE_COLUMNS}
from delivered anti join election_results using (election_id, contest_id)"""

UPSERT_DELIVERED_RESULTS = f"""
with {DELIVERED},
stored_keys as (select {_KEY_COLUMNS}, min(result_id) as result_id from election_results group by all)
select result_id, {_VALUE_COLUMNS}, 'kept' as merge_action from election_results anti join newest using ({_KEY_COLUMNS})
union all
select result_id, {_VALUE_COLUMNS}, 'updated' from newest join stored_keys using ({_KEY_COLUMNS})
union all
select {_MAX_RESULT_ID} + row_number() over (order by {_KEY_COLUMNS}), {_VALUE_COLUMNS}, 'inserted'
from newest anti join stored_keys using ({_KEY_COLUMNS})"""

ARCHIVE_ELECTION_NIGHT = f"""
with {ELECTIONS}, {REPORTS},
summed as (
    select *, option_name not in ('registered', 'ballots') as is_vote,
           sum(if(option_name in ('registered', 'ballots'), 0, option_votes)) over report as total,
           max(option_votes) filter (option_name = 'registered') over report as registered,
           try_cast(regexp_extract(precinct_id, '^[0-9]{{5,18}}$') as bigint) as number
    from latest join counts using (report_id) anti join election_results using (election_id, contest_id)
    window report as (partition by report_id)
    qualify bool_and(try_cast(option_votes as int) is not null) over report)
select result_id, {_VALUE_COLUMNS} from election_results
union all
select {_MAX_RESULT_ID} + row_number() over (order by {_KEY_COLUMNS}), year, election_date, election_id, contest_id,
       race_name, precinct_id, (number // 1000)::varchar, (number % 1000)::varchar,
       if(is_vote, total, 0)::int, option_name, option_votes::int,
       case when is_vote and total > 0 then 100 * option_votes / total
            when option_name = 'ballots' and registered > 0 then 100 * option_votes / registered else 0 end
from summed join elections e on e.election_key = election_id::varchar
left join races r on r.election_key = e.election_key and race_key = contest_id::varchar
where try_cast(total as int) is not null"""

PUBLISH_LASTING_VIEWS = f"""
with staged as materialized (
    select 'before' as stage, {_VALUE_COLUMNS} from election_results
    union all
    select 'after', {_VALUE_COLUMNS} from ({UPSERT_DELIVERED_RESULTS}))
select stage, 'election_summary' as view_name, year, count(distinct [election_date]) as row_count,
       count(distinct (election_date, precinct_id)) filter (precinct_id is not null) as precincts,
       null::bigint as votes
from staged group by stage, year
union all
select stage, 'contest_summary', year, count(distinct (contest_id, contest_name, election_date)),
       count(distinct (contest_id, contest_name, election_date, precinct_id))
           filter (precinct_id is not null),
       sum(total_votes)::bigint
from staged group by stage, year
union all
select stage, 'mapping_data', year,
       count(distinct (contest_id, contest_name, precinct_id, ward, precinct, option_name)),
       count(distinct precinct_id), sum(option_votes)::bigint
from staged group by stage, year"""

REPAIR_STORED_RESULTS = f"""
with {ELECTIONS},
mended as (
    select r.* replace (
        if(regexp_full_match(precinct_id, '[0-9]{{4}}'), '0' || precinct_id, precinct_id) as precinct_id,
        coalesce(contest_name, race_name) as contest_name)
    from election_results r
    left join races on election_key = election_id::varchar and race_key = contest_id::varchar)
select result_id, {_VALUE_COLUMNS} from mended
qualify precinct_id is null or result_id = max(result_id) over (partition by {_KEY_COLUMNS})"""

NORMALIZE_RESULTS = """
select result_id,
       dense_rank() over (order by election_id, contest_id, year, election_date, contest_name) as contest_key,
       dense_rank() over (order by precinct_id, ward, precinct) as precinct_key,
       dense_rank() over (order by option_name) as option_key,
       total_votes, option_votes, option_percent
from election_results"""
