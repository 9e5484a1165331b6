"""DuckDB reference queries for the catalog jobs."""

from tallyward.plans.common_sql import ELECTIONS, parse_date_sql, parse_integer_sql

PATCH_ELECTION_CATALOG = f"""
with {ELECTIONS},
decisions as (
    select * from catalog_patches
    where race_key is not null and (patch_kind = 'drop' or patch_kind = 'set' and patch_text is not null)
    qualify patch_id = max(patch_id) over (partition by election_key, race_key)),
named as (
    select * from races anti join decisions using (election_key, race_key)
    union all
    select election_key, race_key, patch_text from decisions where patch_kind = 'set'),
prefixed as (
    select *, (select arg_max(patch_text, patch_id) from catalog_patches p
               where p.election_key = n.election_key and patch_kind = 'rotate'
                 and starts_with(race_name, patch_text)) as prefix
    from named n)
select election_key, year, election_date, label, race_key,
       coalesce(substr(race_name, length(prefix) + 2) || ' ' || prefix, race_name) as race_name
from elections left join prefixed using (election_key)"""

SKIPPED_CATALOG_PATCHES = """
select patch_id, election_key, patch_kind, race_key, patch_text,
       case when patch_kind not in ('drop', 'set', 'rotate') then 'unknown_kind'
            when patch_kind != 'rotate' and race_key is null then 'incomplete'
            when patch_kind != 'drop' and patch_text is null then 'incomplete'
            when election_key not in (select election_key from election_catalog) then 'unknown_election'
       end as reason
from catalog_patches
where reason is not null"""

CATALOG_SUMMARY = f"""
with {ELECTIONS}
select count(*) as election_count,
       coalesce(array_to_string(list_sort(list_distinct(list(year))), ','), '') as years
from elections where regexp_full_match(election_key, '[0-9]+')"""

CATALOG_CONTESTS = f"""
with {ELECTIONS}
select election_key, race_key, {parse_integer_sql("election_key", 18)} as election_id,
       {parse_integer_sql("race_key", 18)} as contest_id, year, {parse_date_sql("election_date")} as election_day,
       label, race_name as contest_name
from elections left join races using (election_key)
where election_id is not null"""

CATALOG_DELIVERY_GAPS = rf"""
with catalogued as (select distinct election_id, contest_id, true as listed from ({CATALOG_CONTESTS})),
files as (
    select {parse_integer_sql("split(file_path, '/')[2]", 18)} as election_id,
           {parse_integer_sql("split(split(file_path, '/')[3], '.')[1]", 18)} as contest_id, count(*) as files
    from (select file_path from contest_files union all select file_path from raw_contest_files)
    where regexp_full_match(file_path, 'output/[^/]*/[^/]*\.csv')
    group by all),
stored as (select election_id, contest_id, count(*) as records from election_results group by all)
select election_id, contest_id, if(listed, 'no_data', 'not_catalogued') as gap,
       coalesce(files, 0) as file_count, coalesce(records, 0) as stored_rows
from catalogued full join files using (election_id, contest_id)
full join stored using (election_id, contest_id)
where election_id is not null and contest_id is not null
    and (listed is null or file_count + stored_rows = 0)"""
