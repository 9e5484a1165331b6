"""DuckDB reference queries for the data quality checks on delivered contest files."""

from tallyward.plans.common_sql import (
    ELECTIONS,
    escape_csv_sql,
    parse_integer_sql,
    zero_pad_sql,
)


def _csv_lines_sql(table: str) -> str:
    return rf"""
texts as (
    select file_path, regexp_split_to_array(regexp_replace(coalesce(file_text, ''), '^\x{{FEFF}}', ''),
                            '\r?\n') as all_lines
    from {table}),
lines as (
    select file_path, line_no - 1 as record_no,
           [if(cell like '"%', replace(cell[2:-2], '""', '"'), cell)
            for cell in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] as cells
    from texts, unnest([line for line in all_lines if line != '']) with ordinality as l(line, line_no)),
records as (select * from lines where record_no > 0),
headers as (
    select f.*, coalesce(cells, []) as header,
           (select count(*) from records r where r.file_path = f.file_path) as record_count
    from {table} f left join lines on lines.file_path = f.file_path and record_no = 0)"""


_CLASSIFIED = rf"""{ELECTIONS}, {_csv_lines_sql("contest_files")},
placed as (
    select *, split(split(file_path, '/')[3], '.')[1] as stem,
           if(regexp_full_match(file_path, 'output/[^/]*/[^/]*\.csv'),
              {parse_integer_sql("split(file_path, '/')[2]", 18)}, null) as election_id,
           {parse_integer_sql("stem", 18)} as contest_id,
           [name for name, i in header if list_position(header, name) = i and name not like '%Percent'
            and name not in ('precinct_id', 'ward', 'precinct', 'total', 'registered', 'ballots', 'turnout')]
                as options
    from headers),
classified as (
    select placed.*, year, election_date, race_name as contest_name,
           case when election_id is null then 'ignored'
                when e.election_key is null then 'unknown_election'
                when contest_id is null then 'bad_name'
                when record_count = 0 then 'empty'
                when 'precinct_id' not in header then 'no_precinct_id'
                when 'registered' in header and 'turnout' in header then 'turnout'
                when len(options) = 0 then 'no_options'
                else 'contest' end as status
    from placed
    left join elections e on e.election_key = election_id::varchar
    left join races r on r.election_key = e.election_key and r.race_key = stem),
loadable as (
    select * exclude (file_text)
             replace (if(status = 'turnout', ['registered', 'ballots'], options) as options),
           len(cells) > len(header) as is_wide
    from classified join records using (file_path)
    where status in ('contest', 'turnout'))"""


def _cell(name: str) -> str:
    return f"coalesce(cells[list_position(header, {name})], '')"


def _parse_count_sql(name: str) -> str:
    return f"try_cast(coalesce(nullif(regexp_extract({_cell(name)}, '[0-9]+'), ''), '0') as int)"


_PERCENT_HEADER = """
    if(status = 'contest', option_name || ' Percent', if(option_name = 'ballots', 'turnout', null))"""

DELIVERED = rf"""{_CLASSIFIED},
delivered as (
    select file_path, modified_at, record_no, option_no, year, election_date, election_id, contest_id,
           contest_name,
           nullif({_cell("'precinct_id'")}, '') as precinct_id,
           nullif({_cell("'ward'")}, '') as ward,
           nullif({_cell("'precinct'")}, '') as precinct,
           if(status = 'turnout', 0, {_parse_count_sql("'total'")}) as total_votes,
           option_name,
           {_parse_count_sql("option_name")} as option_votes,
           coalesce(try_cast(regexp_extract({_cell(_PERCENT_HEADER)}, '[0-9]+\.?[0-9]*') as double), 0)
               as option_percent
    from loadable, unnest(options) with ordinality as o(option_name, option_no)
    where not is_wide and total_votes is not null and option_votes is not null),
newest as (
    select * from delivered where precinct_id is not null
    qualify row_number() over (partition by election_id, contest_id, precinct_id, option_name
                               order by modified_at desc, file_path desc, record_no desc) = 1)"""


def _key_column_sql(keyword: str) -> str:
    return f"""coalesce(list_position([lower(name) = '{keyword}' for name in names], true),
                    list_position([contains(lower(name), '{keyword}') for name in names], true))"""


def _key_part_sql(column: str, width: int) -> str:
    return zero_pad_sql(f"{parse_integer_sql(f'cells[{column}]', 9)}::varchar", width)


KEYED = f"""{_csv_lines_sql("raw_contest_files")},
unnamed as (
    select file_path, header,
           coalesce((select bool_and(len(cells) = len(header) + 1) from records r
                     where r.file_path = h.file_path),
                    false) as id_was_unnamed
    from headers h),
named as (select *, if(id_was_unnamed, ['id'] || header, header) as names from unnamed),
key_columns as (select *, {_key_column_sql("ward")} as ward_at, {_key_column_sql("precinct")} as precinct_at
                from named),
keyed_records as (
    select file_path, record_no, cells,
           coalesce({_key_part_sql("ward_at", 2)} || {_key_part_sql("precinct_at", 3)}, '') as new_id,
           len(cells) > len(names)
               or not regexp_full_match(concat(cells[ward_at], '/', cells[precinct_at]),
                                       '[0-9]{{0,9}}/[0-9]{{0,9}}') as is_bad
    from key_columns join records using (file_path)),
keyed as (
    select *, case when ward_at is null or precinct_at is null then 'no_key_columns'
                   when file_path in (select file_path from keyed_records where is_bad) then 'bad_record'
                   else 'keyed' end as status
    from key_columns)"""

CLASSIFY_CONTEST_FILES = f"""
with {_CLASSIFIED}
select file_path, status, record_count, len(options)::int as option_count from classified"""

FILE_OUTCOMES_BY_ELECTION = f"""
with {_CLASSIFIED}
select election_id, count(*) as found, count(*) filter (status in ('contest', 'turnout')) as succeeded,
       count(*) filter (status in ('empty', 'no_precinct_id', 'no_options')) as failed
from classified where status not in ('ignored', 'unknown_election')
group by all"""

LOSSY_CELL_AUDIT = rf"""
with {_CLASSIFIED},
checked as (
    select file_path, record_no, column_name, coalesce(cells[i], '') as cell,
           list_contains(options, column_name) or status = 'contest' and column_name = 'total' as is_count,
           list_contains(if(status = 'turnout', ['turnout'], [o || ' Percent' for o in options]), column_name)
               as is_percent
    from loadable, unnest(header) with ordinality as h(column_name, i)
    where not is_wide and i = list_position(header, column_name))
select file_path, record_no, column_name, cell,
       case when cell = '' then 'empty'
            when not regexp_matches(cell, '[0-9]') then 'no_digits'
            when is_count and try_cast(regexp_extract(cell, '[0-9]+') as int) is null then 'overflow'
            when not regexp_full_match(cell, if(is_count, '[0-9]+', '[0-9]+\.?[0-9]*')) then 'altered' end
                as problem
from checked where (is_count or is_percent) and problem is not null
union all
select file_path, record_no, null, null, 'wide_record' from loadable where is_wide"""

DELIVERY_QUARANTINE = f"""
with {DELIVERED},
offered as (select file_path, record_no, unnest(options) as option_name from loadable where not is_wide)
select *, 'overflow' as reason from offered anti join delivered using (file_path, record_no, option_name)
union all
select file_path, record_no, null, 'wide_record' from loadable where is_wide
union all
select file_path, null, null, status from classified where status not in ('contest', 'turnout')"""

CONTEST_HEADER_INVENTORY = f"""
with {_csv_lines_sql("contest_files")}
select array_to_string([{escape_csv_sql("name")} for name in header], ',') as header_line,
       len(header)::int as column_count, list_unique(header) < len(header) as has_repeats,
       count(*) as file_count, sum(record_count)::bigint as record_count, min(file_path) as first_file
from headers where len(header) > 0
group by header"""

RAW_FILE_KEY_REPORT = f"""
with {KEYED},
ids as (
    select file_path, count(*) filter (new_id = '') as keyless,
           string_agg(new_id, ',' order by record_no) filter (record_no <= 5) as first_ids
    from keyed_records group by all)
select file_path, names[ward_at] as ward_column, names[precinct_at] as precinct_column, id_was_unnamed,
       len([n for n in names if n ilike '%id%' and n not in ('id', 'ID') and lower(n) != 'precinct_id'])::int
           as columns_at_risk,
       coalesce(keyless, 0) as keyless_records, coalesce(first_ids, '') as sample_ids
from keyed left join ids using (file_path)
where status = 'keyed'"""

REPEATED_DELIVERY_PRECINCTS = f"""
with {DELIVERED},
repeats as (
    select election_id, contest_id, precinct_id, option_name, list(option_votes) as counts
    from delivered where precinct_id is not null group by all having count(*) > 1)
select election_id, contest_id, precinct_id, max(len(counts)) as copies,
       sum(list_sum(counts) - list_max(counts))::bigint as surplus_votes,
       max(list_unique(counts)) > 1 as counts_differ
from repeats group by all"""

RECOUNT_CHANGES = f"""
with {DELIVERED},
stored as (
    select election_id, contest_id, precinct_id, option_name, arg_max(option_votes, result_id) as stored_votes
    from election_results where precinct_id is not null group by all),
recounted as (select election_id, contest_id from stored intersect select election_id, contest_id from newest)
select election_id, contest_id, precinct_id, option_name, stored_votes, option_votes as delivered_votes,
       coalesce(option_votes, 0)::bigint - coalesce(stored_votes, 0) as vote_delta,
       if(stored_votes is null, 'added', if(option_votes is null, 'removed', 'changed')) as change_kind
from stored full join newest using (election_id, contest_id, precinct_id, option_name)
join recounted using (election_id, contest_id)
where stored_votes is distinct from option_votes"""
