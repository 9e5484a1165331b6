"""DuckDB SQL reference queries for the source layer and stored boundary checks."""

from tallyward.plans.common_sql import zero_pad_sql

FEATURES = f"""
documents as (
    select * exclude (file_text), if(json_valid(file_text), file_text, '{{}}') as document
    from boundary_layers),
any_features as (
    select file_path, feature_position::int as feature_position, feature -> 'properties' as properties,
           feature -> 'geometry' as geometry
    from documents, unnest(document -> '$.features[*]') with ordinality as f(feature, feature_position)),
property_names as (select file_path, flatten(list(json_keys(properties))) as names from any_features
                   group by all),
files as (
    select documents.*, coalesce(json_type(document, '$.features') = 'ARRAY', false) as is_readable,
           case when 'precinct_id' in names then 'precinct_id'
                when 'PRECINCT_ID' in names then 'PRECINCT_ID'
                when 'ward' in names and 'precinct' in names then 'ward+precinct'
                when 'precinct' in names then 'precinct'
                when 'PRECINCT' in names then 'PRECINCT'
                when 'ID' in names then 'ID' end as id_field
    from documents left join property_names using (file_path)),
features as (
    select file_path, feature_position, valid_from_year, geometry,
           if(id_field = 'ward+precinct',
              {zero_pad_sql("nullif(properties ->> 'ward', '')", 2)}
                  || {zero_pad_sql("nullif(properties ->> 'precinct', '')", 3)},
              properties ->> id_field) as raw_id
    from any_features join files using (file_path)
    where id_field is not null),
id_counts as (select file_path, raw_id, count(*) as feature_count from features group by all),
property_texts as (
    select file_path, feature_position,
           string_agg(p.key || '=' || coalesce(p.value ->> '$', 'null'), '; ' order by p.key) as property_text
    from any_features, json_each(properties) as p
    group by all)"""

PROFILE_BOUNDARY_LAYERS = f"""
with {FEATURES}
select files.file_path, if(is_readable, document ->> 'type', null) as geojson_type,
       if(is_readable, json_array_length(document, '$.features'), null)::bigint as feature_count,
       property_text as first_properties
from files left join property_texts p on p.file_path = files.file_path and feature_position = 1"""

AUDIT_BOUNDARY_KEYS = f"""
with {FEATURES},
findings as (
    select file_path, count(*) filter (feature_count > 1) as duplicate_ids,
           coalesce(sum(feature_count) filter (feature_count > 1), 0)::bigint as duplicate_features,
           coalesce(sum(feature_count) filter (raw_id is null or raw_id = ''), 0)::bigint as empty_ids,
           coalesce(sum(feature_count) filter (raw_id = '00000'), 0)::bigint as zero_ids
    from id_counts group by all)
select file_path, if(not is_readable, 'unreadable', if(id_field is null, 'no_id_field', 'audited')) as status,
       id_field, if(is_readable, json_array_length(document, '$.features'), null)::bigint as feature_count,
       duplicate_ids, duplicate_features, empty_ids, zero_ids
from files left join findings using (file_path)"""

BOUNDARY_ID_LENGTHS = f"""
with {FEATURES},
lengths as (
    select file_path, length(raw_id)::int as id_length, count(*) as feature_count,
           bool_and(regexp_full_match(coalesce(raw_id, ''), '[0-9]+')) as all_digits
    from features group by all),
verdicts as (
    select file_path, bool_and(all_digits) as all_digits,
           first(id_length order by feature_count desc, id_length) filter (id_length is not null) as commonest
    from lengths group by all)
select file_path, id_length, feature_count, coalesce(id_length = commonest, false) as is_commonest,
       verdicts.all_digits and commonest = 4 as will_pad
from lengths join verdicts using (file_path)"""

DUPLICATE_BOUNDARY_IDS = f"""
with {FEATURES}
select valid_from_year, raw_id, count(*) as feature_count, count(distinct file_path) as file_count,
       min(file_path) as first_file,
       first(feature_position order by file_path, feature_position) as first_position
from features group by all having count(*) > 1"""

DUPLICATE_BOUNDARY_FEATURES = f"""
with {FEATURES}
select file_path, feature_position, raw_id, count(*) over (partition by file_path, raw_id) as feature_count
from features qualify feature_count > 1"""

TOP_DUPLICATE_FEATURES = f"""
with {FEATURES},
ranked as (
    select *, row_number() over (partition by file_path order by feature_count desc, raw_id)::int as id_rank
    from id_counts where feature_count > 1)
select f.file_path, feature_position, f.raw_id, id_rank, feature_count, property_text
from features f left join property_texts using (file_path, feature_position)
join ranked r on r.file_path = f.file_path and r.raw_id is not distinct from f.raw_id
where id_rank <= 5"""

BAD_BOUNDARY_IDS = f"""
with {FEATURES},
ids as (
    select 'layer' as origin, file_path, feature_position, null::bigint as precinct_geometry_id,
           valid_from_year, raw_id
    from features
    union all
    select 'stored', null, null, precinct_geometry_id, valid_from_year, precinct_id from precinct_geometries)
select * exclude (raw_id), if(raw_id = '00000', 'zero', 'empty') as problem
from ids where raw_id is null or raw_id in ('', '00000')"""

VINTAGE_COUNTS = """
select valid_from_year, valid_to_year,
       valid_from_year || '-' || coalesce(valid_to_year::varchar, 'present') as year_range,
       count(*) as precinct_count, count(*) filter (precinct_id = '00000') as zero_id_count
from precinct_geometries group by all order by valid_from_year"""

REPLACED_VINTAGE_SAMPLES = f"""
with {FEATURES},
geometries as (
    select valid_from_year, geometry ->> 'type' as kind,
           try_cast(if(kind = 'Polygon', json_array(geometry -> 'coordinates'), geometry -> 'coordinates')
                    as double[][][][]) as polygons
    from features where kind in ('Polygon', 'MultiPolygon')),
loadable as (
    from geometries
    where list_bool_and([len(ring) >= 4 and ring[1] = ring[-1] for ring in flatten(polygons)])
      and list_bool_and([len(point) = 2 for point in flatten(flatten(polygons))]))
select valid_from_year, precinct_geometry_id, precinct_id,
       row_number() over (partition by valid_from_year order by precinct_geometry_id)::int as sample_no,
       count(*) over (partition by valid_from_year) as stored_rows
from precinct_geometries semi join loadable using (valid_from_year)
qualify sample_no <= 5"""

BOUNDARY_RANGE_CONFLICTS = """
select a.precinct_geometry_id, precinct_id, a.valid_from_year,
       count(*) as conflict_count, min(b.precinct_geometry_id) as first_conflict_id
from precinct_geometries a join precinct_geometries b using (precinct_id)
where a.precinct_geometry_id != b.precinct_geometry_id
  and greatest(a.valid_from_year, b.valid_from_year) <= least(a.valid_to_year, b.valid_to_year, 2147483647)
group by all"""
