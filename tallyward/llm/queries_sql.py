"""Brute-force DuckDB reference SQL for the deduplication queries, intended for small tables."""

_WORDS = r"""
words as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents)"""

# Requires the CTEs `items (id)` and `links (a, b)`, with every edge in both directions.
_LINK_SUMMARY = """
reached (id, other) as (
    select id, id from items
    union
    select id, b from reached join links on a = other),
summary as (
    select id, (select count(*) from links where a = id) as n_links, min(other) as least
    from reached group by id)"""

EMBEDDING_DUPLICATES = f"""
with recursive items as (select vec_id as id, embedding::double[] as v from embeddings),
usable as materialized (
    select * from items
    where len(list_filter(v, lambda x: isfinite(x))) = len(v) and len(list_filter(v, lambda x: x != 0)) > 0),
links as materialized (
    select x.id as a, y.id as b from usable x join usable y on len(x.v) = len(y.v)
    where case when x.id != y.id and len(x.v) = len(y.v) then list_cosine_similarity(x.v, y.v) >= 0.9 end),
{_LINK_SUMMARY}
select id as vec_id, n_links, least as component_id, id = least as kept from summary"""

NEAR_DUPLICATE_CLASSES = f"""
with recursive {_WORDS},
items as (select doc_id as id from documents),
shingles as (
    select distinct doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: words[i:i + 4])) as shingle
    from words where len(words) > 0),
sized as (select *, count(*) over (partition by doc_id) as size from shingles),
links as materialized (
    select x.doc_id as a, y.doc_id as b from sized x join sized y using (shingle)
    where x.doc_id != y.doc_id group by a, b, x.size, y.size
    having 5 * count(*) >= 4 * (x.size + y.size - count(*))),
{_LINK_SUMMARY}
select id as doc_id, n_links, least as class_id, id = least as kept from summary"""

REPEATED_PASSAGE_REMOVAL = f"""
with {_WORDS},
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from words),
windows as (
    select *, count(*) over ahead as size, string_agg(word, ' ') over ahead as passage from placed
    window ahead as (partition by doc_id order by place rows between current row and 19 following)),
judged as (
    select *, size = 20 and row_number() over (partition by passage order by doc_id, place) > 1 as is_repeat
    from windows),
marked as (
    select doc_id, place, word,
        bool_or(is_repeat) over (partition by doc_id order by place rows 19 preceding) as is_removed
    from judged)
select doc_id, count(word) as n_words, count(word) filter (is_removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not is_removed), '')) as kept_sha256
from documents left join marked using (doc_id) group by doc_id"""

REPEATED_LINE_REMOVAL = r"""
with split as (select doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents),
placed as (select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as place from split),
keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from placed),
judged as (
    select *, length(key) >= 10 and doc_id > min(doc_id) over (partition by key) as is_dropped from keyed)
select doc_id, count(*) as n_lines, count(*) filter (is_dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (not is_dropped), '')) as kept_sha256
from judged group by doc_id"""
