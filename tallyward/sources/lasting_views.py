"""Persistent summary views in the SQL catalog, for sessions that do not use this library."""

from tallyward.operators.analysis.tallies import ID_BIT_SQL, ID_BUCKET_SQL
from tallyward.operators.analysis.views import MAPPING_KEY
from tallyward.operators.common.blocks import id_block
from tallyward.sources.database import Database
from tallyward.sources.folders import Folder

_KEY = ", ".join(MAPPING_KEY)
_CONTEST_COLUMNS = "contest_id, contest_name, year, election_date"
_BLOCK_EXPR = f"nvl({id_block()}, hex(xxhash64({_KEY})))"

# To reduce shuffle, contest_summary counts precinct ids with bitmaps and mapping_data partitions by id block.
VIEWS = {
    "election_summary": """
        select year, election_date,
               count(distinct contest_id) as contest_count, count(distinct precinct_id) as precinct_count
        from {results} group by year, election_date
        order by year nulls last, election_date nulls last""",
    "contest_summary": f"""
        select {_CONTEST_COLUMNS}, zeroifnull(sum(bit_count(bits))) as precinct_count, sum(votes) as total_votes
        from (select {_CONTEST_COLUMNS}, bit_or({ID_BIT_SQL}) as bits, sum(total_votes) as votes
              from {{results}} group by {_CONTEST_COLUMNS}, {ID_BUCKET_SQL})
        group by {_CONTEST_COLUMNS}
        order by year nulls last, contest_id nulls last, election_date nulls last, contest_name nulls last""",
    "mapping_data": f"""
        select {_KEY}, sum(option_votes) as total_option_votes, sum(total_votes) as precinct_total_votes
        from (select *, {_BLOCK_EXPR} as id_block from {{results}} distribute by year, id_block)
        group by {_KEY}, id_block
        order by year nulls last, contest_id nulls last, precinct_id nulls last, option_name nulls last""",
}

# Control totals for validating the views: rows, precincts and votes per year.
YEARLY_TOTALS_SQL = """
    select 'election_summary' as view_name, year, count(*) as row_count, sum(precinct_count) as precincts,
           bigint(null) as votes
    from {schema}.election_summary group by year
    union all
    select 'contest_summary', year, count(*), sum(precinct_count), sum(total_votes)
    from {schema}.contest_summary group by year
    union all
    select 'mapping_data', year, count(*), count(distinct precinct_id), sum(total_option_votes)
    from {schema}.mapping_data group by year"""


def publish(database: Database, schema: str) -> None:
    """Create or replace the election_results view and its dependent `VIEWS` in `schema`.

    The views resolve the table's latest commit at query time, so they pick up later loads automatically.
    """
    if not schema.isidentifier():
        raise ValueError(f"{schema!r} is no plain name for a schema")
    spark = database.spark
    results_view = f"{schema}.election_results"
    schema_location = Folder(spark, f"{database.root}/_schemas/{schema}").location
    spark.sql(
        f"create schema if not exists {schema} location {{home}}", home=schema_location
    )
    spark.sql(f"create or replace view {results_view} as {database.results.as_sql()}")
    for name, query in VIEWS.items():
        spark.sql(
            f"create or replace view {schema}.{name} as {query.format(results=results_view)}"
        )
