"""Build, patch and flatten the election catalog.

`entries` has election_key and entry_json. `elections` is the parsed form: election_key, year,
election_date, label, and races, a map from race key to race name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    isnull,
    left,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from tallyward.functions.json_text import parse_json
from tallyward.functions.labels import (
    clean_race_name,
    parse_election_label,
    rotate_race_prefix,
)
from tallyward.functions.race_list import extract_race_options
from tallyward.functions.text import is_digits, parse_count, parse_day, parse_id
from tallyward.operators.common.relational import (
    computed_once,
    keep_first_per_group,
    lookup,
)
from tallyward.schemas import CONTEST_KEY

RACE_KEY = ["election_key", "race_key"]
ELECTION_FIELDS = ["election_key", "year", "election_date", "label"]

# Whether a patch has the fields required by its patch_kind; null for an unknown kind.
_IS_COMPLETE = """
    case patch_kind when 'drop' then race_key is not null
                    when 'set' then race_key is not null and patch_text is not null
                    when 'rotate' then patch_text is not null end"""


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse JSON catalog entries into elections. Missing or malformed fields become null."""
    entry_schema = "year string, date string, label string, races string"
    return computed_once(entries, entry=parse_json("entry_json", entry_schema)).select(
        "election_key",
        parse_count("entry.year").alias("year"),
        col("entry.date").alias("election_date"),
        col("entry.label").alias("label"),
        from_json("entry.races", "map<string, string>").alias("races"),
    )


def parse_election_pages(pages: DataFrame) -> DataFrame:
    """Parse each saved page's label and race list into one election row."""
    races = transform_values(
        extract_race_options("html"), lambda _, name: clean_race_name(name)
    )
    parsed = pages.select(
        "election_key",
        parse_election_label("label_text").alias("parts"),
        races.alias("races"),
    )
    return parsed.select("election_key", "parts.*", "races")


def merge_manual_elections(scraped: DataFrame, manual: DataFrame) -> DataFrame:
    """Upsert manual elections into the scraped ones by election_key, replacing the entire row."""
    return scraped.join(
        manual.select("election_key"), "election_key", "left_anti"
    ).unionByName(manual)


def flatten(elections: DataFrame) -> DataFrame:
    """Return one row per election and race. An election without races keeps one row with null race columns."""
    return elections.select(
        *ELECTION_FIELDS, explode_outer("races").alias("race_key", "race_name")
    )


def extract_race_names(elections: DataFrame) -> DataFrame:
    """Return election_key, race_key and race_name for every race."""
    return elections.select(
        "election_key", explode("races").alias("race_key", "race_name")
    )


def apply_patches(elections: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply `drop` and `set` patches, then `rotate` patches. Skip incomplete patches and unknown targets."""
    races = rotate_prefixes(
        drop_and_set_races(extract_race_names(elections), patches), patches
    )
    race_maps = races.groupBy("election_key").agg(
        map_from_entries(
            sort_array(collect_list(struct("race_key", "race_name")))
        ).alias("races")
    )
    patched = elections.drop("races").join(race_maps, "election_key", "left")
    return patched.withColumn("races", coalesce("races", create_map()))


def drop_and_set_races(races: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply the latest `drop` or `set` patch for each race. This operation is idempotent."""
    valid_patches = patches.filter("patch_kind in ('drop', 'set')").filter(_IS_COMPLETE)
    base_races = races.withColumn("patch_kind", lit("set"))
    race_versions = valid_patches.withColumnRenamed(
        "patch_text", "race_name"
    ).unionByName(base_races, allowMissingColumns=True)
    latest = keep_first_per_group(
        race_versions, RACE_KEY, [desc_nulls_last("patch_id")]
    )
    return latest.filter("patch_kind = 'set'").select(*RACE_KEY, "race_name")


def rotate_prefixes(races: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply to each race its election's latest `rotate` patch whose prefix matches the race name.

    Each name is truncated to every patch prefix length in its election and the results are used as join
    keys, which avoids comparing every race with every patch.
    """
    prefixes = (
        patches.filter("patch_kind = 'rotate'")
        .filter(_IS_COMPLETE)
        .groupBy("election_key", col("patch_text").alias("prefix"))
        .agg(F.max("patch_id").alias("patch_id"))
    )
    prefix_lengths = prefixes.groupBy("election_key").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    name_prefixes = array_distinct(
        transform("lengths", lambda length: left("race_name", length))
    )
    candidates = lookup(races, prefix_lengths, ["election_key"]).select(
        *RACE_KEY, "race_name", explode_outer(name_prefixes).alias("prefix")
    )
    matched = lookup(candidates, prefixes, ["election_key", "prefix"])
    rotated_name = when(
        isnotnull("patch_id"), rotate_race_prefix("race_name", "prefix")
    )
    latest = keep_first_per_group(matched, RACE_KEY, [desc_nulls_last("patch_id")])
    return latest.select(
        *RACE_KEY, coalesce(rotated_name, "race_name").alias("race_name")
    )


def find_skipped_patches(elections: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the patches that `apply_patches` skips, each with a `reason`."""
    is_complete = expr(_IS_COMPLETE)
    reason = (
        when(isnull(is_complete), "unknown_kind")
        .when(~is_complete, "incomplete")
        .when(isnull("catalogued"), "unknown_election")
    )
    joined = lookup(
        patches,
        elections.selectExpr("election_key", "true as catalogued"),
        ["election_key"],
    )
    return (
        joined.withColumn("reason", reason)
        .filter("reason is not null")
        .drop("catalogued")
    )


def summarize(elections: DataFrame) -> DataFrame:
    """Return one row with the count and distinct years of elections that have a numeric key."""
    years = array_join(sort_array(collect_set("year")).cast("array<string>"), ",")
    return elections.filter(is_digits("election_key")).agg(
        count("*").alias("election_count"), years.alias("years")
    )


def extract_typed_contests(elections: DataFrame) -> DataFrame:
    """Flatten elections that have a numeric key into contests with numeric ids and a parsed date."""
    return flatten(elections.filter(is_digits("election_key", 18))).select(
        *RACE_KEY,
        parse_id("election_key").alias("election_id"),
        parse_id("race_key").alias("contest_id"),
        "year",
        parse_day("election_date").alias("election_day"),
        "label",
        col("race_name").alias("contest_name"),
    )


def find_delivery_gaps(
    elections: DataFrame, delivered_files: DataFrame, results: DataFrame
) -> DataFrame:
    """Find contests that are catalogued but have no data, or vice versa. Expects one row per delivered file."""
    sources = {
        "catalog": extract_typed_contests(elections),
        "file": delivered_files,
        "stored": results,
    }
    catalog_keys, file_keys, stored_keys = (
        df.select(*CONTEST_KEY, lit(source).alias("source"))
        for source, df in sources.items()
    )
    source_counts = (
        catalog_keys.union(file_keys)
        .union(stored_keys)
        .dropna()
        .groupBy(*CONTEST_KEY)
        .agg(
            expr("bool_or(source = 'catalog')").alias("catalogued"),
            expr("count_if(source = 'file')").alias("file_count"),
            expr("count_if(source = 'stored')").alias("stored_rows"),
        )
    )
    gap = when(col("catalogued"), "no_data").otherwise("not_catalogued")
    return source_counts.filter("catalogued = (file_count + stored_rows = 0)").select(
        *CONTEST_KEY, gap.alias("gap"), "file_count", "stored_rows"
    )
