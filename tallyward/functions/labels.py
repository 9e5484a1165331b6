"""Parse and normalize election labels and race names from the results website."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
)

from tallyward.functions.text import parse_count

# Party suffixes appended to race names on primary election pages.
PARTY_TAGS = ("REP", "DEM", "LIB")


def parse_election_label(text: Column | str) -> Column:
    """Split `<year> <name> - <date>` into a struct of year, election_date and label."""
    date = substring_index(text, " ", -1)
    return struct(
        parse_count(substring_index(text, " ", 1)).alias("year"),
        date.alias("election_date"),
        replace(text, concat(lit(" - "), date)).alias("label"),
    )


def clean_race_name(name: Column | str) -> Column:
    """Strip a trailing party tag from `name`, keeping the preceding space to match stored names."""
    return regexp_replace(name, rf"- (?:{'|'.join(PARTY_TAGS)})\z", "")


def rotate_race_prefix(name: Column | str, prefix: Column | str) -> Column:
    """Move a leading `prefix` to the end: "Alderperson 1st Ward" gives "1st Ward Alderperson"."""
    return concat(substr(name, length(prefix) + 2), lit(" "), prefix)


def extract_primary_party(label: Column | str) -> Column:
    """Extract the party from a label such as "2016 Primary - Meadow". Return null for other elections."""
    return get(split(label, "Primary - ", 2), 1)
