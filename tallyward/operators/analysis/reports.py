"""Election-night reports. Each report is a snapshot of one precinct's cumulative counts in one contest.

The transformations up to `report_totals` support both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tallyward.functions.arrays import array_sum
from tallyward.operators.analysis.tallies import (
    is_vote,
    get_top_two,
    with_ranks,
    with_vote_share,
)
from tallyward.operators.common.groups import drop_copies
from tallyward.operators.common.inequality import join_greater
from tallyward.operators.common.numbering import with_lookback_columns
from tallyward.operators.common.relational import computed_once
from tallyward.schemas import (
    BALLOTS,
    CONTEST_KEY,
    CONTEST_OPTION_KEY,
    CONTEST_PRECINCT_KEY,
    ELECTION_PRECINCT_KEY,
    REPORT_COUNTS_TYPE,
)

REPORT_ORDER = ["reported_at", "report_id"]
QUARTER_HOUR = "15 minutes"
LATE_AFTER_SECONDS = 600
MATCH_WITHIN_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_REQUIRED_COLUMNS = ["precinct_id", "reported_at", "report_id", *CONTEST_KEY]


def get_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a null in a required column, along with the rejection reason."""
    reason = coalesce(*[when(isnull(name), f"no_{name}") for name in _REQUIRED_COLUMNS])
    return reports.withColumn("reason", reason).filter("reason is not null")


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Return valid reports, replacing `votes` with `counts`: option_votes summed by option_name."""
    entries_sql = "filter(coalesce(votes, array()), e -> isnotnull(e.option_name) and isnotnull(e.option_votes))"
    # After sorting, entries with the same option name form a contiguous run.
    run_ends_sql = """
        filter(sequence(0, size(entries) - 1),
               i -> entries[i].option_name is distinct from get(entries, i + 1).option_name)"""
    run_sums_sql = """
        transform(run_ends, (last, run) -> struct(
            entries[last].option_name as option_name,
            aggregate(sequence(coalesce(get(run_ends, run - 1) + 1, 0), last),
                      0L, (sum, i) -> sum + entries[i].option_votes) as option_votes))"""
    has_duplicates = expr("size(array_distinct(entries.option_name)) < size(entries)")
    return (
        computed_once(
            reports.dropna(subset=_REQUIRED_COLUMNS),
            entries=sort_array(expr(entries_sql)),
        )
        .transform(computed_once, run_ends=when(has_duplicates, expr(run_ends_sql)))
        .withColumn(
            "counts",
            coalesce(expr(run_sums_sql), col("entries").cast(REPORT_COUNTS_TYPE)),
        )
        .drop("votes", "entries", "run_ends")
    )


def latest_reports(
    usable: DataFrame, group_keys: Sequence[str] = tuple(CONTEST_PRECINCT_KEY)
) -> DataFrame:
    """Return the latest report per contest and precinct by event time, regardless of arrival order."""
    latest = max_by(struct(*REPORT_ORDER, "counts"), struct(*REPORT_ORDER))
    return (
        usable.groupBy(*group_keys)
        .agg(latest.alias("latest"))
        .select(*group_keys, "latest.*")
    )


def latest_by_quarter_hour(usable: DataFrame) -> DataFrame:
    """Apply `latest_reports` to each 15-minute window; `as_of` is the window end."""
    windowed = usable.withColumn("as_of", F.window("reported_at", QUARTER_HOUR).end)
    return latest_reports(windowed, [*CONTEST_PRECINCT_KEY, "as_of"])


def with_vote_counts(usable: DataFrame) -> DataFrame:
    """Filter `counts` to vote entries and add their sum as precinct_votes."""
    filtered = computed_once(
        usable, vote_counts=F.filter("counts", lambda entry: is_vote(entry.option_name))
    )
    filtered = filtered.drop("counts").withColumnRenamed("vote_counts", "counts")
    return filtered.withColumn(
        "precinct_votes", array_sum(col("counts.option_votes"), "bigint")
    )


def find_precinct_leaders(latest: DataFrame) -> DataFrame:
    """Return each report's sole `leader`, if any, and precinct_votes (null if it has no vote counts)."""
    has_sole_leader_sql = (
        "top > 0 and size(array_remove(counts.option_votes, top)) = size(counts) - 1"
    )
    leader_sql = (
        "element_at(counts.option_name, int(array_position(counts.option_votes, top)))"
    )
    return computed_once(
        with_vote_counts(latest), top=array_max("counts.option_votes")
    ).selectExpr(
        *CONTEST_PRECINCT_KEY,
        f"if({has_sole_leader_sql}, {leader_sql}, null) as leader",
        "if(size(counts) > 0, precinct_votes, null) as precinct_votes",
    )


def summarize_precinct_activity(reports: DataFrame) -> DataFrame:
    """Count distinct valid reports and summarize their delays per election, 15-minute window and precinct."""
    delay_micros = unix_micros("received_at") - unix_micros("reported_at")
    return (
        reports.dropna(subset=_REQUIRED_COLUMNS)
        .select(
            "report_id",
            *ELECTION_PRECINCT_KEY,
            "reported_at",
            delay_micros.alias("delay"),
        )
        .transform(drop_copies, "report_id")
        .withColumn("window_start", F.window("reported_at", QUARTER_HOUR).start)
        .groupBy("election_id", "window_start", "precinct_id")
        .agg(
            count("*").alias("reports"),
            count_if(col("delay") > LATE_AFTER_SECONDS * _MICROS_PER_SECOND).alias(
                "late_reports"
            ),
            F.max("delay").alias("max_delay"),
        )
    )


def report_totals(usable: DataFrame) -> DataFrame:
    """Return each report's total `votes` and `ballots`; either is null if the report has no such count."""
    ballots = expr(
        f"get(filter(counts, c -> c.option_name = '{BALLOTS}'), 0).option_votes"
    )
    votes_sql = "if(size(counts) > 0, precinct_votes, null) as votes"
    totals = with_vote_counts(usable.withColumn("ballots", ballots))
    return totals.selectExpr(*CONTEST_PRECINCT_KEY, *REPORT_ORDER, votes_sql, "ballots")


def _union_with_new_flag(new: DataFrame, existing: DataFrame) -> DataFrame:
    return new.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )


def find_overvotes(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return vote reports that exceed the ballots of a turnout report sent within the time tolerance.

    Both inputs come from `report_totals`, and at least one report in each pair is from `new`. Timestamps are
    bucketed by the tolerance, so each report joins to three buckets rather than its precinct's full history.
    """
    tolerance_micros = MATCH_WITHIN_SECONDS * _MICROS_PER_SECOND
    totals = (
        _union_with_new_flag(new, existing)
        .withColumn("sent", unix_micros("reported_at"))
        .selectExpr(
            "*",
            f"floor(sent / {tolerance_micros}) as slot",
            "struct(report_id, sent, is_new) as report",
        )
    )
    votes = totals.filter("votes is not null").selectExpr(
        *CONTEST_PRECINCT_KEY, "votes", "report as vote", "slot"
    )
    ballots = totals.filter("ballots is not null").selectExpr(
        *ELECTION_PRECINCT_KEY,
        "ballots",
        "report as turnout",
        "explode(sequence(slot - 1, slot + 1)) as slot",
    )
    id_exprs = [
        "vote.report_id as vote_report_id",
        "turnout.report_id as turnout_report_id",
    ]
    return (
        join_greater(
            votes, ballots, ("votes", "ballots"), [*ELECTION_PRECINCT_KEY, "slot"]
        )
        .filter(
            f"abs(vote.sent - turnout.sent) <= {tolerance_micros} and vote.report_id != turnout.report_id"
        )
        .filter("vote.is_new or turnout.is_new")
        .selectExpr(*id_exprs, *CONTEST_PRECINCT_KEY, "votes", "ballots")
    )


def reporting_windows(activity: DataFrame) -> DataFrame:
    """Aggregate the output of `summarize_precinct_activity` per election and 15-minute window."""
    return activity.groupBy("election_id", "window_start").agg(
        F.sum("reports").alias("report_count"),
        count("*").alias("precinct_count"),
        F.sum("late_reports").alias("late_count"),
        expr(
            f"max(max_delay - pmod(max_delay, {_MICROS_PER_SECOND})) div {_MICROS_PER_SECOND}"
        ).alias("max_delay_seconds"),
    )


def compute_scoreboard_deltas(latest: DataFrame, sign: int) -> DataFrame:
    """Return the scoreboard deltas for adding reports (`sign` = 1) or retracting them (`sign` = -1).

    Rows hold `votes` and `precincts` per option. The row with a null option counts the contest's precincts.
    """
    with_contest_row_sql = (
        "array_append(counts, struct(string(null) as option_name, 0L as option_votes))"
    )
    return (
        with_vote_counts(latest)
        .filter("size(counts) > 0")
        .selectExpr(*CONTEST_KEY, f"inline({with_contest_row_sql})")
        .selectExpr(
            *CONTEST_OPTION_KEY,
            f"{sign} * option_votes as votes",
            f"{sign}L as precincts",
        )
    )


def build_scoreboard(totals: DataFrame) -> DataFrame:
    """Return votes, share, precincts reporting and leader from summed `compute_scoreboard_deltas` output."""
    precincts_reporting = F.max("precincts").over(Window.partitionBy(*CONTEST_KEY))
    totals_with_reporting = totals.withColumn(
        "precincts_reporting", precincts_reporting
    )
    option_totals = totals_with_reporting.filter(
        "option_name is not null and precincts > 0"
    )
    return with_ranks(
        with_vote_share(option_totals, CONTEST_KEY), CONTEST_KEY
    ).selectExpr(
        *CONTEST_OPTION_KEY,
        "votes",
        "vote_share",
        "precincts_reporting",
        "is_winner as is_leading",
    )


def movements(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return vote deltas per option and as_of for `new` reports, given their precincts' `existing` reports.

    Both inputs come from `latest_by_quarter_hour`. A report is valid from its own as_of until that of its
    precinct's next report. A new report therefore adds its votes for that interval and shortens the previous
    report's interval.
    """
    report_window = Window.partitionBy(*CONTEST_PRECINCT_KEY).orderBy(
        *REPORT_ORDER, "is_new"
    )
    per_input_window = Window.partitionBy(*CONTEST_PRECINCT_KEY, "is_new").orderBy(
        *REPORT_ORDER
    )
    old_valid_to = when(col("is_new"), col("as_of")).otherwise(
        lead("as_of").over(per_input_window)
    )
    return (
        _union_with_new_flag(new, existing)
        .withColumn("stands_until", lead("as_of").over(report_window))
        .withColumn("stood_until", old_valid_to)
        .filter("stands_until is distinct from stood_until")
        .selectExpr(
            *CONTEST_KEY,
            "counts",
            "stack(2, stood_until, 1, stands_until, -1) as (as_of, sign)",
        )
        .filter("as_of is not null")
        .selectExpr("*", "inline(counts)")
        .filter(is_vote())
        .selectExpr(*CONTEST_OPTION_KEY, "as_of", "sign * option_votes as votes")
    )


def compute_leader_history(vote_deltas: DataFrame) -> DataFrame:
    """Return each contest's current and previous leader at each as_of, from summed `movements` output."""
    contest_window = Window.partitionBy(*CONTEST_KEY).orderBy("as_of")
    option_window = Window.partitionBy(*CONTEST_OPTION_KEY).orderBy("as_of")
    time_steps = vote_deltas.withColumn("turn", dense_rank().over(contest_window))
    max_step = F.max("turn").over(Window.partitionBy(*CONTEST_KEY))
    # Forward-fill each option's running total until its next delta.
    last_valid_step = coalesce(lead("turn").over(option_window) - 1, max_step)
    totals = time_steps.withColumns(
        {"votes": F.sum("votes").over(option_window), "last_turn": last_valid_step}
    )
    filled_totals = totals.withColumn("turn", explode(sequence("turn", "last_turn")))
    return get_top_two(
        filled_totals, [*CONTEST_KEY, "turn"], as_of=F.max("as_of")
    ).select(
        *CONTEST_KEY,
        "as_of",
        col("winner").alias("leader"),
        lag("winner").over(contest_window).alias("previous_leader"),
        expr("if(winner is null, null, top_votes)").alias("leader_votes"),
    )


def find_count_decreases(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each report's previous_report_id and `drops`, the counts that decreased since that report.

    Only `new` reports and their immediate successors can be affected, so only those are returned.
    """
    decreases_sql = """
        filter(
            map_values(map_zip_with(
                map_from_entries(previous.counts),
                map_from_entries(counts),
                (name, before, now) -> struct(
                    name as option_name,
                    coalesce(before, 0) as previous_votes,
                    coalesce(now, 0) as option_votes))),
            change -> change.option_votes < change.previous_votes)"""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous": lag(struct("report_id", "counts", "is_new")).over(window)}

    return (
        with_lookback_columns(
            _union_with_new_flag(new, existing),
            CONTEST_PRECINCT_KEY,
            REPORT_ORDER,
            build_lag_columns,
        )
        .filter("previous is not null and (is_new or previous.is_new)")
        .withColumn("drops", expr(decreases_sql))
        .selectExpr(
            "report_id",
            *CONTEST_PRECINCT_KEY,
            "previous.report_id as previous_report_id",
            "drops",
        )
    )
