"""Election-night streaming jobs. Results are independent of arrival order, redelivery and batch size.

Spark's state store determines what is new in each batch: a first delivery, or a report that supersedes its
precinct's latest one. It also supplies a precinct's report history to the jobs that compare against it. Tables
are then updated incrementally, for only the precincts that changed.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyward import schemas
from tallyward.operators.analysis import reports
from tallyward.operators.common.groups import drop_copies
from tallyward.operators.geography.vintages import (
    build_effective_periods,
    join_effective_boundary,
)
from tallyward.operators.ingest.contest_files import (
    attach_contest_name,
    attach_election,
)
from tallyward.runtime import materialize
from tallyward.schemas import (
    CONTEST_KEY,
    CONTEST_OPTION_KEY,
    CONTEST_PRECINCT_KEY,
    ELECTION_PRECINCT_KEY,
)
from tallyward.sources.database import Database
from tallyward.streaming.history import with_history
from tallyward.streaming.job import StreamJob
from tallyward.streaming.live_table import LiveTable, StagedBatch, upsert_by, sum_by

_CONTEST_FIELDS = "election_id bigint, contest_id bigint"
_PRECINCT_FIELDS = f"{_CONTEST_FIELDS}, precinct_id string"
_REPORT_SCHEMA = f"{_PRECINCT_FIELDS}, reported_at timestamp, report_id bigint, counts {schemas.REPORT_COUNTS_TYPE}"


class ReportJob(StreamJob):
    """A job that writes its streaming output to `log` and may `publish` derived tables from it."""

    log: LiveTable

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated, or Spark will not commit its state.
        staged_batch = self.log.stage(batch_df, batch_id)
        if not self.log.holds(batch_id):
            self.publish(staged_batch)
            self.log.commit(staged_batch)

    def publish(self, batch: StagedBatch) -> None:
        """Update derived tables. `batch` is not committed yet, so `log` still returns the rows it supersedes."""


class _LatestReportJob(ReportJob):
    """Upserts the latest report for each contest and precinct into `log`."""

    output_mode = "update"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        self.log = self._table(
            "latest", _REPORT_SCHEMA, upsert_by(CONTEST_PRECINCT_KEY)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return reports.latest_reports(reports.get_valid_reports(stream_df))


class _HistoryJob(StreamJob):
    """Compares new reports with precinct history. `log` stores the history of precincts over the state limit."""

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        self.log = self._table("crowded_precincts", _REPORT_SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return with_history(
            drop_copies(
                reports.get_valid_reports(stream_df).drop("received_at"), "report_id"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated, or Spark will not commit its state.
        reports_df = materialize(batch_df)
        if not self.log.holds(batch_id):
            new_df, state_history_df, overflow_df = (
                reports_df.filter(condition).drop("is_new", "is_crowded")
                for condition in ("is_new", "not is_new", "is_crowded")
            )
            logged_history_df = self.log.read(
                only=overflow_df.select(*ELECTION_PRECINCT_KEY)
            )
            self.revise(
                new_df, state_history_df.unionByName(logged_history_df), batch_id
            )
            self.log.commit(self.log.stage(overflow_df, batch_id))

    @abstractmethod
    def revise(self, new_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the reports in `new_df`."""


class LatestReports(_LatestReportJob):
    """Maintains each precinct's current counts. Invalid reports go to `quarantine`."""

    name = "latest_reports"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        self.quarantine = self._table(
            "quarantine", f"{schemas.PRECINCT_REPORTS_SCHEMA}, reason string"
        )

    def start(self, stream_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        quarantine_writer = reports.get_invalid_reports(
            stream_df
        ).writeStream.foreachBatch(self.quarantine.apply)
        return [
            *super().start(stream_df, **trigger),
            self._launch(quarantine_writer, "quarantine_checkpoint", trigger),
        ]

    def result(self) -> DataFrame:
        return self.log.read().selectExpr(
            *CONTEST_PRECINCT_KEY, "inline(counts)", "report_id", "reported_at"
        )


class LiveTotals(_HistoryJob):
    """Maintains running vote totals. A new report adds its votes and retracts those of the one it supersedes."""

    name = "live_totals"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        schema = (
            f"{_CONTEST_FIELDS}, option_name string, votes bigint, precincts bigint"
        )
        self._totals = self._table("totals", schema, sum_by(CONTEST_OPTION_KEY))

    def revise(self, new_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        before_df = reports.latest_reports(history_df)
        after_df = reports.latest_reports(history_df.unionByName(new_df))
        self._totals.apply(
            reports.compute_scoreboard_deltas(after_df, 1).union(
                reports.compute_scoreboard_deltas(before_df, -1)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return reports.build_scoreboard(self._totals.read())


class LiveMap(_LatestReportJob):
    """Maintains each precinct's current leader, enriched with the contest name and precinct boundary."""

    name = "live_map"

    def __init__(
        self, database: Database, elections: DataFrame, boundaries: DataFrame
    ) -> None:
        super().__init__(database)
        self._elections = materialize(elections)
        self._periods = materialize(build_effective_periods(boundaries))
        map_fields = "contest_name string, precinct_geometry_id bigint, leader string, precinct_votes bigint"
        self._map = self._table(
            "map", f"{_PRECINCT_FIELDS}, {map_fields}", upsert_by(CONTEST_PRECINCT_KEY)
        )

    def publish(self, batch: StagedBatch) -> None:
        leaders_df = attach_election(
            reports.find_precinct_leaders(batch.rows), self._elections
        ).filter("catalogued")
        enriched_df = attach_contest_name(
            leaders_df.selectExpr("*", "string(contest_id) race_key"), self._elections
        )
        self._map.apply(
            join_effective_boundary(enriched_df, self._periods), batch.batch_id
        )

    def result(self) -> DataFrame:
        return self._map.read().filter("precinct_votes is not null")


class LeadChanges(_HistoryJob):
    """Tracks lead changes per contest. A late-arriving report recomputes its contest's timeline."""

    name = "lead_changes"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        deltas_schema = (
            f"{_CONTEST_FIELDS}, option_name string, as_of timestamp, votes bigint"
        )
        self._moves = self._table(
            "movements", deltas_schema, sum_by([*CONTEST_OPTION_KEY, "as_of"])
        )
        changes_type = "array<struct<as_of timestamp, leader string, previous_leader string, leader_votes bigint>>"
        self._timelines = self._table(
            "timelines",
            f"{_CONTEST_FIELDS}, changes {changes_type}",
            upsert_by(CONTEST_KEY),
        )

    def revise(self, new_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        self._moves.apply(
            reports.movements(
                *map(reports.latest_by_quarter_hour, (new_df, history_df))
            ),
            batch_id,
        )

        leaders_df = reports.compute_leader_history(
            self._moves.read(only=new_df.select(*CONTEST_KEY))
        )
        change_expr = "if(leader <=> previous_leader, null, struct(as_of, leader, previous_leader, leader_votes))"
        timelines_df = leaders_df.groupBy(*CONTEST_KEY).agg(
            expr(f"collect_list({change_expr}) as changes")
        )
        self._timelines.apply(timelines_df, batch_id)

    def result(self) -> DataFrame:
        return self._timelines.read().selectExpr(*CONTEST_KEY, "inline(changes)")


class Corrections(_HistoryJob):
    """Alerts on count decreases. Late reports are ordered by event time and retract alerts they invalidate."""

    name = "corrections"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        drops_type = "array<struct<option_name string, previous_votes bigint, option_votes bigint>>"
        schema = f"report_id bigint, {_PRECINCT_FIELDS}, previous_report_id bigint, drops {drops_type}"
        self._alerts = self._table("alerts", schema, upsert_by(["report_id"]))

    def revise(self, new_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        self._alerts.apply(reports.find_count_decreases(new_df, history_df), batch_id)

    def result(self) -> DataFrame:
        decreases_df = self._alerts.read().selectExpr("*", "inline(drops)")
        count_cols = ["previous_votes", "option_votes"]
        return decreases_df.select(
            "report_id",
            "option_name",
            *CONTEST_PRECINCT_KEY,
            "previous_report_id",
            *count_cols,
        )


class ReportingWindows(ReportJob):
    """Aggregates reporting activity per election and 15-minute window. State is per precinct to avoid hot keys."""

    name = "reporting_windows"
    output_mode = "update"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        schema = (
            "election_id bigint, window_start timestamp, precinct_id string, "
            "reports bigint, late_reports bigint, max_delay bigint"
        )
        self.log = self._table(
            "activity", schema, upsert_by([*ELECTION_PRECINCT_KEY, "window_start"])
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return reports.summarize_precinct_activity(stream_df)

    def result(self) -> DataFrame:
        return reports.reporting_windows(self.log.read())


class OvervoteAlerts(_HistoryJob):
    """Alerts when votes exceed ballots. Each alert is emitted once, when both of its reports have arrived."""

    name = "overvote_alerts"

    def __init__(self, database: Database) -> None:
        super().__init__(database)
        schema = f"vote_report_id bigint, turnout_report_id bigint, {_PRECINCT_FIELDS}, votes bigint, ballots bigint"
        self._alerts = self._table("alerts", schema)

    def revise(self, new_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        self._alerts.apply(
            reports.find_overvotes(*map(reports.report_totals, (new_df, history_df))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
