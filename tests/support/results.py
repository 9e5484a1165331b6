"""Helpers that compute an archive's turnout and vote shares as plain dictionaries."""

from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np

from tallyward.plans.common_sql import PRECINCT_VOTES, TURNOUTS
from tests.support.archives import group_rows, query, read, collect_tuples


def result_rows(*rows, year=2020):
    """Rows of the results table from (election_id, contest_id, precinct_id, option_name, option_votes)."""
    table = []
    for row_id, (election, contest, precinct, option, votes) in enumerate(rows, 1):
        metadata = (year, f"3/{election % 28 + 1}/{year}", election, contest, "Mayor")
        table.append((row_id, *metadata, precinct, "1", "1", 0, option, votes, 0.0))
    return table


def vote_rows(archive) -> list[dict]:
    results = read(archive, "election_results")
    return [
        row for row in results if row["option_name"] not in ("registered", "ballots")
    ]


def group_rows_by_precinct(archive) -> dict[tuple, list[dict]]:
    """Group vote rows by election, contest and precinct."""
    return group_rows(
        vote_rows(archive), itemgetter("election_id", "contest_id", "precinct_id")
    )


def tally_votes(rows: list[dict]) -> Counter:
    votes = Counter()
    for row in rows:
        votes[row["option_name"]] += row["option_votes"]
    return votes


def get_sole_winner(votes: Counter) -> str | None:
    (leader, top_votes), *others = votes.most_common()
    return leader if top_votes > max([0, *(count for _, count in others)]) else None


def margin(votes: Counter) -> float | None:
    top_votes, runner_up_votes, *_ = [*sorted(votes.values(), reverse=True), 0]
    return (top_votes - runner_up_votes) / votes.total() if votes.total() > 0 else None


def get_latest_year(rows: list[dict]) -> int | None:
    return max((row["year"] for row in rows if row["year"] is not None), default=None)


def compute_turnouts(archive) -> dict[int, dict[str, float]]:
    turnouts = defaultdict(dict)
    sql = f"with {TURNOUTS} select election_id, precinct_id, turnout from turnouts"
    for election, precinct, turnout in collect_tuples(query(archive, sql)):
        turnouts[election][precinct] = turnout
    return turnouts


def precinct_votes(archive) -> dict[tuple[int, int], dict[str, dict[str, int]]]:
    """Return vote counts keyed by (election, contest), then precinct, then option."""
    votes_by_contest = defaultdict(lambda: defaultdict(dict))
    for election, contest, precinct, option, votes, _ in collect_tuples(
        query(archive, f"with {PRECINCT_VOTES} from precinct_options")
    ):
        votes_by_contest[election, contest][precinct][option] = votes
    return votes_by_contest


def build_precinct_profiles(archive) -> dict[int, tuple[list[str], np.ndarray]]:
    """Return each election's sorted precincts and vote share matrix, imputing missing shares with the mean."""
    profiles = {}
    for election, contests in group_rows(
        precinct_votes(archive).items(), lambda item: item[0][0]
    ).items():
        precincts = sorted(
            {precinct for _, tallies in contests for precinct in tallies}
        )
        columns = defaultdict(dict)
        for contest, tallies in contests:
            for precinct, votes in tallies.items():
                for option in votes if sum(votes.values()) > 0 else ():
                    columns[contest, option][precinct] = votes[option] / sum(
                        votes.values()
                    )
        means = [np.mean(list(shares.values())) for shares in columns.values()]
        matrix = [
            [
                shares.get(precinct, mean)
                for shares, mean in zip(columns.values(), means)
            ]
            for precinct in precincts
        ]
        profiles[election] = precincts, np.array(matrix)
    return profiles
