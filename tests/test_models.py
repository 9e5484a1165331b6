"""Test models and estimates against exact results where unique, and against error bounds otherwise."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tallyward.operators.analysis import sketches
from tallyward.operators.common.groups import DEFAULT_HOT_ROWS
from tallyward.operators.geography import map_classes
from tallyward.operators.models import projection, transfers, turnout_forecast
from tallyward.plans import models, outcomes, overviews, turnout
from tallyward.plans.common_sql import TURNOUTS, VOTE_ROWS
from tallyward.plans.live_sql import STREAM_LATEST_REPORTS
from tallyward.plans.models_sql import OPTION_CORRELATIONS
from tallyward.plans.outcomes_sql import RUNOFF_PAIRS
from tallyward.sources.archive import Archive
from tests.support.archives import (
    assert_same_rows,
    group_rows,
    query,
    read,
    collect_tuples,
)
from tests.support.geometry import components
from tests.support.results import (
    precinct_votes,
    build_precinct_profiles,
    result_rows,
    compute_turnouts,
)

parametrize_sharding = pytest.mark.parametrize("hot_rows", [DEFAULT_HOT_ROWS, 400])


def group_by_election(rows):
    return group_rows(sorted(collect_tuples(rows)), lambda row: row[0])


def within_cluster_sum_of_squares(clusters):
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def get_eligible_profiles(archive, min_distinct):
    return {
        election: (precincts, matrix)
        for election, (precincts, matrix) in build_precinct_profiles(archive).items()
        if len(precincts) >= 20
        and len(np.unique(matrix.round(12), axis=0)) >= min_distinct
    }


def check_blocs(archive, actual):
    expected = get_eligible_profiles(archive, 4)
    fitted_wcss = 0
    baseline_wcss = 0
    assigned_to_nearest = []
    assert actual.keys() == expected.keys()
    for election, (precincts, matrix) in expected.items():
        _, actual_precincts, blocs, distances = map(np.array, zip(*actual[election]))
        assert list(actual_precincts) == precincts and list(dict.fromkeys(blocs)) == [
            1,
            2,
            3,
            4,
        ]
        centroid_distances = np.array(
            [
                np.linalg.norm(matrix - matrix[blocs == bloc].mean(0), axis=1)
                for bloc in (1, 2, 3, 4)
            ]
        )
        assert distances == pytest.approx(
            centroid_distances[blocs - 1, np.arange(len(blocs))], abs=1e-7
        )
        assigned_to_nearest += list(distances <= centroid_distances.min(0) + 1e-7)
        fitted_wcss += (distances**2).sum()
        baseline_wcss += within_cluster_sum_of_squares(
            np.array_split(matrix[np.argsort(matrix[:, matrix.var(0).argmax()])], 4)
        )
    assert np.mean(assigned_to_nearest) >= 0.98 and fitted_wcss <= baseline_wcss


def check_axes(archive, actual):
    expected = get_eligible_profiles(archive, 2)
    assert actual.keys() == expected.keys()
    for election, (precincts, matrix) in expected.items():
        assert [row[1] for row in actual[election]] == precincts
        values = np.array([row[2:] for row in actual[election]])
        left_vectors, singular_values, _ = np.linalg.svd(
            matrix - matrix.mean(0), full_matrices=False
        )
        for axis in (0, 1):
            scores = left_vectors[:, axis] * singular_values[axis]
            assert values[:, axis] == pytest.approx(
                scores * np.sign(scores @ values[:, axis]), abs=1e-6
            )
            assert values[:, axis + 2] == pytest.approx(
                singular_values[axis] ** 2 / (singular_values**2).sum(), abs=1e-9
            )


def test_clustering_converges_beats_baseline_and_is_unchanged_by_sharding(
    spark, archive, hot_above
):
    unsharded = models.cluster_precincts(spark, archive).toArrow()
    check_blocs(archive, group_by_election(unsharded))
    hot_above(400)
    assert_same_rows(models.cluster_precincts(spark, archive), unsharded, 1e-6)


def test_clustering_requires_four_distinct_profiles_of_any_frequency(spark, build):
    rows = []
    for election, rare_yes_votes in ((1, [1, 2, 3]), (2, [1, 2])):
        for precinct, yes_votes in enumerate([7] * 30 + rare_yes_votes):
            key = (election, 1, f"{precinct:05d}")
            rows += [(*key, "Yes", yes_votes), (*key, "No", 9 - yes_votes)]
    archive = build(election_results=result_rows(*rows))
    actual = group_by_election(models.cluster_precincts(spark, archive))
    assert list(actual) == [1]
    check_blocs(archive, actual)
    check_axes(archive, group_by_election(models.precinct_voting_axes(spark, archive)))


@parametrize_sharding
def test_voting_axes_match_principal_components(spark, archive, hot_above, hot_rows):
    hot_above(hot_rows)
    check_axes(archive, group_by_election(models.precinct_voting_axes(spark, archive)))


def test_handles_sparse_profiles_from_many_local_contests(spark, build, hot_above):
    rng, rows = random.Random(5), []
    for precinct in range(750):
        yes_bias = rng.randint(0, 30)
        for contest in (0, *range(1 + precinct // 25 * 10, 11 + precinct // 25 * 10)):
            rows += [
                (
                    1,
                    contest,
                    f"{precinct:05d}",
                    name,
                    rng.randint(1, 9) + yes_bias * (name == "Yes"),
                )
                for name in ("Yes", "No")
            ]
    archive = build(election_results=result_rows(*rows))
    hot_above(16_000)
    check_axes(archive, group_by_election(models.precinct_voting_axes(spark, archive)))
    assert_same_rows(
        models.option_correlations(spark, archive), query(archive, OPTION_CORRELATIONS)
    )


def check_breaks(spark, archive):
    actual = group_by_election(turnout.natural_turnout_breaks(spark, archive))
    expected = {
        election: turnouts
        for election, turnouts in compute_turnouts(archive).items()
        if len(set(turnouts.values())) >= 5
    }
    assert {
        election: {row[1]: row[2] for row in rows} for election, rows in actual.items()
    } == expected
    fitted_wcss = baseline_wcss = 0
    for rows in actual.values():
        values, classes, means = map(np.array, zip(*sorted(row[2:] for row in rows)))
        assert set(classes) == {1, 2, 3, 4, 5} and list(classes) == sorted(classes)
        assert len(set(zip(values, classes))) == len(set(values))
        centroids = np.array(
            [values[classes == class_id].mean() for class_id in range(1, 6)]
        )
        assert means == pytest.approx(centroids[classes - 1])
        assert (
            abs(values - means) <= abs(values - centroids[:, None]).min(0) + 1e-4
        ).all()
        if len(values) <= 12:
            optimal_wcss = min(
                within_cluster_sum_of_squares(np.split(values, splits))
                for splits in combinations(range(1, len(values)), 4)
            )
            assert ((values - means) ** 2).sum() == pytest.approx(optimal_wcss)
        fitted_wcss += ((values - means) ** 2).sum()
        baseline_wcss += within_cluster_sum_of_squares(np.array_split(values, 5))
    assert fitted_wcss <= baseline_wcss


def test_natural_breaks(spark, archive):
    check_breaks(spark, archive)


def test_natural_breaks_with_large_elections_and_nearly_equal_turnouts(spark, build):
    rng = random.Random(2)
    ballots = {
        1: [int(rng.gauss(500_000, 9000)) for _ in range(9000)] + [2_000_000_000],
        2: range(500_000, 500_005),
        3: [1, 2, 3, 4, 4],
        4: [int(rng.gauss(500_000, 99_000)) for _ in range(20_000)]
        + [120_000_000, 640_000_000, 910_000_000],
    }
    rows = [
        (election, 0, f"{precinct:05d}", name, count)
        for election, counts in ballots.items()
        for precinct, ballots_cast in enumerate(counts)
        for name, count in (("registered", 1_000_000), ("ballots", ballots_cast))
    ]
    check_breaks(spark, build(election_results=result_rows(*rows)))


def test_breaks_converge_to_true_class_means_from_poor_initialization(spark):
    turnout_df = spark.range(5).selectExpr(
        "1 as election_id", "explode(array(id + 0d, id + 0.1d)) as turnout"
    )
    initial_breaks_df = spark.sql(
        "select 1 as election_id, array(1d, 1.1d, 2d, 4d) as breaks"
    )
    legend = (
        map_classes.refine_class_breaks(turnout_df, initial_breaks_df).first().legend
    )
    assert [entry.mean for entry in legend] == pytest.approx(
        [0.05, 1.05, 2.05, 3.05, 4.05]
    )


def test_fit_rates_raises_when_not_converged():
    first_round = np.random.default_rng(1).integers(90, 110, (50, 3))
    matrix = np.column_stack(
        [np.ones(50), first_round @ [[1, 0], [0, 1], [0.3, 0.5]], first_round]
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        transfers.fit_rates(matrix.T @ matrix, sweeps=2)


def minimize_transfer_error(first_round, runoff):
    """Return the RMSE of transfer rates fitted by block coordinate descent.

    Each step updates one option's rates, trying the unconstrained optimum and its projection onto
    each edge of the feasible simplex.
    """
    rates = np.zeros((first_round.shape[1], 2))
    for option in list(np.flatnonzero(first_round.any(0))) * 300:
        column = first_round[:, option]
        x, y = rates[option] + column @ (runoff - first_round @ rates) / (
            column @ column
        )
        projected_x = min(max((1 + x - y) / 2, 0), 1)
        trial_rates = [
            (x, y),
            (min(max(x, 0), 1), 0),
            (0, min(max(y, 0), 1)),
            (projected_x, 1 - projected_x),
        ]
        rates[option] = min(
            (p for p in trial_rates if min(p) >= 0 and sum(p) <= 1),
            key=lambda p: math.dist(p, (x, y)),
        )
    return np.sqrt(((first_round @ rates - runoff) ** 2).mean())


def test_transfer_rates_are_feasible_and_minimize_rmse(spark, archive):
    def build_vote_matrix(contest, precincts, names):
        return np.array(
            [
                [votes[contest][precinct].get(name, 0) for name in sorted(names)]
                for precinct in precincts
            ]
        )

    votes = precinct_votes(archive)
    actual = group_rows(
        sorted(collect_tuples(models.runoff_vote_transfers(spark, archive))),
        lambda row: row[:4],
    )
    shared_precincts = {
        row[:4]: votes[row[:2]].keys() & votes[row[2:4]].keys()
        for row in collect_tuples(query(archive, RUNOFF_PAIRS))
    }
    assert actual and actual.keys() == {
        pair for pair, precincts in shared_precincts.items() if len(precincts) >= 10
    }
    for pair, rows in actual.items():
        first_round = build_vote_matrix(
            pair[:2], shared_precincts[pair], {row[4] for row in rows}
        )
        runoff = build_vote_matrix(
            pair[2:], shared_precincts[pair], {row[5] for row in rows}
        )
        rates = np.array([row[7] for row in rows]).reshape(-1, 2)
        ((precinct_count, rmse),) = {(row[6], row[8]) for row in rows}
        assert (
            precinct_count == len(first_round)
            and rates.min() >= 0
            and rates.sum(1).max() <= 1
        )
        assert rmse == pytest.approx(
            np.sqrt(((first_round @ rates - runoff) ** 2).mean()), abs=1e-5
        )
        assert rmse <= 1.01 * minimize_transfer_error(first_round, runoff) + 0.05


def test_long_names_are_clustered_like_short_names(spark, build):
    names = [f"Ann {'a' * length}" for length in [*range(55, 70), 900, 901, 903]]
    results = result_rows(*[(1, 1, "01001", name, 1) for name in names])
    actual_df = outcomes.candidate_name_clusters(spark, build(election_results=results))
    assert_same_rows(
        actual_df.select("option_name", "cluster_size"),
        list(zip(names, [15] * 15 + [2, 2, 1])),
    )


def test_recovers_transfer_rates_with_many_write_ins(spark, build):
    rng = np.random.default_rng(3)
    rows = [(1, 1, "00000", "Zed Without Votes", 0)]
    for precinct in range(900):
        ann, bo, cy = (10 * rng.integers(1, 50, 3)).tolist()
        first_round = {"Ann": ann, "Bo": bo, "Cy": cy, f"Write-in {precinct % 200}": 1}
        runoff = {"Ann": ann + 3 * cy // 10, "Bo": bo + cy // 2}
        for election, votes in enumerate([first_round, runoff], 1):
            rows += [
                (election, 1, f"{precinct:05d}", name, count)
                for name, count in votes.items()
            ]
    actual = collect_tuples(
        models.runoff_vote_transfers(spark, build(election_results=result_rows(*rows)))
    )
    rates = {row[4:6]: row[7] for row in actual}
    assert len(rates) == 2 * 204 and {row[6] for row in actual} == {900}
    expected = {
        ("Ann", "Ann"): 1,
        ("Cy", "Ann"): 0.3,
        ("Cy", "Bo"): 0.5,
        ("Zed Without Votes", "Bo"): 0,
    }
    assert {key: rates[key] for key in expected} == pytest.approx(expected, abs=0.01)


def test_turnout_forecast_beats_precinct_mean_baseline(spark, realistic_archive):
    sql = f"""with {TURNOUTS}
        select year, election_id, precinct_id, turnout from turnouts natural join election_years"""
    observed = [row for row in collect_tuples(query(realistic_archive, sql)) if row[0]]
    latest_year = max(observed)[0]
    history = group_rows(
        (row for row in observed if row[0] < latest_year), lambda row: row[2]
    )
    global_mean = statistics.mean(row[3] for rows in history.values() for row in rows)
    forecast = collect_tuples(models.predict_precinct_turnout(spark, realistic_archive))
    assert sorted(row[:3] for row in forecast) == sorted(
        row[1:] for row in observed if row[0] == latest_year
    )
    assert all(0 <= row[3] <= 1 for row in forecast)
    baseline = [
        (
            statistics.mean(r[3] for r in history[row[1]])
            if row[1] in history
            else global_mean
        )
        for row in forecast
    ]
    median_errors = [
        statistics.median(
            abs(row[2] - prediction) for row, prediction in zip(forecast, predictions)
        )
        for predictions in ([r[3] for r in forecast], baseline)
    ]
    assert median_errors[0] <= 0.8 * median_errors[1]


def test_turnout_forecast_has_no_target_leakage(spark, archive, build):
    source = Archive(spark, archive)
    forecast = collect_tuples(models.predict_precinct_turnout(spark, archive))
    is_target_election = col("election_id").isin([row[0] for row in forecast])
    perturbed_df = source.results().withColumn(
        "option_votes",
        when(is_target_election & expr("option_name != 'registered'"), 1).otherwise(
            col("option_votes")
        ),
    )
    forecast_dfs = [
        turnout_forecast.forecast_turnout(results_df, source.elections()).drop(
            "actual_turnout"
        )
        for results_df in (source.results(), perturbed_df)
    ]
    assert_same_rows(*forecast_dfs)
    no_history_archive = build(
        election_results=result_rows(
            (1, 0, "01001", "registered", 10), (1, 0, "01001", "ballots", 9)
        )
    )
    assert collect_tuples(
        models.predict_precinct_turnout(spark, no_history_archive)
    ) == [(1, "01001", 0.9, 0.5)]


def test_projection_beats_early_count_without_late_report_leakage(
    spark, realistic_archive
):
    reports = defaultdict(lambda: defaultdict(Counter))
    for *contest, _, name, votes, report_id, sent_at in collect_tuples(
        query(realistic_archive, STREAM_LATEST_REPORTS)
    ):
        if name not in ("registered", "ballots"):
            reports[tuple(contest)][sent_at, report_id][name] = votes
    expected, late_ids = [], []
    for contest, counts in reports.items():
        report_keys = sorted(key for key, votes in counts.items() if votes.total() > 0)
        if len(report_keys) >= 20:
            early_votes, final_votes = (
                sum(map(counts.get, keys), Counter())
                for keys in (report_keys[: len(report_keys) // 2], report_keys)
            )
            names = {name for key in report_keys for name in counts[key]}
            expected += [
                (
                    *contest,
                    name,
                    early_votes[name] / early_votes.total(),
                    final_votes[name] / final_votes.total(),
                )
                for name in names
            ]
            late_ids += [
                report_id for _, report_id in report_keys[len(report_keys) // 2 :]
            ]

    actual = collect_tuples(models.project_final_shares(spark, realistic_archive))
    assert_same_rows([row[:5] for row in actual], expected)
    for rows in group_rows(actual, lambda row: row[:2]).values():
        assert min(row[5] for row in rows) >= 0 and sum(
            row[5] for row in rows
        ) == pytest.approx(1)
    assert sum(abs(row[5] - row[4]) for row in actual) <= 0.9 * sum(
        abs(row[3] - row[4]) for row in actual
    )

    source = Archive(spark, realistic_archive)
    squared_votes_sql = "transform(votes, v -> struct(v.option_name, v.option_votes * v.option_votes as option_votes))"
    perturbed_df = source.reports().withColumn(
        "votes", expr(f"if(report_id in {tuple(late_ids)}, {squared_votes_sql}, votes)")
    )
    recomputed_df = projection.project_shares(perturbed_df, source.results()).drop(
        "final_share"
    )
    assert_same_rows(recomputed_df, [(*row[:4], row[5]) for row in actual])


def test_approx_distinct_counts_are_within_tolerance(spark, archive):
    results = read(archive, "election_results")
    periods = {
        ("all", None): results,
        **group_rows(results, lambda row: ("year", row["year"])),
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(overviews.approx_distinct_rollup(spark, archive))
    }
    assert actual.keys() == periods.keys()
    for period, rows in periods.items():
        precincts = {row["precinct_id"] for row in rows} - {None}
        contests = {(row["election_id"], row["contest_id"]) for row in rows}
        options = {row["option_name"] for row in rows}
        record_count, *estimates = actual[period]
        assert record_count == len(rows)
        assert estimates == pytest.approx(
            [len(precincts), len(contests), len(options)], rel=0.05, abs=2
        )


def test_share_quantiles(spark, archive):
    sql = f"""with {VOTE_ROWS} select election_id, contest_id, option_name, list_sort(list(option_percent))
              from vote_rows where total_votes > 0 and isfinite(option_percent) group by all"""
    expected = {row[:3]: row[3] for row in collect_tuples(query(archive, sql))}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(overviews.approx_share_quantiles(spark, archive))
    }
    assert actual.keys() == expected.keys()
    for key, (count, minimum, *quantiles, maximum) in actual.items():
        values = expected[key]
        rank_tolerance = 0.01 * count + 1
        assert (count, minimum, maximum) == (
            len(values),
            values[0],
            values[-1],
        ) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            assert (
                quantile in values
                and min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize(("min_share", "counters"), [(0.002, 10_000), (0.05, 40)])
def test_frequent_options(spark, archive, min_share, counters):
    sql = f"""with {VOTE_ROWS}
        select option_name, sum(option_votes)::bigint from vote_rows where option_votes > 0 group by all"""
    exact_votes = dict(collect_tuples(query(archive, sql)))
    total = sum(exact_votes.values())
    actual = collect_tuples(
        sketches.find_frequent_options(
            Archive(spark, archive).results(), min_share, counters
        )
    )
    assert (
        {row[0] for row in actual}
        >= {name for name, votes in exact_votes.items() if votes >= min_share * total}
        != set()
    )
    for name, estimate, reported_total in actual:
        assert (
            reported_total == total
            and 0 <= exact_votes[name] - estimate <= total / counters
        )
        assert exact_votes[name] >= (min_share - 1 / counters) * total


def test_name_clusters_match_brute_force_comparison(spark, archive):
    def normalize_name(name):
        words = [
            word for word in name.lower().split(" ") if word and word[0] not in "'\""
        ]
        return " ".join(
            word for word in words if not (len(word) == 2 and word[1] == ".")
        )

    def is_within_one_edit(a, b):
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    option_wards = collect_tuples(
        query(
            archive,
            f"with {VOTE_ROWS} select distinct option_name, ward from vote_rows",
        )
    )
    normalized = {name: normalize_name(name) for name, _ in option_wards}
    rows_by_ward = group_rows(
        (
            row
            for row in option_wards
            if row[1] is not None and " " in normalized[row[0]]
        ),
        lambda row: row[1],
    )
    pairs = {
        (a, b)
        for rows in rows_by_ward.values()
        for (a, _), (b, _) in combinations(rows, 2)
    }
    clusters = components(
        normalized,
        [(a, b) for a, b in pairs if is_within_one_edit(normalized[a], normalized[b])],
    )
    assert max(map(len, clusters.values())) > 2
    expected = [
        (name, min(cluster), len(cluster)) for name, cluster in clusters.items()
    ]
    assert_same_rows(outcomes.candidate_name_clusters(spark, archive), expected)
