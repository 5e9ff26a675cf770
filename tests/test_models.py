"""Test ratings against reference implementations and forecast accuracy on held-out matches."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorebook.models.effects import compute_adjusted_rates
from scorebook.models.styles import SHARE_COLUMNS, cluster_styles
from scorebook.operators.skew import TASK_ROWS_SETTING
from scorebook.plans import models
from scorebook.schemas import STORED_TABLES
from tests.support.costs import last_shuffle_row_counts, stage_costs
from tests.support.graphs import make_league_balls
from tests.support.invented import ball_row
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    read_table,
    collect_dicts,
    run_duckdb,
    write_tables,
)

DECIDED_MATCHES_SQL = """
    SELECT m.id AS match_id, coalesce(gender, '') AS gender, date,
           min(team) AS team_a, max(team) AS team_b, (winner = min(team))::INT AS a_won
    FROM match_info AS m JOIN innings ON match_id = m.id
    WHERE team <> ''
    GROUP BY m.id, gender, date, winner
    HAVING count(DISTINCT team) = 2 AND bool_or(team = winner)
"""
DATED_BALLS_SQL = """
    SELECT d.*, coalesce(runs_batter, 0) AS runs, date >= '2021-01-01' AS held_out
    FROM deliveries AS d JOIN match_info AS m ON m.id = match_id
    WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL AND date <> ''
"""


def query(folder, sql):
    return run_duckdb(folder, sql).to_pylist()


def column_array(rows, name):
    return np.array([row[name] for row in rows])


def test_elo(spark, data_dir):
    valid_matches_sql = (
        f"FROM ({DECIDED_MATCHES_SQL}) WHERE try_cast(date AS DATE)::VARCHAR = date"
    )
    matches = query(data_dir, f"SELECT *, date[:7] AS rating_month {valid_matches_sql}")
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, month_matches in sorted(group_rows(matches, "rating_month").items()):
        results = defaultdict(list)
        for match in month_matches:
            a = (match["gender"], match["team_a"])
            b = (match["gender"], match["team_b"])
            win_probability = 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400))
            results[a].append((match["a_won"], win_probability))
            results[b].append((1 - match["a_won"], 1 - win_probability))
        for team, team_results in results.items():
            wins, expected_wins = map(sum, zip(*team_results))
            ratings[team] += 20 * (wins - expected_wins)
            expected.append((*team, month, len(team_results), wins, ratings[team]))
    assert expected
    assert_same_rows(models.team_elo_ratings(spark, data_dir), expected)


def test_adjusted_rates_match_ridge_regression(spark, data_dir):
    balls = query(
        data_dir,
        "FROM deliveries WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL",
    )
    pairs = [
        [(ball[f"{role}_id"], role) for role in ("batter", "bowler")] for ball in balls
    ]
    key_index = {
        key: n for n, key in enumerate({key for pair in pairs for key in pair})
    }
    mean = np.mean([ball["runs_batter"] or 0 for ball in balls])
    gram_matrix = np.zeros((len(key_index), len(key_index)))
    runs = np.zeros(len(key_index))
    for pair, ball in zip(pairs, balls):
        indices = [key_index[key] for key in pair]
        gram_matrix[np.ix_(indices, indices)] += 1
        runs[indices] += ball["runs_batter"] or 0
    counts = gram_matrix.diagonal()
    effects = np.linalg.solve(
        gram_matrix + 60 * np.eye(len(key_index)), runs - mean * counts
    )
    expected = [
        (
            *key,
            int(counts[n]),
            float(100 * runs[n] / counts[n]),
            float(100 * (mean + effects[n])),
        )
        for key, n in key_index.items()
    ]
    assert_same_rows(models.opponent_adjusted_rates(spark, data_dir), expected)


def test_intervals_match_larger_bootstrap_and_are_deterministic(spark, data_dir):
    batter_innings = query(
        data_dir,
        """
        SELECT batter_id, count(*) AS balls, sum(coalesce(runs_batter, 0))::BIGINT AS runs
        FROM deliveries WHERE batter_id IS NOT NULL GROUP BY batter_id, inning_id ORDER BY ALL
        """,
    )
    careers = {
        batter: rows
        for batter, rows in group_rows(batter_innings, "batter_id").items()
        if len(rows) >= 5
    }
    intervals = collect_dicts(
        models.strike_rate_intervals(spark, data_dir).orderBy("batter_id")
    )
    assert [row["batter_id"] for row in intervals] == sorted(careers)

    rng, close_count = np.random.default_rng(0), 0
    for row in intervals:
        balls, runs = (
            column_array(careers[row["batter_id"]], name) for name in ("balls", "runs")
        )
        assert row["innings_count"] == len(balls)
        assert row["strike_rate"] == pytest.approx(100 * runs.sum() / balls.sum())
        innings_rates = 100 * runs / balls
        assert (
            innings_rates.min()
            <= row["rate_low"]
            <= row["rate_high"]
            <= innings_rates.max()
        )
        resamples = rng.integers(len(balls), size=(5000, len(balls)))
        p2, p9, p91, p98 = np.percentile(
            100 * runs[resamples].sum(1) / balls[resamples].sum(1), [2, 9, 91, 98]
        )
        close_count += p2 <= row["rate_low"] <= p9 and p91 <= row["rate_high"] <= p98
    assert close_count >= 0.97 * len(intervals)
    assert_same_rows(models.strike_rate_intervals(spark, data_dir), intervals)


def read_profiles(folder):
    profiles = {}
    for batter, balls in group_rows(
        read_table(folder, "deliveries"), "batter_id"
    ).items():
        run_counts = Counter(ball["runs_batter"] or 0 for ball in balls)
        counts = [
            run_counts[0],
            run_counts[1] + run_counts[2] + run_counts[3],
            run_counts[4],
            run_counts[6],
        ]
        if batter is not None and len(balls) >= 60:
            profiles[batter] = [count / len(balls) for count in counts]
    return profiles


def test_similar_batters_are_exact_nearest_neighbours(spark, data_dir):
    profiles, expected = read_profiles(data_dir), []
    for batter, profile in profiles.items():
        neighbours = sorted(
            (math.dist(profile, p), other)
            for other, p in profiles.items()
            if other != batter
        )
        expected += [
            (batter, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(models.similar_batters(spark, data_dir), expected)


def test_style_clusters_are_compact_ordered_and_deterministic(spark, small_dir, store):
    clustered_df = models.batter_style_clusters(spark, small_dir, store.folder)
    batters = collect_dicts(clustered_df)
    assert {
        row["batter_id"]: [row[s] for s in SHARE_COLUMNS] for row in batters
    } == read_profiles(small_dir)

    points = np.array([[row[share] for share in SHARE_COLUMNS] for row in batters])
    styles = column_array(batters, "style")
    centres = np.array([points[styles == style].mean(axis=0) for style in (1, 2, 3, 4)])
    centres_df = store.latest().read("style_centres").select("style", *SHARE_COLUMNS)
    assert_same_rows(
        centres_df, [(n, *centre) for n, centre in enumerate(centres.tolist(), 1)]
    )
    assert sorted(centres[:, -1]) == list(centres[:, -1])
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == styles).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(
        cluster_styles(clustered_df.drop("style").repartition(3), store), batters
    )


def test_four_distinct_profiles_yield_four_clusters(spark, store):
    six_shares = [0.0] * 200 + [0.001, 0.002, 0.9]
    rows = [
        (f"b{n}", 60, 1 - share, 0.0, 0.0, share) for n, share in enumerate(six_shares)
    ]
    clustered_df = cluster_styles(
        spark.createDataFrame(rows, ["batter_id", "balls", *SHARE_COLUMNS]), store
    )
    expected = list(enumerate(sorted(set(six_shares)), 1))
    assert_same_rows(clustered_df.select("style", "six_share").distinct(), expected)


def test_splits_namesakes_but_not_transferred_players(spark, tmp_path):
    matches = [
        ("male", "2019-06-01", "Reds", ["smith", "mover", "fellow"]),
        ("male", "2019-06-01", "Golds", ["smith"]),
        ("male", "2020-06-01", "Blues", ["smith", "mover", "fellow"]),
        ("male", "2020-06-01", "Golds", ["smith"]),
        ("female", "2021-06-01", "Reds", ["smith"]),
        ("male", None, "Reds", ["smith", "undated"]),
    ]
    tables = {name: [] for name in STORED_TABLES}
    for n, (gender, date, team, batters) in enumerate(matches):
        tables["match_info"].append({"id": n, "gender": gender, "date": date})
        for inning_id, name in enumerate([team, f"Visitors {n}"], 2 * n):
            tables["innings"].append({"id": inning_id, "match_id": n, "team": name})
        for ball_id, batter in enumerate(batters, 10 * n):
            ball = ball_row(ball_id, batter, f"v{n}", inning_id=2 * n, match_id=n)
            tables["deliveries"].append(ball)

    stints_df = models.namesake_split(spark, write_tables(tmp_path, **tables))
    stints_df = stints_df.where("player_id IN ('smith', 'mover', 'v0', 'undated')")
    assert_same_rows(
        stints_df.select(
            "player_id", "people", "person_no", "gender", "team", "match_count"
        ),
        [
            ("smith", 3, 1, "male", "Golds", 2),
            ("smith", 3, 2, "male", "Reds", 1),
            ("smith", 3, 2, "male", "Blues", 1),
            ("smith", 3, 3, "female", "Reds", 1),
            ("mover", 1, 1, "male", "Reds", 1),
            ("mover", 1, 1, "male", "Blues", 1),
            ("v0", 1, 1, "male", "Visitors 0", 1),
            ("undated", 1, 1, None, None, 1),
        ],
    )


def test_common_name_resolves_to_most_people(spark, small_dir):
    stints = collect_dicts(models.namesake_split(spark, small_dir))
    people_per_name = Counter({row["name"]: row["people"] for row in stints})
    assert people_per_name.most_common(1)[0][0] == "T Quorvane"
    assert list(people_per_name.values()).count(1) > 0.95 * len(people_per_name)


def test_chase_probability_beats_base_rate(spark, small_dir, tmp_path):
    balls = query(
        small_dir,
        """
        SELECT d.id, inning_id, (winner = team)::INT AS won, date >= '2021-01-01' AS held_out
        FROM deliveries AS d
        JOIN innings AS i ON i.id = inning_id JOIN match_info AS m ON m.id = i.match_id
        WHERE target_runs > 0 AND target_overs > 0 AND team <> '' AND winner <> '' AND date <> ''
        """,
    )
    split = group_rows(balls, "held_out")
    predictions_df = models.chase_win_probability(spark, small_dir, str(tmp_path))
    assert_same_rows(predictions_df.drop("win_probability"), split[True])
    rows = collect_dicts(predictions_df)
    won = column_array(rows, "won")
    base_rate = column_array(split[False], "won").mean()
    brier_score = np.mean((column_array(rows, "win_probability") - won) ** 2)
    assert brier_score <= 0.7 * np.mean((base_rate - won) ** 2)
    assert list(tmp_path.glob("model-*/metadata"))


def test_winner_forecast_beats_random_baseline(spark, small_dir):
    predictions_df = models.match_winner_forecast(spark, small_dir)
    held_out = query(
        small_dir, f"FROM ({DECIDED_MATCHES_SQL}) WHERE date >= '2021-01-01'"
    )
    assert_same_rows(predictions_df.drop("a_probability"), held_out)
    rows = collect_dicts(predictions_df)
    assert (
        np.mean(
            (column_array(rows, "a_probability") - column_array(rows, "a_won")) ** 2
        )
        <= 0.24
    )


def test_total_forecast_beats_format_mean_baseline(spark, small_dir):
    innings = query(
        small_dir,
        """
        SELECT inning_id, overs, date >= '2021-01-01' AS held_out,
               (sum(runs) FILTER (legal_so_far - legal < 3 * overs))::BIGINT AS halfway_runs,
               sum(runs)::BIGINT AS final_runs
        FROM (
            SELECT inning_id, coalesce(runs_total, 0) AS runs, (wides + no_balls = 0)::INT AS legal,
                   sum(legal) OVER (PARTITION BY inning_id ORDER BY id) AS legal_so_far
            FROM deliveries
        )
        JOIN (SELECT match_id, min(id) AS inning_id FROM innings GROUP BY ALL) USING (inning_id)
        JOIN match_info ON id = match_id
        WHERE overs > 0 AND winner <> '' AND date <> ''
        GROUP BY 1, 2, 3 HAVING sum(legal) >= 3 * overs
        """,
    )
    split = group_rows(innings, "held_out")
    predictions_df = models.innings_total_forecast(spark, small_dir)
    assert_same_rows(predictions_df.drop("forecast"), split[True])
    train_by_format = group_rows(split[False], "overs")
    format_means = {
        overs: column_array(rows, "final_runs").mean()
        for overs, rows in train_by_format.items()
    }
    baseline_mae = np.mean(
        [abs(format_means[row["overs"]] - row["final_runs"]) for row in split[True]]
    )
    rows = collect_dicts(predictions_df)
    assert (column_array(rows, "forecast") >= column_array(rows, "halfway_runs")).all()
    assert (
        np.abs(column_array(rows, "forecast") - column_array(rows, "final_runs")).mean()
        <= 0.8 * baseline_mae
    )


def test_ball_outcome_model_beats_class_priors(spark, small_dir):
    outcome_sql = """CASE WHEN wicket = 1 THEN 'wicket' WHEN runs >= 4 THEN 'boundary'
                      WHEN runs > 0 THEN 'runs' ELSE 'dot' END"""
    balls = query(
        small_dir,
        f"SELECT id, held_out, {outcome_sql} AS outcome FROM ({DATED_BALLS_SQL})",
    )
    split = group_rows(balls, "held_out")
    predictions_df = models.ball_outcome_model(spark, small_dir)
    assert_same_rows(predictions_df.select("id", "outcome"), split[True])

    rows = collect_dicts(predictions_df)
    class_counts = Counter(ball["outcome"] for ball in split[False])
    probabilities = np.array([column_array(rows, f"p_{name}") for name in class_counts])
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=0), 1)
    log_loss = -sum(math.log(row[f"p_{row['outcome']}"]) for row in rows)
    assert log_loss <= -0.99 * sum(
        math.log(class_counts[row["outcome"]] / class_counts.total()) for row in rows
    )


def test_unseen_matchup_forecast_beats_overall_rate(spark, small_dir):
    split = group_rows(query(small_dir, DATED_BALLS_SQL), "held_out")
    train_matchups = group_rows(split[False], "batter_id", "bowler_id")
    batters, bowlers = map(set, zip(*train_matchups))
    expected = [
        (*pair, len(balls), float(100 * column_array(balls, "runs").mean()))
        for pair, balls in group_rows(split[True], "batter_id", "bowler_id").items()
        if pair not in train_matchups and pair[0] in batters and pair[1] in bowlers
    ]
    predictions_df = models.unseen_matchup_forecast(spark, small_dir)
    assert_same_rows(predictions_df.drop("forecast"), expected)
    rows = collect_dicts(predictions_df)

    def weighted_squared_error(forecast):
        return (
            column_array(rows, "balls")
            @ (forecast - column_array(rows, "strike_rate")) ** 2
        )

    overall_rate = 100 * column_array(split[False], "runs").mean()
    assert weighted_squared_error(
        column_array(rows, "forecast")
    ) <= 0.98 * weighted_squared_error(overall_rate)


@pytest.mark.parametrize("cutoff", ["2021", "1900"])
@pytest.mark.parametrize(
    "job, is_sound",
    [
        (models.chase_win_probability, "win_probability BETWEEN 0 AND 1"),
        (models.match_winner_forecast, "a_probability BETWEEN 0 AND 1"),
        (models.innings_total_forecast, "forecast BETWEEN halfway_runs AND 10000"),
        (models.unseen_matchup_forecast, "forecast BETWEEN 0 AND 600"),
        (
            models.ball_outcome_model,
            "abs(p_dot + p_runs + p_boundary + p_wicket - 1) < 1e-9",
        ),
    ],
)
def test_forecasts_stay_in_range_with_edge_case_or_empty_training_data(
    spark, awkward_dir, job, is_sound, cutoff
):
    in_range_df = job(spark, awkward_dir, cutoff=cutoff).selectExpr(is_sound).distinct()
    # A matchup is forecast only if both players appear in the training data.
    expect_empty = job is models.unseen_matchup_forecast and cutoff == "1900"
    assert_same_rows(in_range_df, [] if expect_empty else [(True,)])


@pytest.mark.parametrize(
    "job, key, prediction",
    [
        (models.chase_win_probability, ["id"], "win_probability"),
        (models.innings_total_forecast, ["inning_id"], "forecast"),
        (models.ball_outcome_model, ["id"], "p_wicket"),
        (models.unseen_matchup_forecast, ["batter_id", "bowler_id"], "forecast"),
        (models.match_winner_forecast, ["match_id"], "a_probability"),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, tiny_dir, tmp_path, job, key, prediction
):
    """Changing each held-out innings' last ball and the last day's results must not affect predictions."""
    tables = {name: read_table(tiny_dir, name) for name in STORED_TABLES}
    matches = {match["id"]: match for match in tables["match_info"]}
    last_day_matches = query(
        tiny_dir, f"FROM ({DECIDED_MATCHES_SQL}) QUALIFY date = max(date) OVER ()"
    )
    for match in last_day_matches:
        matches[match["match_id"]]["winner"] = match[
            "team_b" if match["a_won"] else "team_a"
        ]
    modified_ids = set()
    for balls in group_rows(tables["deliveries"], "inning_id").values():
        last_ball = max(balls, key=lambda ball: ball["id"])
        if (matches[last_ball["match_id"]]["date"] or "") >= "2021-01-01":
            last_ball.update(runs_batter=90, runs_total=90, wicket=1)
            modified_ids.add(last_ball["id"])

    def collect_predictions(folder):
        rows = collect_dicts(job(spark, folder).orderBy(key))
        return [row[prediction] for row in rows if row.get("id") not in modified_ids]

    before = collect_predictions(tiny_dir)
    after = collect_predictions(write_tables(tmp_path, **tables))
    assert before and after == pytest.approx(before, abs=1e-6)


def test_adjusted_rates_shuffle_scales_with_players_not_matchups(spark, configure):
    configure({TASK_ROWS_SETTING: 2_000})
    with stage_costs(spark) as stages:
        assert (
            len(
                collect_dicts(
                    compute_adjusted_rates(make_league_balls(spark, players=600))
                )
            )
            == 600
        )
    assert max(last_shuffle_row_counts(stages, 8)) <= 3 * 600
