-- The matches that share their heading with another, and which of them are exact copies.
WITH balls AS (
    SELECT inning_id, list((
        batter_id, bowler_id, non_striker_id, "over", runs_batter, wides, no_balls, byes, leg_byes,
        runs_extra, runs_total, wicket, wicket_kind, player_out, fielder
    ) ORDER BY id) AS balls
    FROM deliveries GROUP BY inning_id
), play AS (
    SELECT match_id, list((team, target_overs, target_runs, balls.balls) ORDER BY id) AS play
    FROM innings LEFT JOIN balls ON inning_id = id
    GROUP BY match_id
), whole AS (
    SELECT id, play.play, (
        city, date, event_name, match_number, gender, match_type, match_type_number, match_referee,
        reserve_umpire, tv_umpire, umpire1, umpire2, winner, win_by_wickets, overs, player_of_match,
        season, team_type, venue, toss_decision, toss_winner
    ) AS heading
    FROM match_info LEFT JOIN play ON match_id = id
)
SELECT id, min(id) OVER (PARTITION BY heading) AS heading_id,
       min(id) OVER (PARTITION BY heading, play) AS kept_id, kept_id <> id AS removed
FROM whole
QUALIFY count(*) OVER (PARTITION BY heading) > 1
