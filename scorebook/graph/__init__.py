"""The batter-bowler matchup graph as DataFrames, and graph algorithms that run on it."""
