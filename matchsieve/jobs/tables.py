"""Warehouse table names."""

RAW_LEAGUE = "raw/league_matches"
RAW_CUP = "raw/cup_matches"
PROCESSED_LEAGUE = "processed/league_matches"
PROCESSED_CUP = "processed/cup_matches"
MODEL_INPUTS = "processed/model_inputs"

RAW_HISTORY = "history/raw_matches"
CLEAN_HISTORY = "history/clean_matches"

LEAGUE_SCORES = "scores/league"
CUP_SCORES = "scores/cup"
EXTERNAL_MODEL_SCORES = "scores/outside_model"
WHAT_IF_SCORES = "scores/what_if"
ALERTS = "scores/alerts"
RUN_LOG = "run_log"

MATCH_DETAILS = "published/match_details"
NOTIFICATIONS = "published/notifications"

LEAGUE_FOLDER_REPORT = "reports/league_folder"
CUP_FOLDER_REPORT = "reports/cup_folder"

MATCHES = "relational/matches"
BETTING_ODDS = "relational/betting_odds"
MATCH_STATS = "relational/match_stats"
INTEGRITY_SCORES = "relational/integrity_scores"
TEAM_FORM = "relational/team_form"

REJECTED_LEAGUE_LINES = "quarantine/league_lines"
REJECTED_CUP_EVENTS = "quarantine/cup_events"
MISPLACED_FILES = {
    "league_files": "quarantine/league_files",
    "cup_scoreboards": "quarantine/cup_files",
}
REJECTED_MATCHES = "quarantine/matches"
REJECTED_SCORES = "quarantine/scores"

LIVE_LEAGUE = "live/league_matches"
LIVE_REJECTED_LINES = "live/rejected_league_lines"
LIVE_CUP = "live/cup_matches"
LIVE_RESULTS = "live/results"
LIVE_TEAM_MONTHS = "live/team_months"
LIVE_TEAM_FORM = "live/team_form"
LIVE_SCORES = "live/scored_matches"
LIVE_SCORED_TEAM_MONTHS = "live/scored_team_months"
LIVE_MONTHLY_ALERTS = "live/monthly_alerts"

# Report folders, each containing one table per section.
TRAINING_REPORT = "reports/training"
EXPLORATORY_REPORT = "reports/exploratory"
DASHBOARD = "reports/dashboard"

# Folder for CSV exports.
EXPORTS = "exports"
