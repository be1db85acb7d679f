"""Jobs paired with the SQL that states their result, and each result's key."""

from matchcast.plans import jobs
from matchcast.plans import sql_definitions as S

AS_OF = "2026-04-04"

PAIRS = {
    "load_fixtures": (jobs.load_fixtures, S.LOAD_FIXTURES_SQL, ["source_file", "row_no"]),
    "tag_league": (jobs.tag_league, S.TAG_LEAGUE_SQL, ["source_file"]),
    "type_matches": (jobs.type_matches, S.TYPE_MATCHES_SQL, ["source_file", "row_no"]),
    "parse_scores": (jobs.parse_scores, S.PARSE_SCORES_SQL, ["source_file", "row_no"]),
    "split_played": (jobs.split_played, S.SPLIT_PLAYED_SQL, ["source_file", "row_no"]),
    "team_appearances": (jobs.team_appearances, S.TEAM_APPEARANCES_SQL,
                         ["source_file", "row_no", "venue"]),
    "team_strength": (jobs.team_strength, S.TEAM_STRENGTH_SQL, ["team"]),
    "team_strength_by_league": (jobs.team_strength_by_league, S.TEAM_STRENGTH_BY_LEAGUE_SQL,
                                ["league", "team"]),
    "cumulative_strength": (jobs.cumulative_strength, S.CUMULATIVE_STRENGTH_SQL,
                            ["source_file", "team"]),
    "attach_strengths": (jobs.attach_strengths, S.ATTACH_STRENGTHS_SQL,
                         ["source_file", "row_no"]),
    "market_probabilities": (jobs.market_probabilities, S.MARKET_PROBABILITIES_SQL,
                             ["source_file", "row_no"]),
    "market_probabilities_normalized": (jobs.market_probabilities_normalized,
                                        S.MARKET_PROBABILITIES_NORMALIZED_SQL,
                                        ["source_file", "row_no"]),
    "double_chance": (jobs.double_chance, S.DOUBLE_CHANCE_SQL, ["source_file", "row_no"]),
    "predict_fixtures": (jobs.predict_fixtures, S.PREDICT_FIXTURES_SQL, ["source_file", "row_no"]),
    "grade_history": (jobs.grade_history, S.GRADE_HISTORY_SQL, ["source_file", "row_no"]),
    "history_labels": (jobs.history_labels, S.HISTORY_LABELS_SQL, ["source_file", "row_no"]),
    "confidence_tiers": (jobs.confidence_tiers, S.CONFIDENCE_TIERS_SQL, ["source_file", "row_no"]),
    "next_slate": (lambda s, d: jobs.next_slate(s, d, as_of=AS_OF), S.NEXT_SLATE_SQL,
                   ["source_file", "row_no"]),
    "top_picks": (lambda s, d: jobs.top_picks(s, d, as_of=AS_OF), S.TOP_PICKS_SQL,
                  ["market", "rank"]),
    "top_picks_by_date": (lambda s, d: jobs.top_picks_by_date(s, d, as_of=AS_OF),
                          S.TOP_PICKS_BY_DATE_SQL, ["match_date", "market", "rank"]),
    "best_fixture": (jobs.best_fixture, S.BEST_FIXTURE_SQL, ["source_file", "row_no"]),
    "venue_splits": (jobs.venue_splits, S.VENUE_SPLITS_SQL, ["league", "team", "venue"]),
    "fixture_context": (jobs.fixture_context, S.FIXTURE_CONTEXT_SQL, ["source_file", "row_no"]),
    "last_n_by_venue": (jobs.last_n_by_venue, S.LAST_N_BY_VENUE_SQL, ["team", "venue", "rank"]),
    "last_n_by_date": (jobs.last_n_by_date, S.LAST_N_BY_DATE_SQL, ["team", "venue", "rank"]),
    "regrade_for_team": (jobs.regrade_for_team, S.REGRADE_FOR_TEAM_SQL,
                         ["team", "venue", "rank"]),
    "form_hit_rates": (jobs.form_hit_rates, S.FORM_HIT_RATES_SQL, ["team", "venue"]),
    "league_profile": (jobs.league_profile, S.LEAGUE_PROFILE_SQL, ["league"]),
    "repeated_rows": (jobs.repeated_rows, S.REPEATED_ROWS_SQL, ["source_file", "first_row_no"]),
    "date_order_breaks": (jobs.date_order_breaks, S.DATE_ORDER_BREAKS_SQL,
                          ["source_file", "row_no"]),
    "shared_team_names": (jobs.shared_team_names, S.SHARED_TEAM_NAMES_SQL, ["team"]),
    "team_records": (jobs.team_records, S.TEAM_RECORDS_SQL, ["league", "team"]),
    "list_leagues": (jobs.list_leagues, S.LIST_LEAGUES_SQL, ["league"]),
    "list_matchdays": (jobs.list_matchdays, S.LIST_MATCHDAYS_SQL, ["view", "league", "matchday"]),
    "pick_accuracy_by_league": (jobs.pick_accuracy_by_league, S.PICK_ACCURACY_BY_LEAGUE_SQL,
                                ["league", "market"]),
    "calibration_by_tier": (jobs.calibration_by_tier, S.CALIBRATION_BY_TIER_SQL,
                            ["market", "tier"]),
    "latest_league_snapshots": (jobs.latest_league_snapshots, S.LATEST_LEAGUE_SNAPSHOTS_SQL,
                                ["source_file", "row_no"]),
    "merge_league_snapshots": (jobs.merge_league_snapshots, S.MERGE_LEAGUE_SNAPSHOTS_SQL,
                               ["source_file", "row_no"]),
    "changed_leagues": (jobs.changed_leagues, S.CHANGED_LEAGUES_SQL, ["source_file"]),
    "drop_audit": (jobs.drop_audit, S.DROP_AUDIT_SQL, ["drop_id"]),
    "map_feed_names": (jobs.map_feed_names, S.MAP_FEED_NAMES_SQL, ["feed_name"]),
    "predict_fixtures_global_scope": (jobs.predict_fixtures_global_scope,
                                      S.PREDICT_FIXTURES_GLOBAL_SCOPE_SQL,
                                      ["source_file", "row_no"]),
    "predict_fixtures_league_scope": (jobs.predict_fixtures_league_scope,
                                      S.PREDICT_FIXTURES_LEAGUE_SCOPE_SQL,
                                      ["source_file", "row_no"]),
    "load_match_tables": (jobs.load_match_tables, S.LOAD_MATCH_TABLES_SQL,
                          ["source_file", "row_no"]),
    "score_grid": (jobs.score_grid, S.SCORE_GRID_SQL,
                   ["source_file", "row_no", "home_goals", "away_goals"]),
    "most_likely_score": (jobs.most_likely_score, S.MOST_LIKELY_SCORE_SQL,
                          ["source_file", "row_no"]),
    "goal_distribution": (jobs.goal_distribution, S.GOAL_DISTRIBUTION_SQL, ["team", "goals"]),
    "point_in_time_grades": (jobs.point_in_time_grades, S.POINT_IN_TIME_GRADES_SQL,
                             ["source_file", "row_no"]),
    "best_fixture_report": (jobs.best_fixture_report, S.BEST_FIXTURE_REPORT_SQL,
                            ["source_file", "row_no"]),
    "fixture_form_rows": (jobs.fixture_form_rows, S.FIXTURE_FORM_ROWS_SQL,
                          ["source_file", "row_no", "side", "rank"]),
    "team_form_report": (lambda s, d: jobs.team_form_report(s, d, as_of=AS_OF),
                         S.TEAM_FORM_REPORT_SQL, ["market", "rank"]),
    "pick_cards": (lambda s, d: jobs.pick_cards(s, d, as_of=AS_OF), S.PICK_CARDS_SQL,
                   ["market", "rank"]),
    "browse_predictions": (jobs.browse_predictions, S.BROWSE_PREDICTIONS_SQL,
                           ["source_file", "row_no"]),
    "browse_history": (jobs.browse_history, S.BROWSE_HISTORY_SQL, ["source_file", "row_no"]),
    "head_to_head": (jobs.head_to_head, S.HEAD_TO_HEAD_SQL, ["team_a", "team_b"]),
    "parse_verdicts": (jobs.parse_verdicts, S.PARSE_VERDICTS_SQL,
                       ["source_file", "row_no", "market"]),
}
