"""What the jobs return, stated in SQL for an independent engine (DuckDB).

Each constant is one query over the input tables registered as views under
their own names (fixtures, drops, drop_rows, feed_lines, feed_names). They
compute the same results as the Spark jobs by a deliberately different route
(for instance the score grid as 49 joined rows rather than unrolled sums), so
agreement between the two is evidence that both are right. Shared steps are
common table expressions composed below.
"""

# Typed league rows: league, lenient matchday, day-first date, parsed goals.
MATCHES_CTE = r"""
m0 AS (
  SELECT source_file, row_no, matchday AS matchday_text, date, time, home_team, away_team,
         result, status,
         replace(regexp_replace(source_file, '^.*/', ''), '.csv', '') AS league,
         TRY_CAST(regexp_extract_all(result, '[0-9]+')[1] AS INTEGER) AS g1,
         TRY_CAST(regexp_extract_all(result, '[0-9]+')[2] AS INTEGER) AS g2
  FROM fixtures
), m AS (
  SELECT source_file, row_no, league,
         CASE WHEN regexp_matches(trim(matchday_text), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim(matchday_text) AS DOUBLE)) AS INTEGER), 0)
              ELSE 0 END AS matchday,
         date,
         CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS match_date,
         time, home_team, away_team, result, status,
         CASE WHEN g1 IS NOT NULL AND g2 IS NOT NULL THEN g1 END AS home_goals,
         CASE WHEN g1 IS NOT NULL AND g2 IS NOT NULL THEN g2 END AS away_goals,
         g1 IS NOT NULL AND g2 IS NOT NULL AS played
  FROM m0
)"""

# Two rows per league row, one per side.
APPEARANCES_CTE = r"""
app AS (
  SELECT source_file, row_no, league, match_date, 'home' AS venue, home_team AS team,
         home_goals AS goals_for, away_goals AS goals_against, home_goals > away_goals AS won
  FROM m
  UNION ALL
  SELECT source_file, row_no, league, match_date, 'away', away_team, away_goals, home_goals,
         away_goals > home_goals
  FROM m
)"""

# Ratings per file: that file and every earlier one in path order.
CUMULATIVE_CTE = r"""
per_file AS (
  SELECT team, source_file, count(*) FILTER (WHERE won) AS w,
         count(*) FILTER (WHERE NOT won) AS nw
  FROM app GROUP BY team, source_file
), cum AS (
  SELECT source_file, team,
         sum(w) OVER (PARTITION BY team ORDER BY source_file ROWS UNBOUNDED PRECEDING) AS wins,
         sum(nw) OVER (PARTITION BY team ORDER BY source_file ROWS UNBOUNDED PRECEDING) AS non_wins
  FROM per_file
), cum_units AS (
  SELECT source_file, team, wins, non_wins, 120 + 20 * wins + 5 * non_wins AS units FROM cum
)"""

# Every row with the units its file sees.
RATED_CTE = r"""
rated AS (
  SELECT m.*, CAST(coalesce(h.units, 120) AS BIGINT) AS home_units,
         CAST(coalesce(a.units, 120) AS BIGINT) AS away_units
  FROM m
  LEFT JOIN cum_units h ON h.source_file = m.source_file AND h.team = m.home_team
  LEFT JOIN cum_units a ON a.source_file = m.source_file AND a.team = m.away_team
)"""

# The truncated 7 x 7 grid as joined rows, summed per market.
SCORED_CTE = r"""
grid AS (SELECT i, j FROM range(0, 7) gi(i), range(0, 7) gj(j)),
cells AS (
  SELECT r.source_file, r.row_no, i, j,
         (CASE WHEN r.home_units <= 0 THEN 0.001
               ELSE exp(-(r.home_units / 100.0)) * pow(r.home_units / 100.0, i)
                    / CAST(factorial(CAST(i AS INTEGER)) AS DOUBLE) END)
         * (CASE WHEN r.away_units <= 0 THEN 0.001
               ELSE exp(-(r.away_units / 100.0)) * pow(r.away_units / 100.0, j)
                    / CAST(factorial(CAST(j AS INTEGER)) AS DOUBLE) END) AS p
  FROM rated r, grid
), markets AS (
  SELECT source_file, row_no,
         sum(CASE WHEN i > j THEN p ELSE 0 END) AS p_home,
         sum(CASE WHEN i = j THEN p ELSE 0 END) AS p_draw,
         sum(CASE WHEN i < j THEN p ELSE 0 END) AS p_away,
         sum(CASE WHEN i + j >= 2 THEN p ELSE 0 END) AS p_over15,
         sum(CASE WHEN i + j >= 3 THEN p ELSE 0 END) AS p_over25,
         sum(CASE WHEN i >= 1 AND j >= 1 THEN p ELSE 0 END) AS p_btts,
         sum(p) AS grid_mass
  FROM cells GROUP BY source_file, row_no
), scored AS (
  SELECT r.*, k.p_home, k.p_draw, k.p_away, k.p_over15, k.p_over25, k.p_btts, k.grid_mass,
         k.p_home + k.p_draw AS p_1x, k.p_away + k.p_draw AS p_x2,
         CASE WHEN r.home_units >= r.away_units THEN '1X' ELSE 'X2' END AS pick,
         CASE WHEN r.home_units >= r.away_units THEN k.p_home + k.p_draw
              ELSE k.p_away + k.p_draw END AS p_pick
  FROM rated r JOIN markets k USING (source_file, row_no)
), pred AS (
  SELECT *, home_team || ' vs ' || away_team AS match FROM scored WHERE NOT played
), hist AS (
  SELECT *, CAST(home_goals AS VARCHAR) || ' - ' || CAST(away_goals AS VARCHAR) AS result_text,
         CASE WHEN pick = '1X' THEN home_goals >= away_goals ELSE away_goals >= home_goals END
           AS hit_pick,
         home_goals + away_goals >= 2 AS hit_over15, home_goals + away_goals >= 3 AS hit_over25,
         home_goals >= 1 AND away_goals >= 1 AS hit_btts
  FROM scored WHERE played
)"""

_BASE = f"WITH {MATCHES_CTE},{APPEARANCES_CTE}"
_RATED = f"{_BASE},{CUMULATIVE_CTE},{RATED_CTE}"
_SCORED = f"{_RATED},{SCORED_CTE}"

LOAD_FIXTURES_SQL = f"""{_BASE}
SELECT source_file, row_no, league, matchday, date, match_date, time, home_team, away_team,
       result, status, home_goals, away_goals, played FROM m"""

TAG_LEAGUE_SQL = f"""{_BASE}
SELECT source_file, league, count(*) AS rows FROM m GROUP BY source_file, league"""

TYPE_MATCHES_SQL = f"""{_BASE}
SELECT source_file, row_no, matchday, date, match_date FROM m"""

PARSE_SCORES_SQL = f"""{_BASE}
SELECT source_file, row_no, result, home_goals, away_goals FROM m"""

SPLIT_PLAYED_SQL = f"""{_BASE}
SELECT source_file, row_no, status, CASE WHEN played THEN 'history' ELSE 'pending' END AS route
FROM m"""

TEAM_APPEARANCES_SQL = f"""{_BASE}
SELECT source_file, row_no, venue, team, goals_for, goals_against, won FROM app"""

TEAM_STRENGTH_SQL = f"""{_BASE}
SELECT team, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS non_wins,
       120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won) AS units,
       (120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won)) / 100.0
         AS strength
FROM app GROUP BY team"""

TEAM_STRENGTH_BY_LEAGUE_SQL = f"""{_BASE}
SELECT league, team, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS non_wins,
       120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won) AS units,
       (120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won)) / 100.0
         AS strength
FROM app GROUP BY league, team"""

CUMULATIVE_STRENGTH_SQL = f"""{_RATED}
SELECT source_file, team, wins, non_wins, units, units / 100.0 AS strength FROM cum_units"""

ATTACH_STRENGTHS_SQL = f"""{_RATED}
SELECT source_file, row_no, home_team, away_team, home_units, away_units FROM rated"""

MARKET_PROBABILITIES_SQL = f"""{_SCORED}
SELECT source_file, row_no, home_units, away_units, p_home, p_draw, p_away, p_over15,
       p_over25, p_btts, grid_mass FROM scored"""

# exp(-mean) is common to all cells of a match and cancels in a share of their sum.
MARKET_PROBABILITIES_NORMALIZED_SQL = f"""{_SCORED}, weights AS (
  SELECT r.source_file, r.row_no, i, j,
         (CASE WHEN r.home_units <= 0 THEN 1
               ELSE pow(r.home_units / 100.0, i) / CAST(factorial(CAST(i AS INTEGER)) AS DOUBLE) END)
         * (CASE WHEN r.away_units <= 0 THEN 1
               ELSE pow(r.away_units / 100.0, j) / CAST(factorial(CAST(j AS INTEGER)) AS DOUBLE) END) AS w
  FROM rated r, grid
), shares AS (
  SELECT source_file, row_no,
         sum(CASE WHEN i > j THEN w ELSE 0 END) / sum(w) AS p_home,
         sum(CASE WHEN i = j THEN w ELSE 0 END) / sum(w) AS p_draw,
         sum(CASE WHEN i < j THEN w ELSE 0 END) / sum(w) AS p_away,
         sum(CASE WHEN i + j >= 2 THEN w ELSE 0 END) / sum(w) AS p_over15,
         sum(CASE WHEN i + j >= 3 THEN w ELSE 0 END) / sum(w) AS p_over25,
         sum(CASE WHEN i >= 1 AND j >= 1 THEN w ELSE 0 END) / sum(w) AS p_btts
  FROM weights GROUP BY source_file, row_no
)
SELECT r.source_file, r.row_no, k.p_home, k.p_draw, k.p_away, k.p_over15, k.p_over25, k.p_btts
FROM rated r JOIN shares k USING (source_file, row_no)"""

DOUBLE_CHANCE_SQL = f"""{_SCORED}
SELECT source_file, row_no, p_1x, p_x2, pick, p_pick FROM scored"""

PREDICT_FIXTURES_SQL = f"""{_SCORED}
SELECT source_file, row_no, date, match_date, time, matchday, league, home_team, away_team,
       match, pick, p_1x, p_x2, p_over15, p_over25, p_btts, grid_mass FROM pred"""

GRADE_HISTORY_SQL = f"""{_SCORED}
SELECT source_file, row_no, date, match_date, matchday, league, home_team, away_team,
       result_text AS result, home_goals, away_goals, pick, p_pick, p_over15, p_over25, p_btts,
       hit_pick, hit_over15, hit_over25, hit_btts FROM hist"""

HISTORY_LABELS_SQL = f"""{_SCORED}
SELECT source_file, row_no, result_text,
       pick || ' ' || CASE WHEN hit_pick THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_pick * 100, 0) AS INTEGER) AS VARCHAR) || '%)' AS dc_label,
       CASE WHEN hit_over15 THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_over15 * 100, 0) AS INTEGER) AS VARCHAR) || '%)'
         AS over15_label,
       CASE WHEN hit_over25 THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_over25 * 100, 0) AS INTEGER) AS VARCHAR) || '%)'
         AS over25_label,
       CASE WHEN hit_btts THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_btts * 100, 0) AS INTEGER) AS VARCHAR) || '%)' AS btts_label
FROM hist"""

CONFIDENCE_TIERS_SQL = f"""{_SCORED}
SELECT source_file, row_no,
  CASE WHEN p_1x >= 0.75 THEN 'high' WHEN p_1x >= 0.55 THEN 'medium' ELSE 'low' END AS tier_1x,
  CASE WHEN p_x2 >= 0.75 THEN 'high' WHEN p_x2 >= 0.55 THEN 'medium' ELSE 'low' END AS tier_x2,
  CASE WHEN p_over15 >= 0.75 THEN 'high' WHEN p_over15 >= 0.55 THEN 'medium' ELSE 'low' END
    AS tier_over15,
  CASE WHEN p_over25 >= 0.75 THEN 'high' WHEN p_over25 >= 0.55 THEN 'medium' ELSE 'low' END
    AS tier_over25,
  CASE WHEN p_btts >= 0.75 THEN 'high' WHEN p_btts >= 0.55 THEN 'medium' ELSE 'low' END
    AS tier_btts
FROM pred"""

_SLATE = f"""{_SCORED}, slate AS (
  SELECT * FROM pred
  WHERE match_date = (SELECT min(match_date) FROM pred WHERE match_date >= DATE '2026-04-04')
), long_slate AS (
  SELECT *, '1X' AS market, p_1x AS p FROM slate
  UNION ALL SELECT *, 'over15', p_over15 FROM slate
  UNION ALL SELECT *, 'over25', p_over25 FROM slate
  UNION ALL SELECT *, 'btts', p_btts FROM slate
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market
                               ORDER BY round(p, 9) DESC, source_file, row_no) AS rank
  FROM long_slate
)"""

NEXT_SLATE_SQL = f"""{_SLATE}
SELECT source_file, row_no, match_date, league, match FROM slate"""

TOP_PICKS_SQL = f"""{_SLATE}
SELECT market, CAST(rank AS INTEGER) AS rank, source_file, row_no, date, time, league, match,
       pick, p_1x, p_x2, p
FROM ranked WHERE rank <= 4"""

TOP_PICKS_BY_DATE_SQL = f"""{_SCORED}, up AS (
  SELECT * FROM pred WHERE match_date >= DATE '2026-04-04'
), long_up AS (
  SELECT match_date, source_file, row_no, '1X' AS market, p_1x AS p FROM up
  UNION ALL SELECT match_date, source_file, row_no, 'over15', p_over15 FROM up
  UNION ALL SELECT match_date, source_file, row_no, 'over25', p_over25 FROM up
  UNION ALL SELECT match_date, source_file, row_no, 'btts', p_btts FROM up
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_date, market
                               ORDER BY round(p, 9) DESC, source_file, row_no) AS rank
  FROM long_up
)
SELECT match_date, market, CAST(rank AS INTEGER) AS rank, source_file, row_no, p
FROM ranked WHERE rank <= 4"""

BEST_FIXTURE_SQL = f"""{_SCORED}
SELECT source_file, row_no, league, match, greatest(p_over15, p_over25, p_btts) AS score
FROM pred
ORDER BY round(greatest(p_over15, p_over25, p_btts), 9) DESC, source_file, row_no
LIMIT 1"""

_SPLITS = r"""splits AS (
  SELECT league, team, venue, count(*) AS matches,
         count(*) FILTER (WHERE goals_for >= 1) AS scored_1,
         count(*) FILTER (WHERE goals_for >= 2) AS scored_2,
         count(*) FILTER (WHERE goals_against >= 1) AS conceded_1,
         count(*) FILTER (WHERE goals_for >= goals_against) AS unbeaten
  FROM app WHERE goals_for IS NOT NULL GROUP BY league, team, venue
)"""

VENUE_SPLITS_SQL = f"""{_BASE}, {_SPLITS}
SELECT * FROM splits"""

FIXTURE_CONTEXT_SQL = f"""{_SCORED}, {_SPLITS}
SELECT p.source_file, p.row_no,
       coalesce(h.matches, 0) AS home_matches, coalesce(h.scored_1, 0) AS home_scored_1,
       coalesce(h.scored_2, 0) AS home_scored_2, coalesce(h.conceded_1, 0) AS home_conceded_1,
       coalesce(h.unbeaten, 0) AS home_unbeaten,
       coalesce(a.matches, 0) AS away_matches, coalesce(a.scored_1, 0) AS away_scored_1,
       coalesce(a.scored_2, 0) AS away_scored_2, coalesce(a.conceded_1, 0) AS away_conceded_1,
       coalesce(a.unbeaten, 0) AS away_unbeaten
FROM pred p
LEFT JOIN splits h ON h.league = p.league AND h.team = p.home_team AND h.venue = 'home'
LEFT JOIN splits a ON a.league = p.league AND a.team = p.away_team AND a.venue = 'away'"""

_FORM = r"""sides AS (
  SELECT source_file, row_no, league, date, match_date, p_pick, hit_over15, hit_btts,
         'home' AS venue, home_team AS team, away_team AS opponent, home_goals AS goals_for,
         away_goals AS goals_against FROM hist
  UNION ALL
  SELECT source_file, row_no, league, date, match_date, p_pick, hit_over15, hit_btts,
         'away', away_team, home_team, away_goals, home_goals FROM hist
), form AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team, venue
                                 ORDER BY source_file DESC, row_no DESC) AS rank FROM sides)
  WHERE rank <= 10
)"""

LAST_N_BY_VENUE_SQL = f"""{_SCORED}, {_FORM}
SELECT team, venue, CAST(rank AS INTEGER) AS rank, source_file, row_no, league, date, opponent,
       goals_for, goals_against FROM form"""

LAST_N_BY_DATE_SQL = f"""{_SCORED}, {_FORM}, by_date AS (
  SELECT *, row_number() OVER (PARTITION BY team, venue
      ORDER BY match_date DESC NULLS LAST, source_file DESC, row_no DESC) AS rk FROM sides
)
SELECT team, venue, CAST(rk AS INTEGER) AS rank, source_file, row_no, match_date, opponent,
       goals_for, goals_against FROM by_date WHERE rk <= 10"""

REGRADE_FOR_TEAM_SQL = f"""{_SCORED}, {_FORM}
SELECT team, venue, CAST(rank AS INTEGER) AS rank,
       CASE WHEN venue = 'home' THEN '1X' ELSE 'X2' END AS side_pick,
       goals_for >= goals_against AS hit,
       CAST(round_even(p_pick * 100, 0) AS INTEGER) AS pct,
       CASE WHEN venue = 'home' THEN '1X' ELSE 'X2' END || ' '
         || CASE WHEN goals_for >= goals_against THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_pick * 100, 0) AS INTEGER) AS VARCHAR) || '%)' AS dc_label
FROM form"""

FORM_HIT_RATES_SQL = f"""{_SCORED}, {_FORM}
SELECT team, venue, CAST(count(*) AS INTEGER) AS n,
       avg(CASE WHEN goals_for >= goals_against THEN 1.0 ELSE 0.0 END) AS unbeaten_rate,
       avg(CASE WHEN hit_over15 THEN 1.0 ELSE 0.0 END) AS over15_rate,
       avg(CASE WHEN hit_btts THEN 1.0 ELSE 0.0 END) AS btts_rate
FROM form GROUP BY team, venue"""

LEAGUE_PROFILE_SQL = f"""{_BASE}
SELECT league, count(DISTINCT source_file) AS files, count(*) AS rows,
       count(*) FILTER (WHERE played) AS played, count(*) FILTER (WHERE NOT played) AS pending,
       (SELECT count(DISTINCT team) FROM app a WHERE a.league = m.league) AS teams,
       min(match_date) AS first_date, max(match_date) AS last_date,
       count(*) FILTER (WHERE match_date IS NULL) AS bad_dates,
       count(*) FILTER (WHERE matchday = 0) AS zero_matchday,
       count(*) FILTER (WHERE status = 'Aplazado') AS postponed,
       count(*) FILTER (WHERE home_team = away_team) AS same_team
FROM m GROUP BY league"""

REPEATED_ROWS_SQL = f"""{_BASE}
SELECT source_file, min(row_no) AS first_row_no, count(*) AS copies,
       bool_or(g1 IS NOT NULL AND g2 IS NOT NULL) AS played
FROM m0
GROUP BY source_file, matchday_text, date, time, home_team, away_team, result, status
HAVING count(*) >= 2"""

DATE_ORDER_BREAKS_SQL = f"""{_BASE}, d AS (
  SELECT source_file, row_no, match_date,
         max(match_date) OVER (PARTITION BY source_file ORDER BY row_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m WHERE match_date IS NOT NULL
)
SELECT * FROM d WHERE prior_max > match_date"""

SHARED_TEAM_NAMES_SQL = f"""{_BASE}
SELECT team, list_sort(list(DISTINCT league)) AS leagues, count(DISTINCT league) AS n_leagues,
       count(DISTINCT source_file) AS n_files, count(*) AS appearances
FROM app GROUP BY team HAVING count(DISTINCT league) >= 2"""

TEAM_RECORDS_SQL = f"""{_BASE}
SELECT league, team, count(*) AS played, count(*) FILTER (WHERE goals_for > goals_against) AS wins,
       count(*) FILTER (WHERE goals_for = goals_against) AS draws,
       count(*) FILTER (WHERE goals_for < goals_against) AS losses,
       sum(goals_for) AS goals_for, sum(goals_against) AS goals_against
FROM app WHERE goals_for IS NOT NULL GROUP BY league, team"""

LIST_LEAGUES_SQL = f"""{_BASE}
SELECT league, CAST(row_number() OVER (ORDER BY league) AS INTEGER) AS position
FROM (SELECT DISTINCT league FROM m)"""

LIST_MATCHDAYS_SQL = f"""{_BASE}
SELECT view, league, matchday,
       CAST(row_number() OVER (PARTITION BY view, league ORDER BY matchday DESC) AS INTEGER)
         AS position
FROM (SELECT DISTINCT CASE WHEN played THEN 'history' ELSE 'predictions' END AS view, league,
             matchday FROM m)"""

_GRADED_LONG = r"""graded AS (
  SELECT league, 'double_chance' AS market, p_pick AS p, hit_pick AS hit FROM hist
  UNION ALL SELECT league, 'over15', p_over15, hit_over15 FROM hist
  UNION ALL SELECT league, 'over25', p_over25, hit_over25 FROM hist
  UNION ALL SELECT league, 'btts', p_btts, hit_btts FROM hist
)"""

PICK_ACCURACY_BY_LEAGUE_SQL = f"""{_SCORED}, {_GRADED_LONG}
SELECT league, market, count(*) AS n, count(*) FILTER (WHERE hit) AS hits,
       avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(p) AS mean_p,
       avg(pow(p - CASE WHEN hit THEN 1.0 ELSE 0.0 END, 2)) AS brier
FROM graded GROUP BY league, market"""

CALIBRATION_BY_TIER_SQL = f"""{_SCORED}, {_GRADED_LONG}
SELECT market, CASE WHEN p >= 0.75 THEN 'high' WHEN p >= 0.55 THEN 'medium' ELSE 'low' END
         AS tier,
       count(*) AS n, avg(p) AS mean_p, avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM graded GROUP BY ALL"""

LATEST_SNAPSHOTS_CTE = r"""
d1 AS (SELECT DISTINCT * FROM drops),
latest AS (
  SELECT source_file, drop_id, snapshot_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file
                                 ORDER BY snapshot_seq DESC, exported_at DESC, drop_id DESC) rn
    FROM d1) WHERE rn = 1
), snap AS (
  SELECT l.source_file, r.drop_id, l.snapshot_seq, r.row_no, r.matchday, r.date, r.time,
         r.home_team, r.away_team, r.result, r.status
  FROM drop_rows r JOIN latest l USING (drop_id)
)"""

LATEST_LEAGUE_SNAPSHOTS_SQL = f"""WITH {LATEST_SNAPSHOTS_CTE}
SELECT * FROM snap"""

MERGE_LEAGUE_SNAPSHOTS_SQL = f"""WITH {LATEST_SNAPSHOTS_CTE}
SELECT source_file, row_no, 'fixtures' AS origin, matchday, date, time, home_team, away_team,
       result, status
FROM fixtures WHERE source_file NOT IN (SELECT source_file FROM drops)
UNION ALL
SELECT source_file, row_no, 'drop', matchday, date, time, home_team, away_team, result, status
FROM snap"""

CHANGED_LEAGUES_SQL = f"""WITH {LATEST_SNAPSHOTS_CTE},
old AS (SELECT * FROM fixtures WHERE source_file IN (SELECT source_file FROM drops)),
counts AS (
  SELECT source_file, matchday, date, time, home_team, away_team, result, status,
         sum(n_new) AS n_new, sum(n_old) AS n_old
  FROM (SELECT source_file, matchday, date, time, home_team, away_team, result, status,
               1 AS n_new, 0 AS n_old FROM snap
        UNION ALL
        SELECT source_file, matchday, date, time, home_team, away_team, result, status, 0, 1
        FROM old)
  GROUP BY ALL
), per_file AS (
  SELECT source_file, sum(greatest(n_new - n_old, 0)) AS rows_added,
         sum(greatest(n_old - n_new, 0)) AS rows_removed
  FROM counts GROUP BY source_file
)
SELECT source_file, replace(regexp_replace(source_file, '^.*/', ''), '.csv', '') AS league,
       CAST(rows_added AS BIGINT) AS rows_added, CAST(rows_removed AS BIGINT) AS rows_removed
FROM per_file WHERE rows_added + rows_removed > 0"""

DROP_AUDIT_SQL = r"""
WITH d1 AS (SELECT DISTINCT * FROM drops)
SELECT d.drop_id, d.source_file, d.snapshot_seq, d.exported_at, d.landed_at,
       (SELECT count(*) FROM drops x WHERE x.drop_id = d.drop_id) AS log_entries,
       (SELECT count(*) FROM drop_rows r WHERE r.drop_id = d.drop_id) AS rows,
       EXISTS (SELECT 1 FROM d1 o WHERE o.source_file = d.source_file
               AND o.snapshot_seq > d.snapshot_seq AND o.landed_at < d.landed_at) AS late,
       EXISTS (SELECT 1 FROM d1 o WHERE o.source_file = d.source_file
               AND o.snapshot_seq > d.snapshot_seq) AS superseded
FROM d1 d"""

MAP_FEED_NAMES_SQL = r"""
SELECT l.feed_name, n.canonical_name, count(*) AS lines
FROM feed_lines l JOIN feed_names n ON n.feed_name = l.feed_name
GROUP BY l.feed_name, n.canonical_name"""

# Ratings over all files (global) and within each league (league scope).
GLOBAL_RATED_CTE = r"""
glob_units AS (
  SELECT team, 120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won)
           AS units
  FROM app GROUP BY team
), rated AS (
  SELECT m.*, CAST(coalesce(h.units, 120) AS BIGINT) AS home_units,
         CAST(coalesce(a.units, 120) AS BIGINT) AS away_units
  FROM m LEFT JOIN glob_units h ON h.team = m.home_team
  LEFT JOIN glob_units a ON a.team = m.away_team
)"""

LEAGUE_RATED_CTE = r"""
lg AS (
  SELECT league, team,
         120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won) AS units
  FROM app GROUP BY league, team
), rated AS (
  SELECT m.*, CAST(coalesce(h.units, 120) AS BIGINT) AS home_units,
         CAST(coalesce(a.units, 120) AS BIGINT) AS away_units
  FROM m LEFT JOIN lg h ON h.league = m.league AND h.team = m.home_team
  LEFT JOIN lg a ON a.league = m.league AND a.team = m.away_team
)"""

_SCOPED_SELECT = """
SELECT source_file, row_no, league, match, pick, p_1x, p_x2, p_over15, p_over25, p_btts,
       grid_mass FROM pred"""

PREDICT_FIXTURES_GLOBAL_SCOPE_SQL = f"{_BASE},{GLOBAL_RATED_CTE},{SCORED_CTE}{_SCOPED_SELECT}"

PREDICT_FIXTURES_LEAGUE_SCOPE_SQL = f"{_BASE},{LEAGUE_RATED_CTE},{SCORED_CTE}{_SCOPED_SELECT}"

LOAD_MATCH_TABLES_SQL = f"""{_SCORED}
SELECT s.source_file, s.row_no, s.league,
       CASE WHEN s.played THEN 'history' ELSE 'pending' END AS route,
       s.home_units, s.away_units, s.p_1x, s.p_x2, s.p_over15, s.p_over25, s.p_btts, s.pick,
       s.p_pick, h.hit_pick, h.hit_over15, h.hit_over25, h.hit_btts
FROM scored s LEFT JOIN hist h USING (source_file, row_no)"""

SCORE_GRID_SQL = f"""{_SCORED}
SELECT source_file, row_no, CAST(i AS INTEGER) AS home_goals, CAST(j AS INTEGER) AS away_goals,
       p FROM cells"""

MOST_LIKELY_SCORE_SQL = f"""{_SCORED}
SELECT source_file, row_no, CAST(i AS INTEGER) AS home_goals, CAST(j AS INTEGER) AS away_goals, p
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.source_file, c.row_no
                                 ORDER BY round(c.p, 12) DESC, c.i, c.j) AS rk
  FROM cells c JOIN pred USING (source_file, row_no)
) WHERE rk = 1"""

GOAL_DISTRIBUTION_SQL = f"""{_BASE}, s AS (
  SELECT team, (120 + 20 * count(*) FILTER (WHERE won) + 5 * count(*) FILTER (WHERE NOT won))
               / 100.0 AS strength
  FROM app GROUP BY team
)
SELECT team, CAST(k AS INTEGER) AS goals,
       CASE WHEN strength <= 0 THEN 0.001
            ELSE exp(-strength) * pow(strength, k) / CAST(factorial(CAST(k AS INTEGER)) AS DOUBLE)
       END AS p
FROM s, range(0, 7) g(k)"""

POINT_IN_TIME_GRADES_SQL = f"""{_BASE}, dated AS (
  SELECT * FROM m WHERE played AND match_date IS NOT NULL
), dapp AS (
  SELECT match_date, home_team AS team, home_goals > away_goals AS won FROM dated
  UNION ALL SELECT match_date, away_team, away_goals > home_goals FROM dated
), daily AS (
  SELECT team, match_date, count(*) FILTER (WHERE won) AS w, count(*) FILTER (WHERE NOT won) AS nw
  FROM dapp GROUP BY team, match_date
), before AS (
  SELECT team, match_date,
         120 + 20 * coalesce(sum(w) OVER (PARTITION BY team ORDER BY match_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             + 5 * coalesce(sum(nw) OVER (PARTITION BY team ORDER BY match_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS units
  FROM daily
), rated AS (
  SELECT d.*, CAST(h.units AS BIGINT) AS home_units, CAST(a.units AS BIGINT) AS away_units
  FROM dated d
  JOIN before h ON h.team = d.home_team AND h.match_date = d.match_date
  JOIN before a ON a.team = d.away_team AND a.match_date = d.match_date
),{SCORED_CTE}
SELECT source_file, row_no, match_date, home_units, away_units, pick, p_pick, p_over15, p_over25,
       p_btts, hit_pick, hit_over15, hit_over25, hit_btts FROM hist"""

BEST_FIXTURE_REPORT_SQL = f"""{_SCORED}, {_SPLITS}, best AS (
  SELECT * FROM pred
  ORDER BY round(greatest(p_over15, p_over25, p_btts), 9) DESC, source_file, row_no LIMIT 1
)
SELECT b.source_file, b.row_no, b.league, b.match, b.pick,
       CASE WHEN b.pick = '1X' THEN b.p_1x ELSE b.p_x2 END AS p_pick,
       b.p_over15, b.p_over25, b.p_btts,
       h.matches AS home_matches, h.scored_1 AS home_scored_1, h.scored_2 AS home_scored_2,
       h.conceded_1 AS home_conceded_1, h.unbeaten AS home_unbeaten,
       a.matches AS away_matches, a.scored_1 AS away_scored_1, a.scored_2 AS away_scored_2,
       a.conceded_1 AS away_conceded_1, a.unbeaten AS away_unbeaten
FROM best b
JOIN splits h ON h.league = b.league AND h.team = b.home_team AND h.venue = 'home'
JOIN splits a ON a.league = b.league AND a.team = b.away_team AND a.venue = 'away'"""

FIXTURE_FORM_ROWS_SQL = f"""{_SCORED}, {_FORM}
SELECT p.source_file, p.row_no, f.venue AS side, CAST(f.rank AS INTEGER) AS rank,
       f.source_file AS hist_source_file, f.row_no AS hist_row_no, f.goals_for, f.goals_against
FROM pred p JOIN form f
  ON (f.venue = 'home' AND f.team = p.home_team) OR (f.venue = 'away' AND f.team = p.away_team)"""

TEAM_FORM_REPORT_SQL = f"""{_SLATE}, {_FORM}, rates AS (
  SELECT team, venue, CAST(count(*) AS INTEGER) AS n,
         avg(CASE WHEN goals_for >= goals_against THEN 1.0 ELSE 0.0 END) AS unbeaten_rate,
         avg(CASE WHEN hit_over15 THEN 1.0 ELSE 0.0 END) AS over15_rate,
         avg(CASE WHEN hit_btts THEN 1.0 ELSE 0.0 END) AS btts_rate
  FROM form GROUP BY team, venue
)
SELECT r.market, CAST(r.rank AS INTEGER) AS rank, r.match,
       h.n AS home_n, h.unbeaten_rate AS home_unbeaten_rate, h.over15_rate AS home_over15_rate,
       h.btts_rate AS home_btts_rate, a.n AS away_n, a.unbeaten_rate AS away_unbeaten_rate,
       a.over15_rate AS away_over15_rate, a.btts_rate AS away_btts_rate
FROM ranked r
LEFT JOIN rates h ON h.team = r.home_team AND h.venue = 'home'
LEFT JOIN rates a ON a.team = r.away_team AND a.venue = 'away'
WHERE r.rank <= 4"""

PICK_CARDS_SQL = f"""{_SLATE}
SELECT market, CAST(rank AS INTEGER) AS rank,
       date || ' ' || coalesce(time, '-') || chr(10) || league || chr(10) || match || chr(10)
         || '⭐ ' || CASE WHEN market = '1X' THEN pick ELSE 'Prob' END || ': '
         || CAST(CAST(round_even(p * 100, 0) AS INTEGER) AS VARCHAR) || '%' AS card
FROM ranked WHERE rank <= 4"""

BROWSE_PREDICTIONS_SQL = f"""{_SCORED}
SELECT source_file, row_no, date, time, matchday, league, match, p_1x, p_x2, p_over15, p_over25,
       p_btts FROM pred"""

BROWSE_HISTORY_SQL = f"""{_SCORED}
SELECT source_file, row_no, date, matchday, league, home_team, away_team, result_text AS result,
       pick || ' ' || CASE WHEN hit_pick THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_pick * 100, 0) AS INTEGER) AS VARCHAR) || '%)' AS dc_label,
       CASE WHEN hit_over15 THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_over15 * 100, 0) AS INTEGER) AS VARCHAR) || '%)'
         AS over15_label,
       CASE WHEN hit_over25 THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_over25 * 100, 0) AS INTEGER) AS VARCHAR) || '%)'
         AS over25_label,
       CASE WHEN hit_btts THEN '✅' ELSE '❌' END || ' ('
         || CAST(CAST(round_even(p_btts * 100, 0) AS INTEGER) AS VARCHAR) || '%)' AS btts_label
FROM hist"""

PARSE_VERDICTS_SQL = f"""{_SCORED}, labels AS (
  SELECT source_file, row_no, 'double_chance' AS market, hit_pick AS hit, p_pick AS p FROM hist
  UNION ALL SELECT source_file, row_no, 'over15', hit_over15, p_over15 FROM hist
  UNION ALL SELECT source_file, row_no, 'over25', hit_over25, p_over25 FROM hist
  UNION ALL SELECT source_file, row_no, 'btts', hit_btts, p_btts FROM hist
)
SELECT source_file, row_no, market, hit, CAST(round_even(p * 100, 0) AS INTEGER) AS pct
FROM labels"""

HEAD_TO_HEAD_SQL = f"""{_BASE}, pairs AS (
  SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b, league,
         match_date,
         CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END AS ga,
         CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END AS gb
  FROM m WHERE played AND home_team <> away_team
)
SELECT team_a, team_b, count(*) AS meetings, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga = gb) AS draws, count(*) FILTER (WHERE ga < gb) AS b_wins,
       sum(ga) AS a_goals, sum(gb) AS b_goals, count(DISTINCT league) AS leagues,
       max(match_date) AS last_met
FROM pairs GROUP BY team_a, team_b"""
