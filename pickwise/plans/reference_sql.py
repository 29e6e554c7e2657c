"""Reference SQL (DuckDB dialect) stating what the jobs return, over the stored tables
registered as views under their names. Tests run each statement and compare it with the
Spark job on the same folder; none of it runs in the jobs themselves."""

from __future__ import annotations

_SIDE = "[t{s}_champ1id, t{s}_champ2id, t{s}_champ3id, t{s}_champ4id, t{s}_champ5id]"

# Line-ups: both sides of every row, distinct non-null ids sorted, outcome or null.
LINEUPS_CTE = f"""
lineups AS (
  SELECT gameId, ingested_at, seasonId, creationTime, s.side AS side,
         list_sort(list_distinct(CASE WHEN s.side = 1 THEN {_SIDE.format(s=1)}
                                      ELSE {_SIDE.format(s=2)} END)) AS items,
         CASE WHEN winner = s.side THEN true WHEN winner IN (1, 2) THEN false END AS won
  FROM games, (VALUES (1), (2)) AS s(side)
)"""

PAIRS_CTE = """
pairs AS (
  SELECT p.a AS item_a, p.b AS item_b, won, seasonId, creationTime FROM (
    SELECT unnest(flatten(list_transform(generate_series(1, len(items)), lambda i:
             list_transform(generate_series(i + 1, len(items)), lambda j: {'a': items[i], 'b': items[j]})))) AS p,
           won, seasonId, creationTime
    FROM lineups)
)"""

TEAM_LINEUPS_SQL = f"""WITH {LINEUPS_CTE}
SELECT gameId, ingested_at, side, items, won FROM lineups"""

MATCH_BASKETS_SQL = f"""
SELECT gameId, ingested_at,
       list_sort(list_concat(
         list_transform(list_distinct({_SIDE.format(s=1)}), lambda x: CAST(x AS VARCHAR)),
         list_transform(list_distinct({_SIDE.format(s=2)}), lambda x: CAST(x AS VARCHAR) || '*'))) AS items
FROM games"""

CHAMPION_WIN_RATES_SQL = f"""WITH {LINEUPS_CTE}
SELECT item AS champion_id, count(*)::BIGINT AS picks, count(won)::BIGINT AS games,
       count_if(coalesce(won, false))::BIGINT AS wins, count_if(coalesce(won, false))::DOUBLE / nullif(count(won), 0) AS win_rate
FROM (SELECT unnest(items) AS item, won FROM lineups) GROUP BY item"""

PAIR_WIN_RATES_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}
SELECT item_a, item_b, count(*)::BIGINT AS picks, count(won)::BIGINT AS games,
       count_if(coalesce(won, false))::BIGINT AS wins, count_if(coalesce(won, false))::DOUBLE / nullif(count(won), 0) AS win_rate
FROM pairs GROUP BY item_a, item_b"""

_MIN_COUNT = "(SELECT CAST(ceil(0.001 * count(*)) AS BIGINT) FROM lineups)"

TEAMMATE_PAIRS_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}
SELECT item_a, item_b, count(*)::BIGINT AS freq FROM pairs GROUP BY item_a, item_b
HAVING count(*) >= {_MIN_COUNT}"""

FREQUENT_PAIR_WIN_RATES_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}
SELECT item_a, item_b, count(*)::BIGINT AS freq, count(won)::BIGINT AS games,
       count_if(coalesce(won, false))::BIGINT AS wins, count_if(coalesce(won, false))::DOUBLE / nullif(count(won), 0) AS win_rate
FROM pairs GROUP BY item_a, item_b
HAVING count(*) >= {_MIN_COUNT} AND count(*) > 1000"""

_ITEM_RATES = """item_rates AS (
  SELECT item, count_if(coalesce(won, false))::DOUBLE / nullif(count(won), 0) AS r
  FROM (SELECT unnest(items) AS item, won FROM lineups) GROUP BY item)"""

PAIR_SYNERGY_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}, {_ITEM_RATES},
pr AS (SELECT item_a, item_b, count(*)::BIGINT AS freq,
              count_if(coalesce(won, false))::DOUBLE / nullif(count(won), 0) AS pair_rate
       FROM pairs GROUP BY item_a, item_b HAVING count(*) >= {_MIN_COUNT})
SELECT item_a, item_b, freq, pair_rate, a.r AS rate_a, b.r AS rate_b,
       CASE WHEN pair_rate IS NULL OR a.r IS NULL OR b.r IS NULL THEN NULL
            ELSE pair_rate > a.r AND pair_rate > b.r END AS beats_both,
       pair_rate - greatest(a.r, b.r) AS lift_over_best
FROM pr LEFT JOIN item_rates a ON a.item = item_a LEFT JOIN item_rates b ON b.item = item_b"""

PAIR_SYNERGY_REPORT_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}, {_ITEM_RATES},
pr AS (SELECT item_a, item_b, count(*)::BIGINT AS freq, count(won)::BIGINT AS games,
              count_if(coalesce(won, false))::BIGINT AS wins,
              count_if(coalesce(won, false))::DOUBLE / nullif(count(won), 0) AS pair_rate
       FROM pairs GROUP BY item_a, item_b HAVING count(*) >= {_MIN_COUNT}
       ORDER BY freq DESC, item_a, item_b LIMIT 10)
SELECT item_a, item_b, freq, games, wins, pair_rate, a.r AS rate_a, b.r AS rate_b,
       CASE WHEN pair_rate IS NULL OR a.r IS NULL OR b.r IS NULL THEN NULL
            ELSE pair_rate > a.r AND pair_rate > b.r END AS beats_both
FROM pr LEFT JOIN item_rates a ON a.item = item_a LEFT JOIN item_rates b ON b.item = item_b"""

CANDIDATE_WIN_RATES_SQL = f"""WITH {LINEUPS_CTE},
cand AS (SELECT set_id, list_sort(list_distinct(items)) AS items FROM candidate_sets)
SELECT c.set_id, c.items,
       count(l.won)::BIGINT AS games, count_if(coalesce(l.won, false))::BIGINT AS wins,
       count_if(coalesce(l.won, false))::DOUBLE / nullif(count(l.won), 0) AS win_rate
FROM cand c LEFT JOIN lineups l
  ON len(c.items) > 0 AND list_has_all(l.items, c.items)
GROUP BY c.set_id, c.items"""

CANDIDATE_LINEUPS_SQL = f"""WITH {LINEUPS_CTE},
cand AS (SELECT set_id, list_sort(list_distinct(items)) AS items FROM candidate_sets)
SELECT c.set_id, l.gameId, l.ingested_at, l.side, l.won
FROM cand c JOIN lineups l ON len(c.items) > 0 AND list_has_all(l.items, c.items)"""

CHAMPION_PICK_RATES_SQL = f"""WITH {LINEUPS_CTE}
SELECT item AS champion_id, count(*)::BIGINT AS lineups,
       count(*)::DOUBLE / (SELECT count(*) FROM lineups) AS per_lineup,
       count(*)::DOUBLE / (SELECT count(*) FROM games) AS per_match
FROM (SELECT unnest(items) AS item FROM lineups) GROUP BY item"""

_MEETINGS = f"""meetings AS (
  SELECT m.a AS champion_id, m.b AS opponent_id, won FROM (
    SELECT unnest(flatten(list_transform(mine, lambda x:
             list_transform(list_filter(theirs, lambda y: y <> x), lambda y: {{'a': x, 'b': y}})))) AS m, won
    FROM (SELECT CASE WHEN s.side = 1 THEN list_distinct({_SIDE.format(s=1)}) ELSE list_distinct({_SIDE.format(s=2)}) END AS mine,
                 CASE WHEN s.side = 1 THEN list_distinct({_SIDE.format(s=2)}) ELSE list_distinct({_SIDE.format(s=1)}) END AS theirs,
                 winner = s.side AS won
          FROM games, (VALUES (1), (2)) AS s(side) WHERE winner IN (1, 2))))"""

MATCHUP_WIN_RATES_SQL = f"""WITH {_MEETINGS}
SELECT champion_id, opponent_id, count(*)::BIGINT AS games, count_if(coalesce(won, false))::BIGINT AS wins,
       count_if(coalesce(won, false))::DOUBLE / count(*) AS win_rate
FROM meetings GROUP BY champion_id, opponent_id"""

TOP_COUNTERS_PER_CHAMPION_SQL = f"""WITH {_MEETINGS},
r AS (SELECT champion_id, opponent_id, count(*)::BIGINT AS games, count_if(coalesce(won, false))::BIGINT AS wins,
             count_if(coalesce(won, false))::DOUBLE / count(*) AS win_rate
      FROM meetings GROUP BY champion_id, opponent_id HAVING count(*) >= 30)
SELECT champion_id, rank, opponent_id, games, wins, win_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY champion_id
                                    ORDER BY win_rate, games DESC, opponent_id) AS INTEGER) AS rank FROM r)
WHERE rank <= 3"""

TOP_PARTNERS_PER_CHAMPION_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE},
t AS (SELECT item_a, item_b, count(*)::BIGINT AS together FROM pairs GROUP BY item_a, item_b),
both_ways AS (SELECT item_a AS champion_id, item_b AS partner_id, together FROM t
              UNION ALL SELECT item_b, item_a, together FROM t)
SELECT champion_id, rank, partner_id, together FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY champion_id ORDER BY together DESC, partner_id) AS INTEGER) AS rank
  FROM both_ways) WHERE rank <= 3"""

SIDE_WIN_RATES_SQL = """
SELECT s.side, count_if(winner IN (1, 2))::BIGINT AS games, count_if(winner = s.side)::BIGINT AS wins,
       count_if(winner = s.side)::DOUBLE / nullif(count_if(winner IN (1, 2)), 0) AS win_rate,
       count_if(winner IS NULL OR winner NOT IN (1, 2))::BIGINT AS no_result
FROM games, (VALUES (1), (2)) AS s(side) GROUP BY s.side"""

_OBJECTIVES = ["firstBlood", "firstTower", "firstInhibitor", "firstBaron", "firstDragon", "firstRiftHerald"]

OBJECTIVE_WIN_RATES_SQL = """
SELECT objective, taker, count(*)::BIGINT AS matches,
       count_if(coalesce(taker IN (1, 2) AND winner = taker, false))::BIGINT AS taker_won,
       count_if(winner = 1)::BIGINT AS side1_wins
FROM (""" + " UNION ALL ".join(
    f"SELECT '{o}' AS objective, {o} AS taker, winner FROM games WHERE winner IN (1, 2)" for o in _OBJECTIVES
) + """)
GROUP BY objective, taker"""

SLOT_WIN_RATES_SQL = """
SELECT champion_id, slot, count(*)::BIGINT AS picks,
       count_if(coalesce(winner IN (1, 2), false))::BIGINT AS games,
       count_if(coalesce(winner = side, false))::BIGINT AS wins,
       count_if(coalesce(winner = side, false))::DOUBLE / nullif(count_if(coalesce(winner IN (1, 2), false)), 0) AS win_rate
FROM (SELECT winner, s.side, r.slot,
             [[t1_champ1id, t1_champ2id, t1_champ3id, t1_champ4id, t1_champ5id],
              [t2_champ1id, t2_champ2id, t2_champ3id, t2_champ4id, t2_champ5id]][s.side][r.slot] AS champion_id
      FROM games, (VALUES (1), (2)) AS s(side), (VALUES (1), (2), (3), (4), (5)) AS r(slot))
WHERE champion_id IS NOT NULL GROUP BY champion_id, slot"""

DURATION_WIN_PROFILE_SQL = """
SELECT CAST(floor(gameDuration / 300) * 300 AS INTEGER) AS bucket_start, count(*)::BIGINT AS matches,
       count_if(winner IN (1, 2))::BIGINT AS decided, count_if(winner = 1)::BIGINT AS side1_wins,
       count_if(winner = 1)::DOUBLE / nullif(count_if(winner IN (1, 2)), 0) AS side1_share
FROM games GROUP BY 1"""

SEASON_CHAMPION_ROLLUP_SQL = f"""WITH {LINEUPS_CTE},
x AS (SELECT seasonId, unnest(items) AS champion_id, won FROM lineups)
SELECT 'season_champion' AS level, seasonId, champion_id, count(*)::BIGINT AS picks,
       count(won)::BIGINT AS games, count_if(coalesce(won, false))::BIGINT AS wins FROM x GROUP BY seasonId, champion_id
UNION ALL
SELECT 'champion', NULL, champion_id, count(*)::BIGINT, count(won)::BIGINT, count_if(coalesce(won, false))::BIGINT
FROM x GROUP BY champion_id
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, count(won)::BIGINT, count_if(coalesce(won, false))::BIGINT FROM lineups"""

_DAY = "CAST(to_timestamp(floor(creationTime / 1000)) AT TIME ZONE 'UTC' AS DATE)"

DAILY_CHAMPION_STATS_SQL = f"""WITH {LINEUPS_CTE},
p AS (SELECT {_DAY} AS day, unnest(items) AS champion_id, won, 0 AS ban FROM lineups),
b AS (SELECT {_DAY} AS day, unnest([t1_ban1, t1_ban2, t1_ban3, t1_ban4, t1_ban5,
                                    t2_ban1, t2_ban2, t2_ban3, t2_ban4, t2_ban5]) AS champion_id,
             NULL::BOOLEAN AS won, 1 AS ban FROM games)
SELECT day, champion_id, count_if(ban = 0)::BIGINT AS picks, count(won)::BIGINT AS games,
       count_if(coalesce(won, false))::BIGINT AS wins, sum(ban)::BIGINT AS bans
FROM (SELECT * FROM p UNION ALL SELECT * FROM b WHERE champion_id IS NOT NULL AND champion_id <> -1)
GROUP BY day, champion_id"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {_DAY} AS day, count(*)::BIGINT AS rows,
       count_if(d > 3600000)::BIGINT AS late_rows, max(d)::BIGINT AS max_delay_ms
FROM (SELECT creationTime,
             (epoch_us(ingested_at) // 1000) - creationTime - 1000 * CAST(gameDuration AS BIGINT) AS d
      FROM games) GROUP BY 1"""

_PICKS_ALL = ("[t1_champ1id, t1_champ2id, t1_champ3id, t1_champ4id, t1_champ5id, "
              "t2_champ1id, t2_champ2id, t2_champ3id, t2_champ4id, t2_champ5id]")
_BANS_ALL = ("[t1_ban1, t1_ban2, t1_ban3, t1_ban4, t1_ban5, "
             "t2_ban1, t2_ban2, t2_ban3, t2_ban4, t2_ban5]")

CHAMPION_BAN_RATES_SQL = f"""
WITH r AS (SELECT list_distinct({_PICKS_ALL}) AS p,
                  list_distinct(list_filter({_BANS_ALL}, lambda x: x <> -1)) AS b FROM games),
x AS (SELECT unnest(list_distinct(list_concat(p, b))) AS champion_id, p, b FROM r)
SELECT champion_id, count_if(list_contains(b, champion_id))::BIGINT AS banned,
       count_if(list_contains(p, champion_id))::BIGINT AS picked, count(*)::BIGINT AS present,
       count_if(list_contains(b, champion_id))::DOUBLE / (SELECT count(*) FROM games) AS ban_rate,
       count(*)::DOUBLE / (SELECT count(*) FROM games) AS presence
FROM x GROUP BY champion_id"""

UNKNOWN_CHAMPIONS_SQL = f"""
WITH r AS (SELECT creationTime, list_distinct({_PICKS_ALL}) AS p,
                  list_distinct(list_filter({_BANS_ALL}, lambda x: x <> -1)) AS b FROM games),
x AS (SELECT unnest(list_distinct(list_concat(p, b))) AS champion_id, p, b, creationTime FROM r)
SELECT champion_id, count_if(list_contains(p, champion_id))::BIGINT AS pick_rows,
       count_if(list_contains(b, champion_id))::BIGINT AS ban_rows, min(creationTime) AS first_seen
FROM x WHERE champion_id NOT IN (SELECT champion_id FROM champions WHERE champion_id IS NOT NULL)
GROUP BY champion_id"""

REPEATED_DELIVERY_REPORT_SQL = """
WITH rep AS (SELECT gameId FROM games GROUP BY gameId HAVING count(*) > 1)
SELECT gameId, count(*)::BIGINT AS deliveries, count(DISTINCT v)::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT coalesce(CAST(winner AS VARCHAR), 'null')) > 1 AS winner_changed
FROM (SELECT gameId, ingested_at, winner, g AS v FROM games g WHERE gameId IN (SELECT gameId FROM rep))
GROUP BY gameId"""

GAMES_CURRENT_VERSIONS_SQL = """
SELECT gameId, ingested_at, winner FROM (
  SELECT gameId, ingested_at, winner,
         row_number() OVER (PARTITION BY gameId ORDER BY ingested_at DESC) AS rn FROM games)
WHERE rn = 1"""

STREAM_FIRST_DELIVERY_SQL = """
SELECT gameId, ingested_at, winner FROM (
  SELECT gameId, ingested_at, winner,
         row_number() OVER (PARTITION BY gameId ORDER BY ingested_at) AS rn FROM games)
WHERE rn = 1"""

DAILY_PAIR_COUNTS_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}
SELECT {_DAY} AS day, item_a, item_b, count(*)::BIGINT AS together FROM pairs GROUP BY 1, 2, 3"""

HOURLY_PICKS_SQL = f"""WITH {LINEUPS_CTE}
SELECT make_timestamptz((creationTime // 3600000) * 3600000 * 1000) AS window_start,
       unnest(items) AS champion_id
FROM lineups
WHERE epoch_us(ingested_at) < ((creationTime // 3600000) * 3600000 + 4 * 3600000) * 1000"""

STREAM_HOURLY_PICKS_SQL = f"""WITH h AS ({HOURLY_PICKS_SQL})
SELECT window_start, champion_id, count(*)::BIGINT AS picks FROM h GROUP BY 1, 2"""

DURATION_QUANTILE_ROWS_SQL = "SELECT seasonId, count(*)::BIGINT AS rows FROM games GROUP BY seasonId"

# Every non-empty subset of each line-up (line-ups hold at most five ids: masks 1..31).
SUBSETS_CTE = """
subsets AS (
  SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
  FROM lineups, range(1, 32) AS r(m) WHERE m < (1 << len(items))
)"""

ALL_ITEMSETS_SQL = f"""WITH {LINEUPS_CTE}, {SUBSETS_CTE}
SELECT items, count(*)::BIGINT AS freq FROM subsets GROUP BY items"""

FREQUENT_ITEMSETS_SQL = f"""WITH {LINEUPS_CTE}, {SUBSETS_CTE}
SELECT items, count(*)::BIGINT AS freq FROM subsets GROUP BY items HAVING count(*) >= {_MIN_COUNT}"""

TOP_ITEMSETS_SQL = f"""WITH {LINEUPS_CTE}, {SUBSETS_CTE},
f AS (SELECT items, count(*)::BIGINT AS freq FROM subsets GROUP BY items HAVING count(*) >= {_MIN_COUNT})
SELECT CAST(row_number() OVER (ORDER BY len(items), freq DESC, items) AS INTEGER) AS rank, items, freq
FROM f ORDER BY rank LIMIT 20"""

TEAMMATE_ITEMSET_LISTING_SQL = f"""WITH {LINEUPS_CTE}, {SUBSETS_CTE},
f AS (SELECT items, count(*)::BIGINT AS freq FROM subsets GROUP BY items)
SELECT CAST(row_number() OVER (ORDER BY len(items), freq DESC, items) AS INTEGER) AS rank, items, freq
FROM f ORDER BY rank LIMIT 10000"""

_RULES = f"""f AS (SELECT items, count(*)::BIGINT AS freq FROM subsets GROUP BY items
                   HAVING count(*) >= {_MIN_COUNT}),
n AS (SELECT count(*) AS n FROM lineups),
z AS (SELECT items AS z, freq AS fz, unnest(items) AS y FROM f WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(z, lambda v: v <> y) AS antecedent, y AS consequent,
         fz::DOUBLE / fx.freq AS confidence,
         (fz::DOUBLE / fx.freq) / (fy.freq::DOUBLE / n.n) AS lift,
         fz::DOUBLE / n.n AS support
  FROM z JOIN f fx ON fx.items = list_filter(z, lambda v: v <> y)
         JOIN f fy ON fy.items = [y], n
  WHERE fz::DOUBLE / fx.freq >= 0.1)"""

TEAMMATE_RULES_SQL = f"""WITH {LINEUPS_CTE}, {SUBSETS_CTE}, {_RULES}
SELECT antecedent, consequent, confidence, lift, support FROM rules"""

TOP_RULES_SQL = f"""WITH {LINEUPS_CTE}, {SUBSETS_CTE}, {_RULES}
SELECT CAST(row_number() OVER (ORDER BY len(antecedent) DESC, confidence DESC, antecedent, consequent)
            AS INTEGER) AS rank, antecedent, consequent, confidence
FROM rules ORDER BY rank LIMIT 20"""

TEAMMATE_PAIR_REPORT_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE}
SELECT item_a, item_b, count(*)::BIGINT AS freq FROM pairs GROUP BY item_a, item_b
HAVING count(*) >= {_MIN_COUNT} AND count(*) > 1000"""

_MATCH_PAIRS = f"""mb AS ({MATCH_BASKETS_SQL}),
mp AS (
  SELECT p.a AS item_a, p.b AS item_b FROM (
    SELECT unnest(flatten(list_transform(generate_series(1, len(items)), lambda i:
             list_transform(generate_series(i + 1, len(items)), lambda j: {{'a': items[i], 'b': items[j]}})))) AS p
    FROM mb)),
mpc AS (SELECT item_a, item_b, count(*)::BIGINT AS freq FROM mp GROUP BY item_a, item_b
        HAVING count(*) >= (SELECT CAST(ceil(0.001 * count(*)) AS BIGINT) FROM mb))"""

MATCHUP_PAIRS_SQL = f"""WITH {_MATCH_PAIRS}
SELECT item_a, item_b, freq, (item_a LIKE '%*') = (item_b LIKE '%*') AS same_side FROM mpc"""

MATCHUP_PAIR_REPORT_SQL = f"""WITH {_MATCH_PAIRS}
SELECT item_a, item_b, freq FROM mpc WHERE freq > 500"""

CROSS_SIDE_PAIRS_SQL = f"""WITH {_MATCH_PAIRS}
SELECT CAST(CASE WHEN item_a LIKE '%*' THEN item_b ELSE item_a END AS INTEGER) AS side1_id,
       CAST(rtrim(CASE WHEN item_a LIKE '%*' THEN item_a ELSE item_b END, '*') AS INTEGER) AS side2_id,
       freq
FROM mpc WHERE (item_a LIKE '%*') <> (item_b LIKE '%*')"""

NAMED_MATCHUP_PAIRS_SQL = f"""WITH {_MATCH_PAIRS},
c AS (SELECT CAST(CASE WHEN item_a LIKE '%*' THEN item_b ELSE item_a END AS INTEGER) AS plain_id,
             CAST(rtrim(CASE WHEN item_a LIKE '%*' THEN item_a ELSE item_b END, '*') AS INTEGER) AS tagged_id,
             freq
      FROM mpc WHERE (item_a LIKE '%*') <> (item_b LIKE '%*') AND freq > 500)
SELECT plain_id, tagged_id, freq, a.name AS plain_name, b.name AS tagged_name
FROM c LEFT JOIN champions a ON a.champion_id = plain_id LEFT JOIN champions b ON b.champion_id = tagged_id"""

NAMED_PAIRS_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE},
t AS (SELECT item_a, item_b, count(*)::BIGINT AS freq FROM pairs GROUP BY item_a, item_b
      HAVING count(*) >= {_MIN_COUNT})
SELECT item_a, item_b, freq, a.name AS name_a, b.name AS name_b
FROM t LEFT JOIN champions a ON a.champion_id = item_a LEFT JOIN champions b ON b.champion_id = item_b"""

SEASONAL_FREQUENT_PAIRS_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE},
n AS (SELECT seasonId, count(*) AS lineups FROM lineups GROUP BY seasonId),
c AS (SELECT seasonId, item_a, item_b, count(*)::BIGINT AS freq FROM pairs GROUP BY seasonId, item_a, item_b)
SELECT c.seasonId, item_a, item_b, freq, n.lineups::BIGINT AS lineups
FROM c JOIN n ON c.seasonId IS NOT DISTINCT FROM n.seasonId
WHERE freq >= greatest(1, CAST(ceil(0.001 * n.lineups) AS BIGINT))"""

WIN_RATE_INTERVALS_SQL = f"""WITH {LINEUPS_CTE},
r AS (SELECT item AS champion_id, count(won)::BIGINT AS games, count_if(coalesce(won, false))::BIGINT AS wins
      FROM (SELECT unnest(items) AS item, won FROM lineups) GROUP BY item HAVING count(won) > 0),
p AS (SELECT *, wins::DOUBLE / games AS p, 1.959964 AS z FROM r)
SELECT champion_id, games, wins, p AS win_rate,
       greatest(0.0, (p + z * z / (2 * games) - z * sqrt(p * (1 - p) / games + z * z / (4 * games * games)))
                     / (1 + z * z / games)) AS lower,
       least(1.0, (p + z * z / (2 * games) + z * sqrt(p * (1 - p) / games + z * z / (4 * games * games)))
                  / (1 + z * z / games)) AS upper
FROM p"""

CANDIDATE_WIN_RATE_LINES_SQL = f"""WITH {LINEUPS_CTE},
cand AS (SELECT set_id, list_filter(items, lambda x, i: x IS NOT NULL AND list_position(items, x) = i) AS shown
         FROM candidate_sets),
c AS (SELECT set_id, shown, count(l.won) AS games, count_if(coalesce(l.won, false)) AS wins
      FROM cand LEFT JOIN lineups l ON len(shown) > 0 AND list_has_all(l.items, shown)
      GROUP BY set_id, shown)
SELECT set_id, CASE WHEN games > 0 THEN 'winning rate of ' || array_to_string(shown, ' ') || ' is '
       || CAST(round(CAST(wins AS DECIMAL(38, 18)) / games, 6) AS DECIMAL(38, 6)) END AS line
FROM c"""

POSITIONAL_FIELDS_SQL = """
SELECT file_name, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
       string_split(line, ',') AS fields FROM game_lines"""

GAME_FEATURES_SQL = """
SELECT gameId, ingested_at, (winner - 1)::DOUBLE AS label,
       [firstBlood, firstTower, firstInhibitor, firstBaron, firstDragon, firstRiftHerald,
        t1_towerKills - t2_towerKills + 20, t1_inhibitorKills - t2_inhibitorKills + 20,
        t1_baronKills - t2_baronKills + 20, t1_dragonKills - t2_dragonKills + 20,
        t1_riftHeraldKills - t2_riftHeraldKills + 20] AS features
FROM games
WHERE winner IN (1, 2) AND firstBlood IS NOT NULL AND firstTower IS NOT NULL
  AND firstInhibitor IS NOT NULL AND firstBaron IS NOT NULL AND firstDragon IS NOT NULL
  AND firstRiftHerald IS NOT NULL
  AND t1_towerKills IS NOT NULL AND t1_inhibitorKills IS NOT NULL AND t1_baronKills IS NOT NULL
  AND t1_dragonKills IS NOT NULL AND t1_riftHeraldKills IS NOT NULL
  AND t2_towerKills IS NOT NULL AND t2_inhibitorKills IS NOT NULL AND t2_baronKills IS NOT NULL
  AND t2_dragonKills IS NOT NULL AND t2_riftHeraldKills IS NOT NULL"""

HOLDOUT_ASSIGNMENT_SQL = f"""
SELECT ordinal, gameId, ingested_at, CASE WHEN ordinal < 40000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT gameId, ingested_at,
             (row_number() OVER (ORDER BY gameId, ingested_at) - 1)::BIGINT AS ordinal
      FROM ({GAME_FEATURES_SQL}))"""

# Multinomial naive Bayes in closed form (smoothing 0.5, two classes, eleven features).
_NB = f"""numbered AS (
  SELECT (row_number() OVER (ORDER BY gameId, ingested_at) - 1)::BIGINT AS ordinal, gameId, label, features
  FROM ({GAME_FEATURES_SQL})),
train AS (SELECT * FROM numbered WHERE ordinal < 40000),
test AS (SELECT * FROM numbered WHERE ordinal >= 40000),
cls AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
sums AS (SELECT label, j, sum(features[j]) AS s FROM train, range(1, 12) AS r(j) GROUP BY label, j),
tot AS (SELECT label, sum(s) AS total FROM sums GROUP BY label),
theta AS (SELECT sums.label, j, ln((s + 0.5) / (total + 11 * 0.5)) AS lt FROM sums JOIN tot USING (label)),
prior AS (SELECT label, ln((n_c + 0.5) / ((SELECT sum(n_c) FROM cls) + 2 * 0.5)) AS lp FROM cls),
scores AS (
  SELECT t.ordinal, t.gameId, t.label, p.label AS cls, p.lp + sum(t.features[th.j] * th.lt) AS score
  FROM test t, prior p JOIN theta th ON th.label = p.label
  GROUP BY t.ordinal, t.gameId, t.label, p.label, p.lp),
pred AS (
  SELECT ordinal, gameId, label,
         max(score) FILTER (WHERE cls = 0) AS s0, max(score) FILTER (WHERE cls = 1) AS s1
  FROM scores GROUP BY ordinal, gameId, label)"""

NAIVE_BAYES_MODEL_SQL = f"""WITH {_NB}
SELECT p.label, c.n_c::BIGINT AS n_rows, p.lp AS log_prior,
       list(th.lt ORDER BY th.j) AS log_theta
FROM prior p JOIN cls c USING (label) JOIN theta th ON th.label = p.label
GROUP BY p.label, c.n_c, p.lp"""

NAIVE_BAYES_PREDICTIONS_SQL = f"""WITH {_NB}
SELECT ordinal, gameId, label, 1 / (1 + exp(s1 - s0)) AS prob_0, 1 / (1 + exp(s0 - s1)) AS prob_1,
       CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction
FROM pred"""

NAIVE_BAYES_CONFUSION_SQL = f"""WITH {_NB},
p AS (SELECT label, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM pred),
cells AS (SELECT a.l AS label, b.p AS prediction FROM (VALUES (0.0), (1.0)) a(l), (VALUES (0.0), (1.0)) b(p))
SELECT cells.label::DOUBLE AS label, cells.prediction::DOUBLE AS prediction, count(p.label)::BIGINT AS rows
FROM cells LEFT JOIN p ON p.label = cells.label AND p.prediction = cells.prediction
GROUP BY cells.label, cells.prediction"""


CHAMPION_SPELL_WIN_RATES_SQL = "WITH picks AS (" + " UNION ALL ".join(
    f"SELECT t{s}_champ{r}id AS champion_id, t{s}_champ{r}_sum1 AS a, t{s}_champ{r}_sum2 AS b, winner, {s} AS side FROM games"
    for s in (1, 2) for r in range(1, 6)) + """)
SELECT champion_id, least(a, b) AS spell_a, greatest(a, b) AS spell_b, count(*)::BIGINT AS picks,
       (count(*) FILTER (winner IN (1, 2)))::BIGINT AS games, (count(*) FILTER (winner = side))::BIGINT AS wins,
       (count(*) FILTER (winner = side))::DOUBLE / nullif(count(*) FILTER (winner IN (1, 2)), 0) AS win_rate
FROM picks WHERE champion_id IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL GROUP BY ALL"""

SEASON_SHIFT_REPORT_SQL = f"""WITH {LINEUPS_CTE}, {PAIRS_CTE},
sets AS (SELECT seasonId, [item_a, item_b] AS items, won FROM pairs
         UNION ALL SELECT seasonId, [unnest(items)], won FROM lineups),
n AS (SELECT seasonId, ceil(0.001 * count(*)) AS least_count FROM lineups WHERE seasonId IS NOT NULL GROUP BY seasonId),
r AS (SELECT seasonId, items, count(won)::BIGINT AS games, count_if(coalesce(won, false))::BIGINT AS wins,
             wins::DOUBLE / nullif(games, 0) AS win_rate
      FROM sets JOIN n USING (seasonId) GROUP BY seasonId, items, least_count HAVING count(*) >= least_count)
SELECT a.seasonId, b.seasonId AS prev_seasonId, a.items, a.games, a.win_rate, b.games AS prev_games, b.win_rate AS prev_win_rate,
       (a.win_rate - b.win_rate) / nullif(sqrt((a.wins + b.wins)::DOUBLE / (a.games + b.games)
         * (1 - (a.wins + b.wins)::DOUBLE / (a.games + b.games)) * (1.0 / a.games + 1.0 / b.games)), 0) AS z
FROM r a JOIN r b ON a.items = b.items AND b.seasonId = (SELECT max(seasonId) FROM n WHERE n.seasonId < a.seasonId)"""

NEXT_PICK_ADVICE_SQL = f"""WITH {LINEUPS_CTE},
sets AS (SELECT set_id, list_distinct(list_filter(items, lambda x: x IS NOT NULL)) AS chosen FROM candidate_sets),
held AS (SELECT set_id, chosen, items, won FROM sets JOIN lineups ON list_has_all(items, chosen)
         WHERE won IS NOT NULL AND len(chosen) > 0),
own AS (SELECT set_id, avg(won::INTEGER) AS own_rate FROM held GROUP BY set_id),
added AS (SELECT set_id, champion_id, count(*)::BIGINT AS games, count_if(won)::BIGINT AS wins, avg(won::INTEGER) AS win_rate
          FROM (SELECT set_id, chosen, won, unnest(items) AS champion_id FROM held)
          WHERE NOT list_contains(chosen, champion_id) GROUP BY set_id, champion_id HAVING count(*) >= 30)
SELECT set_id, (row_number() OVER (PARTITION BY set_id ORDER BY win_rate DESC, games DESC, champion_id))::INTEGER AS rank,
       champion_id, games, wins, win_rate, win_rate - own_rate AS gain
FROM added JOIN own USING (set_id) QUALIFY rank <= 3"""

# By entropies: I(x; y | label) = H(x, label) + H(y, label) - H(x, y, label) - H(label).
OBJECTIVE_DEPENDENCE_SQL = f"""WITH f AS ({GAME_FEATURES_SQL}),
names AS (SELECT ['firstBlood', 'firstTower', 'firstInhibitor', 'firstBaron', 'firstDragon', 'firstRiftHerald',
                  'towerKills', 'inhibitorKills', 'baronKills', 'dragonKills', 'riftHeraldKills'] AS name),
v AS (SELECT i, j, label, features[i] AS x, features[j] AS y FROM f, range(1, 12) a(i), range(1, 12) b(j) WHERE i < j)
SELECT name[i] AS feature_a, name[j] AS feature_b,
       ln(2) * (entropy([label, x]) + entropy([label, y]) - entropy([label, x, y]) - entropy(label)) AS dependence
FROM v, names GROUP BY ALL"""
