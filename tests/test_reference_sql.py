"""Each job against its reference SQL on the small folder and on the folder of odd rows
(nulls, repeated deliveries, repeated keys)."""

from __future__ import annotations

import pytest

from pickwise.plans import export_jobs as EX
from pickwise.plans import feed_jobs as FD
from pickwise.plans import mining_jobs as MJ
from pickwise.plans import model_jobs as ML
from pickwise.plans import outcome_jobs as OJ
from pickwise.plans import reference_sql as R
from pickwise.plans import stats_jobs as ST
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "team_lineups": (MJ.team_lineups, R.TEAM_LINEUPS_SQL),
    "match_baskets": (MJ.match_baskets, R.MATCH_BASKETS_SQL),
    "teammate_pairs": (MJ.teammate_pairs, R.TEAMMATE_PAIRS_SQL),
    "champion_win_rates": (OJ.champion_win_rates, R.CHAMPION_WIN_RATES_SQL),
    "pair_win_rates": (OJ.pair_win_rates, R.PAIR_WIN_RATES_SQL),
    "frequent_pair_win_rates": (lambda s, d: OJ.frequent_pair_win_rates(s, d), R.FREQUENT_PAIR_WIN_RATES_SQL),
    "pair_synergy": (OJ.pair_synergy, R.PAIR_SYNERGY_SQL),
    "pair_synergy_report": (OJ.pair_synergy_report, R.PAIR_SYNERGY_REPORT_SQL),
    "candidate_win_rates": (OJ.candidate_win_rates, R.CANDIDATE_WIN_RATES_SQL),
    "candidate_lineups": (OJ.candidate_lineups, R.CANDIDATE_LINEUPS_SQL),
    "champion_pick_rates": (OJ.champion_pick_rates, R.CHAMPION_PICK_RATES_SQL),
    "matchup_win_rates": (OJ.matchup_win_rates, R.MATCHUP_WIN_RATES_SQL),
    "top_counters_per_champion": (OJ.top_counters_per_champion, R.TOP_COUNTERS_PER_CHAMPION_SQL),
    "top_partners_per_champion": (OJ.top_partners_per_champion, R.TOP_PARTNERS_PER_CHAMPION_SQL),
    "side_win_rates": (OJ.side_win_rates, R.SIDE_WIN_RATES_SQL),
    "objective_win_rates": (OJ.objective_win_rates, R.OBJECTIVE_WIN_RATES_SQL),
    "slot_win_rates": (OJ.slot_win_rates, R.SLOT_WIN_RATES_SQL),
    "duration_win_profile": (OJ.duration_win_profile, R.DURATION_WIN_PROFILE_SQL),
    "season_champion_rollup": (ST.season_champion_rollup, R.SEASON_CHAMPION_ROLLUP_SQL),
    "daily_champion_stats": (ST.daily_champion_stats, R.DAILY_CHAMPION_STATS_SQL),
    "late_arrival_report": (FD.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    "champion_ban_rates": (ST.champion_ban_rates, R.CHAMPION_BAN_RATES_SQL),
    "unknown_champions": (FD.unknown_champions, R.UNKNOWN_CHAMPIONS_SQL),
    "repeated_delivery_report": (FD.repeated_delivery_report, R.REPEATED_DELIVERY_REPORT_SQL),
    "games_current_versions": (FD.games_current_versions, R.GAMES_CURRENT_VERSIONS_SQL),
    "frequent_itemsets": (MJ.frequent_itemsets, R.FREQUENT_ITEMSETS_SQL),
    "frequent_itemsets_apriori": (lambda s, d: MJ.frequent_itemsets(s, d, method="apriori"),
                                  R.FREQUENT_ITEMSETS_SQL),
    "all_itemsets": (MJ.all_itemsets, R.ALL_ITEMSETS_SQL),
    "top_itemsets": (MJ.top_itemsets, R.TOP_ITEMSETS_SQL),
    "teammate_itemset_listing": (MJ.teammate_itemset_listing, R.TEAMMATE_ITEMSET_LISTING_SQL),
    "teammate_rules": (MJ.teammate_rules, R.TEAMMATE_RULES_SQL),
    "top_rules": (MJ.top_rules, R.TOP_RULES_SQL),
    "teammate_pair_report": (MJ.teammate_pair_report, R.TEAMMATE_PAIR_REPORT_SQL),
    "matchup_pairs": (MJ.matchup_pairs, R.MATCHUP_PAIRS_SQL),
    "matchup_pair_report": (MJ.matchup_pair_report, R.MATCHUP_PAIR_REPORT_SQL),
    "cross_side_pairs": (MJ.cross_side_pairs, R.CROSS_SIDE_PAIRS_SQL),
    "named_pairs": (MJ.named_pairs, R.NAMED_PAIRS_SQL),
    "named_matchup_pairs": (MJ.named_matchup_pairs, R.NAMED_MATCHUP_PAIRS_SQL),
    "seasonal_frequent_pairs": (MJ.seasonal_frequent_pairs, R.SEASONAL_FREQUENT_PAIRS_SQL),
    "win_rate_intervals": (OJ.win_rate_intervals, R.WIN_RATE_INTERVALS_SQL),
    "candidate_win_rate_lines": (OJ.candidate_win_rate_lines, R.CANDIDATE_WIN_RATE_LINES_SQL),
    "positional_fields": (EX.positional_fields, R.POSITIONAL_FIELDS_SQL),
    "champion_spell_win_rates": (OJ.champion_spell_win_rates, R.CHAMPION_SPELL_WIN_RATES_SQL),
    "season_shift_report": (OJ.season_shift_report, R.SEASON_SHIFT_REPORT_SQL),
    "next_pick_advice": (OJ.next_pick_advice, R.NEXT_PICK_ADVICE_SQL),
    "objective_dependence": (ML.objective_dependence, R.OBJECTIVE_DEPENDENCE_SQL),
    "game_features": (ML.game_features, R.GAME_FEATURES_SQL),
    "holdout_assignment": (ML.holdout_assignment, R.HOLDOUT_ASSIGNMENT_SQL),
    "naive_bayes_model": (ML.naive_bayes_model, R.NAIVE_BAYES_MODEL_SQL),
    "naive_bayes_model_1000": (lambda s, d: ML.naive_bayes_model(s, d, train_rows=1000),
                               R.NAIVE_BAYES_MODEL_SQL.replace("< 40000", "< 1000")),
    "naive_bayes_predictions_1000": (
        lambda s, d: ML.naive_bayes_predictions(s, d, train_rows=1000),
        R.NAIVE_BAYES_PREDICTIONS_SQL.replace("< 40000", "< 1000").replace(">= 40000", ">= 1000")),
    "naive_bayes_confusion_1000": (
        lambda s, d: ML.naive_bayes_confusion(s, d, train_rows=1000),
        R.NAIVE_BAYES_CONFUSION_SQL.replace("< 40000", "< 1000").replace(">= 40000", ">= 1000")),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    places = 6 if name.startswith("naive_bayes") else 9
    assert_same_rows(job(spark, path), duck_rows(path, sql), places)
