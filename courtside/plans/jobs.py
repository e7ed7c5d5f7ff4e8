"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the raw tables as Parquet (``players_raw``,
``salaries_raw``, ``cohort_requests``). Jobs that write tables put them in a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import (
    alerts,
    approx,
    career_end,
    careers,
    cleaning,
    comparables,
    graph,
    ledger,
    metrics,
    mimic,
    models,
    player_master as masters,
    quality,
    requests,
    seasons,
    summaries,
)
from courtside.operators.cohorts import salary_history as history_rows
from courtside.plans import reports
from courtside.session import ensure_checkpoint_dir, stored_folder, work_folder
from courtside.sources.tables import read_cohort_requests, read_players_raw, read_salaries_raw


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.build_roster(read_players_raw(spark, data_dir))


def _salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_salaries(read_salaries_raw(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _roster(spark, data_dir), _salaries(spark, data_dir)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort_requests(spark, data_dir)


# Cleaning and history -------------------------------------------------------


def clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, complete player rows (draft pick and round still text)."""
    return cleaning.clean_players(read_players_raw(spark, data_dir))


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete salary rows with renamed columns; salary stays text."""
    return _salaries(spark, data_dir)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster: clean players with primary position and numeric draft round and pick."""
    return _roster(spark, data_dir)


def salary_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary history: each complete roster row with each salary record of its player."""
    return history_rows(*_inputs(spark, data_dir))


def rejected_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined player rows, written beside the kept rows and read back."""
    out = work_folder(spark, "player_split")
    return reports.split_players(read_players_raw(spark, data_dir), f"{out}/kept", f"{out}/rejected")


def rejected_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined salary rows, written beside the kept rows and read back."""
    out = work_folder(spark, "salary_split")
    return reports.split_salaries(read_salaries_raw(spark, data_dir), f"{out}/kept", f"{out}/rejected")


def salary_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per season, read back from the season-partitioned table."""
    roster_df, salaries = _inputs(spark, data_dir)
    return reports.salary_history_table(roster_df, salaries, work_folder(spark, "salary_history"))


# The five metrics over the whole roster -------------------------------------


def player_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: salary rows, total and average salary (whole roster as cohort)."""
    return metrics.player_salary_summary(*_inputs(spark, data_dir))


def draft_class_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team and draft year: career earnings of the draft class."""
    return metrics.draft_class_earnings(*_inputs(spark, data_dir))


def season_salary_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season start: mean numeric salary of the roster's salary history."""
    return metrics.season_salary_average(*_inputs(spark, data_dir))


def salary_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and career games: games per salary row and salary per game."""
    return metrics.salary_per_game(*_inputs(spark, data_dir))


def team_cost_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team: mean salary per game per career point."""
    return metrics.team_cost_per_point(*_inputs(spark, data_dir))


# Reports ----------------------------------------------------------------------


def busiest_draft_team(roster_df: DataFrame) -> str:
    """The drafting team with the most roster rows (first by name on ties)."""
    row = (
        roster_df.where(F.col("draft_Team").isNotNull())
        .groupBy("draft_Team")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("draft_Team"))
        .first()
    )
    return "" if row is None else row[0]


def team_report(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """The team report, written under a fresh folder; rows per section read back.

    Without ``team``, reports on the drafting team with the most roster rows.
    """
    roster_df, salaries = _inputs(spark, data_dir)
    chosen = busiest_draft_team(roster_df) if team is None else team
    out = work_folder(spark, "team_report")
    return reports.team_report(roster_df, salaries, chosen, f"{out}/report", scratch=f"{out}/inputs")


def team_reports_all_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team report sections for every drafting team, written as tagged tables."""
    roster_df, salaries = _inputs(spark, data_dir)
    out = work_folder(spark, "team_reports")
    return reports.team_reports_all_teams(roster_df, salaries, f"{out}/reports", scratch=f"{out}/inputs")


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of the salary-per-game table."""
    return quality.metric_profile(metrics.salary_per_game(*_inputs(spark, data_dir)))


def position_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per cleaned position, flagged against the seven expected labels."""
    return quality.position_domain_check(_roster(spark, data_dir))


# Cohort requests ------------------------------------------------------------


def cohort_request_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows selected by every stored cohort request."""
    return requests.cohort_request_members(_roster(spark, data_dir), _requests(spark, data_dir))


def cohort_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored request: members, players, salary pairs, total and mean salary."""
    roster_df, salaries = _inputs(spark, data_dir)
    return requests.cohort_request_summary(roster_df, salaries, _requests(spark, data_dir))


def cohort_request_season_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season salary average of every stored request's cohort."""
    return requests.cohort_request_season_average(*_inputs(spark, data_dir), _requests(spark, data_dir))


def cohort_request_draft_class_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft class earnings of every stored request's cohort."""
    return requests.cohort_request_draft_class_earnings(*_inputs(spark, data_dir), _requests(spark, data_dir))


def cohort_request_cost_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team cost per point of every stored request's cohort."""
    return requests.cohort_request_cost_per_point(*_inputs(spark, data_dir), _requests(spark, data_dir))


def cohort_request_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored request: its five members with the highest total salary."""
    roster_df, salaries = _inputs(spark, data_dir)
    return requests.cohort_request_top_earners(roster_df, salaries, _requests(spark, data_dir))


def cohort_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request filter values that match no roster value."""
    return requests.cohort_request_validation(_roster(spark, data_dir), _requests(spark, data_dir))


def cohort_request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared roster rows and Jaccard index of every overlapping pair of requests."""
    return requests.cohort_request_overlap(_roster(spark, data_dir), _requests(spark, data_dir))


# League views -----------------------------------------------------------------


def team_season_salary_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team and season: history rows and mean salary."""
    return summaries.team_season_salary_average(*_inputs(spark, data_dir))


def position_season_salary_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned position and season: history rows and mean salary."""
    return summaries.position_season_salary_average(*_inputs(spark, data_dir))


def college_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per college: players, history rows, total and mean salary."""
    return summaries.college_salary_summary(*_inputs(spark, data_dir))


def draft_round_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draft round: players with history, those paid, mean career earnings."""
    return summaries.draft_round_salary_summary(*_inputs(spark, data_dir))


def draft_pick_earnings_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per overall pick: paid players, mean and median career earnings."""
    return summaries.draft_pick_earnings_curve(*_inputs(spark, data_dir))


def draft_year_class_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draft year: roster rows, players, first-rounders and teams."""
    return summaries.draft_year_class_size(_roster(spark, data_dir))


def college_team_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per (drafting team, college) and the college's share of the team."""
    return summaries.college_team_feed(_roster(spark, data_dir))


def paying_team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paying team and season: rows, distinct players and payroll from raw salaries."""
    return summaries.paying_team_payroll(read_salaries_raw(spark, data_dir))


def season_team_salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draftee salary by season and drafting team, with subtotals and a grand total."""
    return summaries.season_team_salary_rollup(*_inputs(spark, data_dir))


def team_position_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team: roster rows per expected position and the rest."""
    return summaries.team_position_pivot(_roster(spark, data_dir))


def top_earners_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team: the five drafted players with the highest career salary."""
    return summaries.top_earners_per_team(*_inputs(spark, data_dir))


def season_payroll_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paying team and season: the share of payroll held by its three best-paid players."""
    return summaries.season_payroll_concentration(read_salaries_raw(spark, data_dir))


def draft_team_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team: draftees' pay and the part the drafting team paid itself."""
    return summaries.draft_team_pay_share(_roster(spark, data_dir), read_salaries_raw(spark, data_dir))


# Player and season views ------------------------------------------------------


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: salary rows, numeric rows and total."""
    return seasons.player_season_totals(_salaries(spark, data_dir))


def player_season_salary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid player and season: the previous paid season and the change since."""
    return seasons.player_season_salary_change(_salaries(spark, data_dir))


def player_cumulative_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: earnings to date."""
    return seasons.player_cumulative_earnings(_salaries(spark, data_dir))


def salary_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary by player age: paid player-seasons, rows, total and mean season pay per age."""
    return seasons.salary_by_age(_salaries(spark, data_dir), read_players_raw(spark, data_dir))


def draft_round_experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean season pay by draft round and years since the draft."""
    return seasons.draft_round_experience_curve(*_inputs(spark, data_dir))


def season_salary_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: paid players, total pay and the Gini coefficient of their season pay."""
    return seasons.season_salary_gini(_salaries(spark, data_dir))


def season_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paid player ranked within each season by total salary."""
    return seasons.season_salary_rank(_salaries(spark, data_dir))


def player_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: first and last season, seasons present, gaps, rows."""
    return seasons.player_career_span(_salaries(spark, data_dir))


def top_paid_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred best-paid player ids across all clean salary records."""
    return seasons.top_paid_players(_salaries(spark, data_dir))


def season_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: exact nearest-rank median, p90, p99 and maximum salary."""
    return seasons.season_salary_percentiles(_salaries(spark, data_dir))


def salary_histogram_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: salary records per powers-of-ten band."""
    return seasons.salary_histogram_by_season(_salaries(spark, data_dir))


# Career movement --------------------------------------------------------------


def contract_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: runs of consecutive seasons with the same paying team."""
    return graph.contract_spells(read_salaries_raw(spark, data_dir))


def team_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player moves between paying teams from one season to the next."""
    return graph.team_transitions(read_salaries_raw(spark, data_dir))


def team_transition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying teams grouped into components linked by player moves."""
    ensure_checkpoint_dir(spark)
    return graph.team_transition_components(read_salaries_raw(spark, data_dir))


def teammate_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Teammate hops from a source player (default: the one with most salary rows)."""
    ensure_checkpoint_dir(spark)
    raw = read_salaries_raw(spark, data_dir)
    start = graph.most_active_player(raw) if source is None else source
    return graph.teammate_distance(raw, start)


# Data checks ------------------------------------------------------------------


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empties, dashes, distinct values and longest value of every raw column."""
    return quality.raw_column_profile(
        {"players_raw": read_players_raw(spark, data_dir), "salaries_raw": read_salaries_raw(spark, data_dir)}
    )


def career_stat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the roster's numeric career and draft columns."""
    return quality.career_stat_profile(_roster(spark, data_dir))


def duplicate_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids on several raw rows and whether those rows conflict."""
    return quality.duplicate_player_ids(read_players_raw(spark, data_dir))


def player_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated player id, the raw columns whose copies disagree."""
    return quality.player_copy_conflicts(read_players_raw(spark, data_dir))


def namesake_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids sharing a name with another id, and whether they share a birth date too."""
    return quality.namesake_player_ids(read_players_raw(spark, data_dir))


def duplicate_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw salary rows present more than once, with their copies."""
    return quality.duplicate_salary_rows(read_salaries_raw(spark, data_dir))


def orphan_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary ids matching no roster player, and near matches."""
    return quality.orphan_salaries(*_inputs(spark, data_dir))


def players_without_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster players with no salary record."""
    return quality.players_without_salary(*_inputs(spark, data_dir))


def non_numeric_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary texts that survive cleaning but are not numbers."""
    return quality.non_numeric_salaries(_salaries(spark, data_dir))


def season_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw salary rows whose season label, start and end disagree."""
    return quality.season_label_check(read_salaries_raw(spark, data_dir))


def draft_text_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw draft texts that parse to NULL."""
    return quality.draft_text_parse_check(read_players_raw(spark, data_dir))


def roster_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct players at each load stage."""
    players_raw = read_players_raw(spark, data_dir)
    return quality.roster_load_audit(players_raw, read_salaries_raw(spark, data_dir), cleaning.build_roster(players_raw))


# Approximate and sampled answers ----------------------------------------------


def approx_distinct_players_per_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per paying team and season."""
    return approx.approx_distinct_players_per_team_season(read_salaries_raw(spark, data_dir))


def approx_frequent_salary_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids holding at least one in a thousand raw salary rows."""
    return approx.approx_frequent_salary_players(read_salaries_raw(spark, data_dir))


def approx_season_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: sketch-based median, p90 and p99 of numeric salaries."""
    return approx.approx_season_salary_quantiles(_salaries(spark, data_dir))


def sampled_season_salary_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: mean salary estimated from a 5% sample of history rows."""
    return approx.sampled_season_salary_average(*_inputs(spark, data_dir))


# Models -----------------------------------------------------------------------


def salary_from_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of average salary on career statistics."""
    return models.salary_from_career_stats(*_inputs(spark, data_dir))


def draft_pick_value_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-increasing fit of mean career earnings against draft pick."""
    return models.draft_pick_value_isotonic(*_inputs(spark, data_dir))


def draft_class_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most similar players of the same draft year for every roster player."""
    ensure_checkpoint_dir(spark)
    return comparables.draft_class_comparables(_roster(spark, data_dir))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playing-style clusters of roster players."""
    return models.player_style_clusters(_roster(spark, data_dir))


def next_season_salary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-season salary forecast for active players."""
    return models.next_season_salary_forecast(*_inputs(spark, data_dir))


def salary_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records far above the usual pay of their season and draft round."""
    return models.salary_outlier_flags(*_inputs(spark, data_dir))


# Ledger -----------------------------------------------------------------------


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.repaired_ledger(read_players_raw(spark, data_dir), read_salaries_raw(spark, data_dir))


def _stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger, made once for jobs that read it several times."""
    ensure_checkpoint_dir(spark)
    return _ledger(spark, data_dir).checkpoint()


def repaired_salary_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary ledger; records that it cannot use are written to a quarantine table."""
    rejected = ledger.rejected_records(read_salaries_raw(spark, data_dir))
    rejected.write.mode("overwrite").parquet(stored_folder(spark, "ledger_quarantine", data_dir))
    return _ledger(spark, data_dir)


def player_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled record per player id."""
    return masters.player_master(read_players_raw(spark, data_dir))


def era_adjusted_career_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: career earnings, also in multiples of each season's average pay."""
    return careers.era_adjusted_career_earnings(_ledger(spark, data_dir))


def team_change_pay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: how pay changed for players who moved and for those who stayed."""
    return careers.team_change_pay_effect(_ledger(spark, data_dir))


def payroll_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: payroll change by arrivals, departures and raises."""
    return careers.payroll_change_bridge(_ledger(spark, data_dir))


def draft_team_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drafting team: draftees' earnings against those of their year and round."""
    return careers.draft_team_value(_roster(spark, data_dir), _ledger(spark, data_dir))


def career_survival_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draft round: the share of careers that outlast each number of seasons."""
    return careers.career_survival_by_round(*_inputs(spark, data_dir))


def cohort_pay_alerts(spark: SparkSession, data_dir: str, season: str | None = None, factor: float = 2.0) -> DataFrame:
    """Per cohort request: players whose pay has jumped; new alerts are added to a stored table."""
    found = alerts.cohort_pay_alerts(_roster(spark, data_dir), _requests(spark, data_dir), _stored_ledger(spark, data_dir), season, factor)
    path = work_folder(spark, "pay_alerts_found")
    found.write.mode("overwrite").parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    alerts.send_new(found, stored_folder(spark, "pay_alerts", data_dir))
    return found


def mimic_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records of invented players; matching player records are written beside them."""
    players, salaries = read_players_raw(spark, data_dir), read_salaries_raw(spark, data_dir)
    ids = players.select("id").unionAll(salaries.select("player_id"))
    prefix, secret, out = mimic.unused_prefix(ids), uuid.uuid4().hex, work_folder(spark, "mimic")
    mimic.mimic_players(players, prefix, secret).write.mode("overwrite").parquet(f"{out}/players")
    return mimic.mimic_salary_records(salaries, prefix, secret, f"{out}/salaries")


def career_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who drops out after the last season but one, forecast and true; the forecast for the last one is stored."""
    paid, drafted = _stored_ledger(spark, data_dir), _roster(spark, data_dir)
    last = career_end.last_year(paid)
    if last is not None:
        coming = career_end.career_end_forecast(paid, drafted, last).withColumn("season", F.lit(last))
        coming.write.mode("overwrite").parquet(stored_folder(spark, "career_end_forecast", data_dir))
    return career_end.tried_forecast(paid, drafted)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: why pay under plain cleaning differs from pay in the ledger."""
    return ledger.ledger_reconciliation(read_players_raw(spark, data_dir), read_salaries_raw(spark, data_dir))


def dropout_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: how well a fall in pay would have announced that players drop out."""
    return careers.dropout_warning_backtest(_ledger(spark, data_dir))
