"""Exploratory queries on the league history: profiling, statistical tests and outliers."""

from pyspark.sql import DataFrame, SparkSession

from matchsieve.jobs import reporting
from matchsieve.plans import stages
from matchsieve.reports import coverage, flags, outliers, prices, significance
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sections of the league and cup report, and return the coverage of each source."""
    warehouse = Warehouse(spark)
    run_concurrently(
        spark,
        lambda: stages.store_processed_league(warehouse, data_dir),
        lambda: stages.store_raw_cup(warehouse, data_dir),
    )
    return reporting.write_exploratory_report(warehouse)


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each anomaly flag."""
    return flags.flag_summary(stages.build_processed_league(spark, data_dir))


def flag_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by number of flags, and matches with three or more flags."""
    return flags.flag_count_distribution(stages.build_processed_league(spark, data_dir))


def league_mean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leagues by mean number of flags per match."""
    return flags.league_mean_flags(
        _count_by_league_and_flags(spark, data_dir), weight="count"
    )


def flag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between anomaly flags."""
    return flags.flag_correlation(stages.build_processed_league(spark, data_dir))


def odds_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median consensus odds for home win, draw and away win."""
    return prices.odds_profile(stages.build_clean_league(spark, data_dir))


def movement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact odds movement quantiles and the share of matches above the flag threshold."""
    return prices.movement_profile(stages.build_clean_league(spark, data_dir))


def approx_movement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate odds movement quantiles, per season and overall."""
    return prices.estimate_movement_quantiles(
        stages.build_clean_league(spark, data_dir)
    )


def approx_league_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of teams, referees and leagues as a post-load sanity check."""
    return coverage.estimate_coverage(stages.read_league_history(spark, data_dir))


def home_odds_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home odds histograms for all matches, expected results and upsets."""
    return prices.home_odds_histograms(stages.build_clean_league(spark, data_dir))


def movement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of odds movement, winsorised at the 99th percentile."""
    return prices.movement_histogram(stages.build_clean_league(spark, data_dir))


def goals_shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on goals per match, using a deterministic sample."""
    return significance.goals_shapiro_wilk(stages.build_clean_league(spark, data_dir))


def goals_jarque_bera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jarque-Bera normality test on goals per match, using all matches."""
    return significance.goals_jarque_bera(stages.build_clean_league(spark, data_dir))


def movement_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney test comparing odds movement for upsets and expected results."""
    return significance.movement_mann_whitney(
        stages.build_clean_league(spark, data_dir)
    )


def league_flags_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis test for differences in flag counts between leagues."""
    counts = _count_by_league_and_flags(spark, data_dir)
    return significance.league_flags_kruskal_wallis(counts, weight="count")


def half_time_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate final result and half-time result change, and test for independence."""
    return significance.half_time_chi_square(stages.build_clean_league(spark, data_dir))


def match_totals_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations between goals, cards, fouls and corners per match."""
    return significance.totals_spearman(stages.build_clean_league(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in goals, cards, fouls and odds movement, by IQR and by z-score."""
    return outliers.outlier_counts(stages.build_clean_league(spark, data_dir))


def _count_by_league_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by league and flag count, aggregating before the join to keep it small."""
    counts = (
        stages.build_processed_league(spark, data_dir)
        .groupBy("league_code", "total_flags")
        .count()
    )
    return stages.with_league_name(counts, data_dir)
