"""Job that profiles a daily table."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import histograms, profile
from nightledger.session import cached
from nightledger.sources.daily_table import read_daily
from nightledger.sources.tables import write_table


def profile_daily(
    spark: SparkSession, daily: str, output: str, subject_id: int | None = None
) -> DataFrame:
    """Write the profiling tables used for charts: histograms, correlations and the score timeline.

    Also writes and returns the drift between the two eras.
    """
    with cached(read_daily(spark, daily, subject_id).repartition("subject_id")) as days:
        tables = {
            "overview_histograms": histograms.overview_histograms(days),
            "score_histogram_by_era": histograms.score_histogram_by_era(days),
            "hr_imputation_histogram": histograms.imputation_histogram(days),
            "correlation_matrix": profile.correlation_matrix(days),
            "score_timeline": profile.score_timeline(days),
        }
        for name, df in tables.items():
            write_table(df, output, name)
        return write_table(profile.era_drift(days), output, "era_drift")
