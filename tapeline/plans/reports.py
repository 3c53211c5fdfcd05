"""Standard reports and chart data tables."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs import reporting
from tapeline.operators import charts, profiling, reports, sql_reports
from tapeline.scratch import allocate_scratch_folder, short_lived_folder
from tapeline.sources.archive import read_table, stored_trades, get_table_path
from tapeline.sources.replay import restore_export


def aggregate_clean_log(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the clean export by symbol, by side and by minute, and union the results."""
    with short_lived_folder(spark, "export") as export_folder:
        restore_export(read_table(spark, archive, "clean_log_lines"), export_folder)
        statistics = reporting.aggregate_export(spark, export_folder)
    return reports.union_statistics(
        statistics.by_symbol, statistics.by_side, statistics.by_minute
    )


def symbol_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Compute unrounded price and quantity statistics for each stored symbol."""
    return reports.compute_symbol_statistics(
        reports.summarize_trades(stored_trades(spark, archive))
    )


def analyse_store_with_sql(spark: SparkSession, archive: str) -> DataFrame:
    """Run the SQL analysis on the Parquet table and return turnover per symbol."""
    return reporting.analyse_store(
        spark, get_table_path(archive, "stored_trades")
    ).turnover


def symbol_turnover(spark: SparkSession, archive: str) -> DataFrame:
    """Compute turnover per symbol using the DataFrame API."""
    return reports.turnover(stored_trades(spark, archive))


def side_balance(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate buy and sell trades per symbol using the DataFrame API."""
    return reports.side_balance(stored_trades(spark, archive))


def sql_side_balance(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate buy and sell trades per symbol using Spark SQL."""
    return sql_reports.run_sql(stored_trades(spark, archive), sql_reports.SIDE_BALANCE)


def symbol_candles_sql(
    spark: SparkSession, archive: str, symbol: str = reporting.MAIN_SYMBOL
) -> DataFrame:
    """Build one-minute candles for `symbol` using Spark SQL."""
    return sql_reports.run_sql(
        stored_trades(spark, archive), sql_reports.SYMBOL_CANDLES, {"symbol": symbol}
    )


def ohlcv_for_symbol(
    spark: SparkSession, archive: str, symbol: str = reporting.MAIN_SYMBOL
) -> DataFrame:
    """Build one-minute candles for `symbol` using the DataFrame API."""
    return reports.build_symbol_candles(stored_trades(spark, archive), symbol)


def describe_by_symbol(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact summary statistics and quartiles of price and quantity per symbol."""
    return profiling.describe_symbols(stored_trades(spark, archive))


def build_chart_tables(spark: SparkSession, archive: str) -> DataFrame:
    """Write the tables for all three standard charts and return the turnover table."""
    store_path = get_table_path(archive, "stored_trades")
    return reporting.build_charts(
        spark, store_path, allocate_scratch_folder(spark, "charts")
    ).turnover


def price_histogram(spark: SparkSession, archive: str) -> DataFrame:
    """Build a histogram of each symbol's trade prices with 30 equal-width bins."""
    return charts.build_price_histogram(stored_trades(spark, archive))


def volume_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Compute buy and sell volume by price bin for each symbol and day."""
    return charts.build_volume_profile(stored_trades(spark, archive))


def chart_line_downsample(spark: SparkSession, archive: str) -> DataFrame:
    """Downsample each symbol's trades for a 500-pixel-wide price chart."""
    return charts.downsample_price_line(stored_trades(spark, archive))
