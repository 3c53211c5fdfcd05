"""Build the standard reports and chart tables from the clean export or the trade table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from tapeline.operators import charts, reports, sql_reports
from tapeline.operators.candles import CANDLE_KEYS, minute_candles
from tapeline.scratch import materialize
from tapeline.sources.clean_export import read_export
from tapeline.sources.filesystem import join_path, require_disjoint_paths
from tapeline.sources.outputs import publish
from tapeline.sources.store import read_store

log = logging.getLogger(__name__)

# Default trading pairs for reports and charts.
MAIN_SYMBOL = "BTCUSDT"
CHART_SYMBOLS = ("BTCUSDT", "ETHUSDT", "BNBUSDT")


@dataclass(frozen=True)
class ExportStatistics:
    """Unrounded summary statistics for a clean export."""

    trade_count: int
    candle_count: int
    by_symbol: DataFrame
    by_side: DataFrame
    by_minute: DataFrame


@dataclass(frozen=True)
class StoreAnalysis:
    """Rounded reports for a trade table. Each query plan is built lazily on access."""

    trades: DataFrame
    symbol: str
    use_sql: bool

    @property
    def turnover(self) -> DataFrame:
        return (
            self._run(sql_reports.TURNOVER)
            if self.use_sql
            else reports.turnover(self.trades)
        )

    @property
    def side_balance(self) -> DataFrame:
        return (
            self._run(sql_reports.SIDE_BALANCE)
            if self.use_sql
            else reports.side_balance(self.trades)
        )

    @property
    def candles(self) -> DataFrame:
        if self.use_sql:
            return self._run(sql_reports.SYMBOL_CANDLES, symbol=self.symbol)
        return reports.build_symbol_candles(self.trades, self.symbol)

    def all_reports(self) -> dict[str, DataFrame]:
        """Return all three reports, keyed by name."""
        return {
            "turnover": self.turnover,
            "side_balance": self.side_balance,
            "candles": self.candles,
        }

    def _run(self, statement: str, **parameters: str) -> DataFrame:
        return sql_reports.run_sql(self.trades, statement, parameters)


@dataclass(frozen=True)
class ChartTables:
    """The published tables for the three standard charts."""

    candles: DataFrame
    price_distribution: DataFrame
    turnover: DataFrame


def aggregate_export(spark: SparkSession, export_folder: str) -> ExportStatistics:
    """Aggregate an export by symbol, by side and by minute in a single scan of its files."""
    summary = materialize(reports.summarize_trades(read_export(spark, export_folder)))
    trade_count, candle_count = summary.agg(
        zeroifnull(F.sum("trades")), count_distinct(*CANDLE_KEYS)
    ).first()
    log.info(
        "%s holds %d trades in %d candles", export_folder, trade_count, candle_count
    )
    return ExportStatistics(
        trade_count=trade_count,
        candle_count=candle_count,
        by_symbol=reports.compute_symbol_statistics(summary),
        by_side=reports.compute_side_statistics(summary),
        by_minute=reports.compute_minute_statistics(summary),
    )


def analyse_store(
    spark: SparkSession,
    store_folder: str,
    symbol: str = MAIN_SYMBOL,
    use_sql: bool = True,
) -> StoreAnalysis:
    """Return turnover, side balance and the candles for `symbol`. SQL and the DataFrame API give the same results."""
    return StoreAnalysis(read_store(spark, store_folder), symbol, use_sql)


def build_charts(
    spark: SparkSession,
    store_folder: str,
    output_folder: str,
    symbols: Sequence[str] = CHART_SYMBOLS,
) -> ChartTables:
    """Overwrite the chart tables in `output_folder`: candles and price distributions for `symbols`, turnover for all."""
    require_disjoint_paths(spark, store_folder, output_folder)
    trades = read_store(spark, store_folder)
    selected_trades = trades.filter(col("symbol").isin(list(symbols)))
    tables = {
        "candles": minute_candles(selected_trades).orderBy(*CANDLE_KEYS),
        "price_distribution": charts.build_price_histogram(selected_trades).orderBy(
            "symbol", "bin"
        ),
        "turnover": charts.compute_turnover_shares(trades),
    }
    return ChartTables(
        **{
            name: publish(table, join_path(output_folder, name))
            for name, table in tables.items()
        }
    )
