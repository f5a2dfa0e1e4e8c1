"""Technical indicators, market metrics and risk metrics computed from daily aggregates of the bar history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import correlation, indicators, market, risk
from tickloom.operators.daily import (
    daily_closes,
    daily_ranges,
    daily_returns,
    fill_daily_gaps,
)
from tickloom.queries import sql
from tickloom.sources.archive import load


def _load_closes(spark: SparkSession, archive: str) -> DataFrame:
    return daily_closes(load(spark, archive, "bar_history"))


def _load_returns(spark: SparkSession, archive: str) -> DataFrame:
    return daily_returns(_load_closes(spark, archive))


def daily_gap_fill(spark: SparkSession, archive: str) -> DataFrame:
    """Forward-fill each symbol's daily close over missing trading days."""
    return fill_daily_gaps(_load_closes(spark, archive))


DAILY_GAP_FILL_SQL = f"""
WITH {sql.CLOSES},
spans AS (SELECT *, coalesce(lead(date) OVER days, date + 1) AS until FROM closes WINDOW {sql.SYMBOL_DATE_WINDOW})
SELECT symbol, calendar.date, daily_close, spans.date AS source_date,
       (row_number() OVER (PARTITION BY symbol, spans.date ORDER BY calendar.date) - 1)::INT AS days_stale
FROM spans JOIN (SELECT DISTINCT date FROM closes) AS calendar
    ON calendar.date >= spans.date AND calendar.date < until"""


def daily_returns_volatility(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily returns and their rolling 20-day annualised volatility."""
    return indicators.compute_rolling_volatility(_load_closes(spark, archive))


DAILY_RETURNS_VOLATILITY_SQL = f"""
WITH {sql.CLOSES}
SELECT symbol, date, daily_close, daily_return,
       if(day_no > 20, stddev_samp(daily_return) OVER (days ROWS 19 PRECEDING) * sqrt(252), NULL) AS volatility_20
FROM closes WINDOW {sql.SYMBOL_DATE_WINDOW}"""


def daily_average_bands(spark: SparkSession, archive: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-day moving average of daily closes, plus and minus two standard deviations."""
    return indicators.compute_bollinger_bands(_load_closes(spark, archive))


DAILY_AVERAGE_BANDS_SQL = f"""
WITH {sql.CLOSES}
SELECT symbol, date, daily_close, avg(daily_close) OVER recent AS average_20,
       average_20 + 2 * stddev_pop(daily_close) OVER recent AS upper_band,
       average_20 - 2 * stddev_pop(daily_close) OVER recent AS lower_band
FROM closes WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) QUALIFY day_no >= 20"""


def average_crossovers(spark: SparkSession, archive: str) -> DataFrame:
    """Find the days on which a symbol's 5-day moving average crosses its 20-day moving average."""
    return indicators.detect_crossovers(_load_closes(spark, archive))


AVERAGE_CROSSOVERS_SQL = f"""
WITH {sql.CLOSES},
states AS (
    SELECT *, avg(daily_close) OVER (days ROWS 4 PRECEDING) AS fast_avg,
           avg(daily_close) OVER (days ROWS 19 PRECEDING) AS slow_avg,
           if(fast_avg / slow_avg > 1 + 1e-9, 'up', 'down') AS signal
    FROM closes WINDOW {sql.SYMBOL_DATE_WINDOW})
SELECT symbol, date, signal, fast_avg, slow_avg
FROM states WINDOW {sql.SYMBOL_DATE_WINDOW} QUALIFY day_no > 20 AND signal <> lag(signal) OVER days"""


def crossover_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Backtest moving-average crossover strategies over a grid of window lengths."""
    return indicators.backtest_crossovers(_load_closes(spark, archive))


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.CLOSES},
grid AS (SELECT *, unnest([20, 30, 50]) AS slow_days FROM (SELECT *, unnest([3, 5, 10]) AS fast_days FROM closes)),
steps AS (
    SELECT *, lead(daily_close) OVER rule / daily_close AS ratio,
           day_no >= slow_days AND avg(daily_close) OVER (rule ROWS fast_days - 1 PRECEDING)
               / avg(daily_close) OVER (rule ROWS slow_days - 1 PRECEDING) > 1 + 1e-9 AS held
    FROM grid WINDOW rule AS (PARTITION BY symbol, fast_days, slow_days ORDER BY date) QUALIFY ratio IS NOT NULL)
SELECT symbol, fast_days, slow_days, product(if(held, ratio, 1)) AS growth, count(*) FILTER (held) AS steps_held,
       count(*) FILTER (held AND NOT held_before) AS entries
FROM (SELECT *, lag(held, 1, false) OVER (PARTITION BY symbol, fast_days, slow_days ORDER BY date) AS held_before
      FROM steps)
GROUP BY symbol, fast_days, slow_days HAVING count(*) >= slow_days"""


def range_breakouts(spark: SparkSession, archive: str) -> DataFrame:
    """Find the days on which a symbol's high or low breaks out of its range over the previous 20 trading days."""
    return indicators.detect_breakouts(
        daily_ranges(load(spark, archive, "bar_history"))
    )


RANGE_BREAKOUTS_SQL = f"""
WITH {sql.BARS},
ranges AS (
    SELECT symbol, date, max(high) AS daily_high, min(low) AS daily_low,
           max(max(high)) OVER prior AS prior_high, min(min(low)) OVER prior AS prior_low
    FROM bars WHERE low > 0 AND isfinite(high) AND high >= low GROUP BY symbol, date
    WINDOW prior AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER prior = 20)
SELECT symbol, date,
       CASE WHEN daily_low >= prior_low THEN 'up' WHEN daily_high <= prior_high THEN 'down' ELSE 'both' END
           AS direction,
       daily_high, daily_low, prior_high, prior_low
FROM ranges WHERE daily_high > prior_high OR daily_low < prior_low"""


def volume_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Find the days on which a symbol's volume exceeds three times its average over the previous 20 trading days."""
    return indicators.detect_volume_spikes(load(spark, archive, "bar_history"))


VOLUME_SPIKES_SQL = f"""
WITH {sql.BARS}
SELECT symbol, date, avg(volume) AS daily_volume, avg(avg(volume)) OVER prior AS baseline,
       daily_volume / baseline AS volume_ratio
FROM bars WHERE isfinite(volume) AND volume >= 0 GROUP BY symbol, date
WINDOW prior AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER prior = 20 AND baseline > 0 AND volume_ratio > 3 + 1e-9"""


def exponential_average_macd(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the 12-day and 26-day exponential moving averages, the MACD and its signal line."""
    return indicators.compute_macd(_load_closes(spark, archive))


EXPONENTIAL_AVERAGE_MACD_SQL = f"""
WITH RECURSIVE {sql.CLOSES},
smoothed AS (
    SELECT symbol, day_no, date, daily_close AS ema_12, daily_close AS ema_26, 0::DOUBLE AS signal_line
    FROM closes WHERE day_no = 1
    UNION ALL
    SELECT c.symbol, c.day_no, c.date, ema_12 + (daily_close - ema_12) * 2 / 13 AS fast,
           ema_26 + (daily_close - ema_26) * 2 / 27 AS slow, signal_line + (fast - slow - signal_line) * 2 / 10
    FROM smoothed AS s JOIN closes AS c ON c.symbol = s.symbol AND c.day_no = s.day_no + 1)
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal_line FROM smoothed"""


def relative_strength_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI), with Wilder smoothing over each symbol's full history."""
    return indicators.compute_rsi(_load_closes(spark, archive))


RELATIVE_STRENGTH_INDEX_SQL = f"""
WITH RECURSIVE {sql.CLOSES},
moves AS (
    SELECT *, daily_close - lag(daily_close) OVER days AS change, greatest(change, 0) AS gain,
           greatest(-change, 0) AS loss
    FROM closes WINDOW {sql.SYMBOL_DATE_WINDOW}),
smoothed AS (
    SELECT symbol, max(day_no) AS day_no, max(date) AS date, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE day_no BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.day_no, m.date, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed AS s JOIN moves AS m ON m.symbol = s.symbol AND m.day_no = s.day_no + 1)
SELECT symbol, date, avg_gain, avg_loss,
       if(avg_gain + avg_loss < 1e-9, 50, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi
FROM smoothed"""


def top_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Rank the top ten gainers and top ten losers for each day."""
    return market.rank_top_movers(_load_returns(spark, archive))


TOP_MOVERS_SQL = f"""
WITH {sql.CLOSES}
SELECT date, if(rounded > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY date, rounded > 0 ORDER BY abs(rounded) DESC, symbol)::INT AS place,
       symbol, daily_close, daily_return
FROM (SELECT *, round(daily_return, 9) AS rounded FROM returns) WHERE rounded <> 0 QUALIFY place <= 10"""


def market_index_breadth(spark: SparkSession, archive: str) -> DataFrame:
    """Compute an equal-weight market index with daily counts of advancing and declining symbols."""
    return market.compute_equal_weight_index(_load_returns(spark, archive))


MARKET_INDEX_BREADTH_SQL = f"""
WITH {sql.CLOSES}
SELECT date, count(*) FILTER (daily_return > 1e-9) AS advancers, count(*) FILTER (daily_return < -1e-9) AS decliners,
       count(*) - advancers - decliners AS unchanged, avg(daily_return) AS market_return,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY date) AS index_level
FROM returns GROUP BY date"""


def market_beta(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's beta, alpha and R-squared against the equal-weight market index."""
    return market.compute_betas(_load_returns(spark, archive))


MARKET_BETA_SQL = f"""
WITH {sql.CLOSES}
SELECT symbol, count(*) AS return_count, if(stddev_samp(market) >= 1e-9, regr_slope(own, market), NULL) AS beta,
       if(stddev_samp(market) >= 1e-9, regr_intercept(own, market), NULL) AS alpha,
       if(least(stddev_samp(market), stddev_samp(own)) >= 1e-9, corr(own, market) ^ 2, NULL) AS r_squared
FROM (SELECT symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market FROM returns)
GROUP BY symbol HAVING count(*) >= 30"""


def value_at_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's historical one-day value at risk (VaR) and expected shortfall at 95% confidence."""
    return risk.compute_tail_risk(_load_returns(spark, archive))


VALUE_AT_RISK_SQL = f"""
WITH {sql.CLOSES},
tails AS (
    SELECT symbol, count(*) AS return_count, list_sort(list(daily_return))[:(count(*) + 19) // 20] AS worst
    FROM returns GROUP BY symbol HAVING count(*) >= 20)
SELECT symbol, return_count, -worst[-1] AS var_95, -list_avg(worst) AS expected_shortfall FROM tails"""


def max_drawdown(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    return risk.compute_max_drawdowns(_load_closes(spark, archive))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.CLOSES},
falls AS (SELECT *, 1 - daily_close / max(daily_close) OVER days AS fall FROM closes WINDOW {sql.SYMBOL_DATE_WINDOW}),
troughs AS (
    SELECT symbol, worst, min(date) FILTER (worst >= 1e-8 AND worst - fall <= 1e-9) AS trough_date
    FROM (SELECT *, max(fall) OVER (PARTITION BY symbol) AS worst FROM falls) GROUP BY ALL)
SELECT symbol, if(worst < 1e-8, 0, worst) AS max_drawdown,
       max(date) FILTER (fall < 1e-9 AND date < trough_date) AS peak_date, trough_date,
       min(date) FILTER (fall < 1e-9 AND date > trough_date) AS recovery_date
FROM troughs JOIN falls USING (symbol) GROUP BY symbol, worst, trough_date"""


def correlated_pairs(spark: SparkSession, archive: str) -> DataFrame:
    """Find all symbol pairs whose daily returns have a correlation of at least 0.7."""
    return correlation.linked_pairs(_load_closes(spark, archive))


_PAIRS = f"""{sql.CLOSES},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM returns AS a JOIN returns AS b ON a.date = b.date AND a.symbol < b.symbol
    GROUP BY ALL
    HAVING common_days >= 60 AND correlation >= 0.7
       AND least(stddev_samp(a.daily_return), stddev_samp(b.daily_return)) >= 1e-9)"""

CORRELATED_PAIRS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"


def correlation_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster symbols into the connected components of the graph of strongly correlated pairs."""
    return correlation.linked_clusters(_load_closes(spark, archive))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PAIRS},
links AS (SELECT symbol_a, symbol_b FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM closes
    UNION SELECT symbol, symbol_b FROM reached JOIN links ON other = symbol_a)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size FROM reached GROUP BY symbol"""
