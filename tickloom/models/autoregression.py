"""Per-symbol ridge autoregression of returns, fitted with a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, max_by, try_divide

from tickloom.operators.daily import symbol_date_window


def fit_autoregression(
    returns: DataFrame, lags: int = 3, penalty: float = 1e-4, min_samples: int = 30
) -> DataFrame:
    """Regress each return on the previous ``lags`` returns and forecast the symbol's next close.

    The coefficients minimise the squared error plus an L2 term weighted by ``penalty``. The intercept is not penalised.
    """
    lag_range = range(1, lags + 1)
    lagged = [F.col(f"past_{lag}") for lag in range(lags + 1)]
    lag_exprs = {
        f"past_{lag}": F.lag("daily_return", lag).over(symbol_date_window())
        for lag in range(lags + 1)
    }
    count = F.count("*")
    # Normal equations of the centred samples: one row per lag, with the right-hand side in column 0.
    equations = (
        (
            count * covar_pop(lagged[row], lagged[col]) + (penalty if row == col else 0)
        ).alias(_cell_name(row, col))
        for row in lag_range
        for col in (0, *lag_range)
    )
    moments = (
        returns.withColumns(lag_exprs)
        .filter(lagged[lags].isNotNull())
        .groupBy("symbol")
        .agg(
            count.alias("case_count"),
            max_by("daily_close", "date").alias("last_close"),
            *(
                max_by(lagged[lag - 1], "date").alias(f"input_{lag}")
                for lag in lag_range
            ),
            *(avg(lagged[lag]).alias(f"mean_{lag}") for lag in (0, *lag_range)),
            *equations,
        )
        .filter(F.col("case_count") >= min_samples)
    )

    coefficients = {lag: F.col(_cell_name(lag, 0)) for lag in lag_range}
    intercept = F.col("mean_0") - sum(
        coefficients[lag] * F.col(f"mean_{lag}") for lag in lag_range
    )
    next_return = intercept + sum(
        coefficients[lag] * F.col(f"input_{lag}") for lag in lag_range
    )
    return _solve_gauss_jordan(moments, lag_range).select(
        "symbol",
        "case_count",
        intercept.alias("intercept"),
        *(coefficients[lag].alias(f"lag_{lag}") for lag in lag_range),
        (F.col("last_close") * (1 + next_return)).alias("forecast_close"),
    )


def _cell_name(row: int, col: int) -> str:
    return f"cell_{row}_{col}"


def _solve_gauss_jordan(equations: DataFrame, unknowns: Sequence[int]) -> DataFrame:
    """Run Gauss-Jordan elimination, leaving the solution in column 0. The ridge penalty keeps every pivot positive."""
    for pivot in unknowns:
        cells = {}
        for col in (0, *(index for index in unknowns if index > pivot)):
            scaled = try_divide(_cell_name(pivot, col), _cell_name(pivot, pivot))
            for row in unknowns:
                reduced = (
                    F.col(_cell_name(row, col)) - F.col(_cell_name(row, pivot)) * scaled
                )
                cells[_cell_name(row, col)] = scaled if row == pivot else reduced
        equations = equations.withColumns(cells)
    return equations
