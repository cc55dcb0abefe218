"""Forecasts count months without sales, and start for all categories after the same month."""

import datetime as dt

import numpy as np

from strata.plans.forecast import linear_trend_forecast


def test_months_without_sales_count_as_zero(spark):
    sales = {"steady": {m: 100 for m in range(12)}, "rising": {m: 10 * m for m in range(3, 12)},
             "stopped": {0: 50, 1: 40, 4: 10}, "once": {11: 7}}
    month = lambda m: dt.date(2024 + m // 12, m % 12 + 1, 1)
    rows = [(c, month(m), v) for c, months in sales.items() for m, v in months.items()]
    found = linear_trend_forecast(spark.createDataFrame(rows, "category string, month_start date, revenue long"), 2).collect()
    assert len(found) == 8
    for row in found:
        months = list(range(min(sales[row.category]), 12))
        history = [sales[row.category].get(m, 0) for m in months]
        slope, start = np.polyfit(months, history, 1) if len(months) > 1 else (0, history[0])
        assert row.month_start == month(11 + row.months_ahead) and row.history_months == len(months)
        assert abs(row.forecast_sales - (start + slope * (11 + row.months_ahead))) < 1e-6
