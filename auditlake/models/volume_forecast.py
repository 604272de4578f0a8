"""Top-down forecast of daily observation counts per site.

Most sites have too few observations to model individually, so the total across sites is forecast as
a linear trend times a weekday factor and allocated in proportion to each site's recent volume.
Both steps weight the history by exponential decay with a half-life of ``half_life_days``.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.functions.times import DAY, utc_day
from auditlake.scratch import materialize

_MIN_TREND_WEEKS = 4


def observation_volume_forecast(
    audits: Audits, first_day: date, horizon_days: int = 14, half_life_days: int = 90
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts for every site with observations before ``first_day``."""
    daily_counts = materialize(
        audits.site_headers("observation_date")
        .groupBy("site_id", utc_day("observation_date").alias("forecast_day"))
        .agg(F.count("*").alias("actual"))
    )
    age_days = F.datediff(F.lit(first_day), "forecast_day")
    history = daily_counts.where(age_days > 0)

    # One total per calendar day since the first observation, oldest first, zero-padded to whole weeks.
    totals_by_age = dict(history.groupBy(age_days).agg(F.sum("actual")).collect())
    daily_totals = np.zeros(7 * math.ceil(max(totals_by_age, default=1) / 7))
    daily_totals[[-days_ago for days_ago in totals_by_age]] = list(
        totals_by_age.values()
    )
    decay = 0.5 ** (1 / half_life_days)
    weighted_total = (
        float(daily_totals @ decay ** np.arange(len(daily_totals), 0, -1)) or 1.0
    )

    site_shares = history.groupBy("site_id").agg(
        (F.sum(F.col("actual") * F.pow(decay, age_days)) / weighted_total).alias(
            "share"
        )
    )
    forecasts = [
        F.struct(
            F.lit(first_day + offset * DAY).alias("forecast_day"),
            (F.col("share") * total).alias("forecast"),
        )
        for offset, total in enumerate(
            forecast_daily_totals(daily_totals, horizon_days, decay).tolist()
        )
    ]
    return (
        site_shares.select("site_id", F.inline(F.array(*forecasts)))
        .join(
            daily_counts.where(age_days.between(1 - horizon_days, 0)),
            ["site_id", "forecast_day"],
            "left",
        )
        .select(
            "site_id",
            "forecast_day",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            "forecast",
        )
    )


def forecast_daily_totals(
    daily_totals: np.ndarray, horizon_days: int, decay: float = 1.0
) -> np.ndarray:
    """Forecast from daily totals covering whole weeks, discounting older data by a factor of ``decay`` per day.

    Outlier dates and the initial ramp-up would produce a spuriously steep trend, so the fit starts
    after the first week that reaches half the volume-weighted median weekly total.
    """
    weeks = daily_totals.reshape(-1, 7)
    weekly_totals = weeks.sum(axis=1)
    if not weekly_totals.any():
        return np.zeros(horizon_days)
    ramp_up_end = int(
        np.argmax(
            weekly_totals
            >= np.quantile(
                weekly_totals, 0.5, weights=weekly_totals, method="inverted_cdf"
            )
            / 2
        )
    )
    weeks = (
        weeks[ramp_up_end + 1 :]
        if weeks[ramp_up_end + 1 :].any()
        else weeks[ramp_up_end:]
    )

    weekly_totals = weeks.sum(axis=1)
    day_offsets = np.arange(horizon_days)
    weeks_ago = np.arange(len(weekly_totals), 0, -1)
    weights = decay ** (7.0 * weeks_ago)
    trend = np.polyfit(
        -weeks_ago,
        weekly_totals,
        1 if len(weekly_totals) >= _MIN_TREND_WEEKS else 0,
        w=np.sqrt(weights),
    )
    weekday_factors = weights @ weeks / (weights @ weekly_totals or 1.0)
    return (
        np.maximum(np.polyval(trend, day_offsets // 7), 0)
        * weekday_factors[day_offsets % 7]
    )
