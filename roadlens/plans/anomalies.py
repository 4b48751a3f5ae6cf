"""Readings whose sensor values are unusual together, though each alone may look normal."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.quality import OUTLIER_SENSORS


def _inverse(covariances: np.ndarray) -> np.ndarray | None:
    """The inverse, None if there is none. Scaled to correlations first, so that units don't matter."""
    spread = np.sqrt(np.diag(covariances))
    if not np.isfinite(covariances).all() or not (spread > 0).all():
        return None
    correlations = covariances / np.outer(spread, spread)
    if np.linalg.cond(correlations) > 1e12:
        return None
    return np.linalg.inv(correlations) / np.outer(spread, spread)


def combined_anomaly_scores(readings: DataFrame, threshold: float = 18.467) -> DataFrame:
    """Squared distance of every reading from its vehicle's usual state, given how the sensors vary together.

    ``readings`` has the sensors in ``OUTLIER_SENSORS``; rows that lack one are left out. One in a thousand normally
    distributed readings exceeds the default ``threshold``. Vehicle means and the covariances of the
    fleet come from all rows; only the ten covariances go to the driver. Both results are NULL
    if some sensors don't vary on their own.
    """
    whole = readings.dropna(subset=OUTLIER_SENSORS).select("vehicle_id", "event_timestamp", *OUTLIER_SENSORS)
    means = whole.groupBy("vehicle_id").agg(*(F.avg(s).alias(f"_mean_{s}") for s in OUTLIER_SENSORS))
    apart = whole.join(means, "vehicle_id").select(*whole.columns, *((F.col(s) - F.col(f"_mean_{s}")).alias(f"_{s}") for s in OUTLIER_SENSORS))
    pairs = list(combinations_with_replacement(range(len(OUTLIER_SENSORS)), 2))
    off = [F.col(f"_{s}") for s in OUTLIER_SENSORS]
    found = apart.agg(*(F.covar_samp(off[i], off[j]) for i, j in pairs)).first()
    covariances = np.empty((len(off), len(off)))
    for (i, j), value in zip(pairs, found):
        covariances[i, j] = covariances[j, i] = np.nan if value is None else value
    inverse = _inverse(covariances)
    score = (F.lit(None).cast("double") if inverse is None else
             sum((off[i] * off[j] * float(inverse[i, j]) * (1 if i == j else 2) for i, j in pairs), F.lit(0.0)))
    return apart.withColumn("anomaly_score", score).select(*whole.columns, "anomaly_score", (F.col("anomaly_score") > threshold).alias("is_anomaly"))
