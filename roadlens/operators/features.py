"""Maintenance prediction features (gold), for one feature date or many at once.

Scale notes:
* Trailing statistics are built from per-(vehicle, day) partial aggregates
  (count, sum, centred second moment, extremes). A day's partial row is copied
  to the ``lookback + 1`` feature dates it feeds and merged there, so a
  30-date backfill re-reads the feed once instead of 30 times and the copied
  rows number vehicles x days x 8, independent of the feed volume.
* Sample variances are merged with the parallel (Chan) formula over at most
  ``lookback + 1`` day parts per group, sorted by day so results are stable.
* The label cut is exact: scores take few distinct values, so the cut is found
  from per-(date, score) counts instead of sorting every score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import FeatureRules
from roadlens.functions.numeric import count_true, div, hundredths_sum, ladder

TRAILING_COLUMNS = [
    "feature_date", "vehicle_id", "avg_engine_temp_7d", "max_engine_temp_7d",
    "std_engine_temp_7d", "avg_oil_pressure_7d", "min_oil_pressure_7d",
    "tire_pressure_variance_7d", "avg_battery_voltage_7d", "avg_health_score_7d",
    "engine_anomalies_7d", "oil_anomalies_7d", "idle_time_pct_7d", "total_mileage_km",
    "avg_daily_mileage_30d",
]

SERVICE_COLUMNS = [
    "vehicle_id", "last_service_date", "days_since_last_maintenance", "km_since_last_maintenance",
    "days_since_oil_change", "days_since_tire_rotation", "maintenance_frequency_30d",
    "maintenance_frequency_90d", "cumulative_maintenance_cost_usd", "cost_per_km_usd",
]

MODEL_FEATURES = [
    "vehicle_age_years", "total_mileage_km", "avg_daily_mileage_30d",
    "days_since_last_maintenance", "km_since_last_maintenance", "maintenance_frequency_30d",
    "avg_engine_temp_7d", "max_engine_temp_7d", "std_engine_temp_7d", "avg_oil_pressure_7d",
    "min_oil_pressure_7d", "tire_pressure_variance_7d", "avg_battery_voltage_7d",
    "idle_time_pct_7d", "cumulative_maintenance_cost_usd", "cost_per_km_usd", "anomaly_score",
    "failure_risk_score", "engine_temp_trend", "oil_pressure_drop", "battery_health_category",
    "high_temp_events", "low_oil_events", "total_anomaly_count", "mileage_per_day_avg",
    "maintenance_cost_per_year",
]

LABEL = "will_require_maintenance_7d"

FEATURE_TABLE_COLUMNS = ["feature_date", "vehicle_id", "vehicle_age_years", "vehicle_model",
                         *MODEL_FEATURES[1:], LABEL]

ENGINEERED_COLUMNS = ["feature_date", "vehicle_id", "engine_temp_trend", "oil_pressure_drop",
                      "battery_health_category", "high_temp_events", "low_oil_events",
                      "total_anomaly_count", "mileage_per_day_avg", "maintenance_cost_per_year"]


def date_list(dates) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


# -- trailing sensor statistics ---------------------------------------------

def _moments(col: str, name: str) -> list[Column]:
    return [
        F.count(col).alias(f"{name}_n"),
        F.avg(col).alias(f"{name}_mean"),
        (F.var_pop(col) * F.count(col)).alias(f"{name}_m2"),
        F.sum(col).alias(f"{name}_sum"),
    ]


def daily_sensor_partials(tel: DataFrame) -> DataFrame:
    """Per (vehicle_id, event_date) partial aggregates that merge across days."""
    return tel.groupBy("vehicle_id", "event_date").agg(
        *_moments("engine_temp_c", "eng"),
        F.max("engine_temp_c").alias("eng_max"),
        F.sum("oil_pressure_psi").alias("oil_sum"), F.count("oil_pressure_psi").alias("oil_n"),
        F.min("oil_pressure_psi").alias("oil_min"),
        F.sum("tire_pressure_variance").alias("tv_sum"), F.count("tire_pressure_variance").alias("tv_n"),
        F.sum("battery_voltage_v").alias("bat_sum"), F.count("battery_voltage_v").alias("bat_n"),
        F.sum("overall_health_score").alias("hs_sum"), F.count("overall_health_score").alias("hs_n"),
        count_true(F.col("engine_temp_anomaly")).alias("eng_anom"),
        count_true(F.col("oil_pressure_anomaly")).alias("oil_anom"),
        count_true(F.col("is_idling")).alias("idle_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max("odometer_km").alias("odo_max"),
        F.min("odometer_km").alias("odo_min"),
    )


_CHAN_MERGE = """
aggregate(parts, named_struct('n', 0L, 'mean', 0D, 'm2', 0D), (acc, x) ->
  CASE WHEN x.n = 0 THEN acc
       WHEN acc.n = 0 THEN named_struct('n', x.n, 'mean', x.mean, 'm2', x.m2)
       ELSE named_struct(
         'n', acc.n + x.n,
         'mean', acc.mean + (x.mean - acc.mean) * x.n / (acc.n + x.n),
         'm2', acc.m2 + x.m2 + (x.mean - acc.mean) * (x.mean - acc.mean) * acc.n * x.n / (acc.n + x.n))
  END)
"""


def trailing_features(tel: DataFrame, as_of_dates, rules: FeatureRules = FeatureRules()) -> DataFrame:
    """Per (feature_date, vehicle_id): statistics of event_date in as_of - lookback .. as_of.

    Only vehicles with at least one reading in a date's window get a row.
    """
    lb = rules.lookback_days
    dates = sorted(set(as_of_dates))
    daily = daily_sensor_partials(
        tel.where(F.col("event_date").between(F.lit(dates[0] - dt.timedelta(days=lb)), F.lit(dates[-1]))))
    fed = F.filter(F.sequence(F.col("event_date"), F.date_add("event_date", lb)),
                   lambda d: F.array_contains(date_list(dates), d))
    spread = daily.withColumn("feature_date", F.explode(fed))
    g = spread.groupBy("feature_date", "vehicle_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("event_date").alias("d"), F.col("eng_n").alias("n"),
            F.coalesce(F.col("eng_mean"), F.lit(0.0)).alias("mean"),
            F.coalesce(F.col("eng_m2"), F.lit(0.0)).alias("m2")))).alias("parts"),
        F.sum("eng_sum").alias("eng_sum"), F.sum("eng_n").alias("eng_n"),
        F.max("eng_max").alias("eng_max"),
        F.sum("oil_sum").alias("oil_sum"), F.sum("oil_n").alias("oil_n"), F.min("oil_min").alias("oil_min"),
        F.sum("tv_sum").alias("tv_sum"), F.sum("tv_n").alias("tv_n"),
        F.sum("bat_sum").alias("bat_sum"), F.sum("bat_n").alias("bat_n"),
        F.sum("hs_sum").alias("hs_sum"), F.sum("hs_n").alias("hs_n"),
        F.sum("eng_anom").alias("eng_anom"), F.sum("oil_anom").alias("oil_anom"),
        F.sum("idle_rows").alias("idle_rows"), F.sum("rows").alias("rows"),
        F.max("odo_max").alias("odo_max"), F.min("odo_min").alias("odo_min"),
    )
    merged = F.expr(_CHAN_MERGE)
    g = g.withColumn("_m", merged)
    std = F.when(F.col("_m.n") >= 2, F.sqrt(F.col("_m.m2") / (F.col("_m.n") - 1)))
    return g.select(
        "feature_date", "vehicle_id",
        div(F.col("eng_sum"), F.col("eng_n")).alias("avg_engine_temp_7d"),
        F.col("eng_max").alias("max_engine_temp_7d"),
        std.alias("std_engine_temp_7d"),
        div(F.col("oil_sum"), F.col("oil_n")).alias("avg_oil_pressure_7d"),
        F.col("oil_min").alias("min_oil_pressure_7d"),
        div(F.col("tv_sum"), F.col("tv_n")).alias("tire_pressure_variance_7d"),
        div(F.col("bat_sum"), F.col("bat_n")).alias("avg_battery_voltage_7d"),
        div(F.col("hs_sum"), F.col("hs_n")).alias("avg_health_score_7d"),
        F.col("eng_anom").cast("long").alias("engine_anomalies_7d"),
        F.col("oil_anom").cast("long").alias("oil_anomalies_7d"),
        (100.0 * div(F.col("idle_rows"), F.col("rows"))).alias("idle_time_pct_7d"),
        F.col("odo_max").alias("total_mileage_km"),
        ((F.col("odo_max") - F.col("odo_min")) / float(lb)).alias("avg_daily_mileage_30d"),
    )


# -- service history -------------------------------------------------------

def distinct_records(maintenance: DataFrame) -> DataFrame:
    """A maintenance_id sent more than once counts once (copies are equal)."""
    return maintenance.dropDuplicates(["maintenance_id"])


def service_history(maintenance: DataFrame, tel: DataFrame, as_of_dates) -> DataFrame:
    """Per (feature_date, vehicle_id) with a record on or before the date.

    Records are first reduced to one row per (vehicle, service day); those day
    rows, the vehicle's daily odometer maxima and one probe row per feature
    date are then ordered in one per-vehicle window (days, not readings, so a
    busy vehicle stays small). Records dated on the probe's day sort before it.
    """
    dates = sorted(set(as_of_dates))
    last = dates[-1]
    recs = distinct_records(maintenance).where(F.col("maintenance_date") <= F.lit(last))
    day = recs.groupBy("vehicle_id", F.col("maintenance_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_cost").alias("cost"),
        F.max("odometer_reading").alias("odo"),
        F.max(F.col("service_category") == "OIL_CHANGE").alias("oil"),
        F.max(F.col("service_category") == "TIRE_ROTATION").alias("tire"),
    ).withColumns({"kind": F.lit("rec"), "tel_odo": F.lit(None).cast("double")})
    tel_day = (tel.where(F.col("event_date") <= F.lit(last))
               .groupBy("vehicle_id", F.col("event_date").alias("d"))
               .agg(F.max("odometer_km").alias("tel_odo"))
               .withColumns({"kind": F.lit("tel"), "n": F.lit(None).cast("long"),
                             "cost": F.lit(None).cast("double"), "odo": F.lit(None).cast("double"),
                             "oil": F.lit(None).cast("boolean"), "tire": F.lit(None).cast("boolean")}))
    probes = (recs.select("vehicle_id").distinct()
              .withColumn("d", F.explode(date_list(dates)))
              .withColumns({"kind": F.lit("probe"), "n": F.lit(None).cast("long"),
                            "cost": F.lit(None).cast("double"), "odo": F.lit(None).cast("double"),
                            "oil": F.lit(None).cast("boolean"), "tire": F.lit(None).cast("boolean"),
                            "tel_odo": F.lit(None).cast("double")}))
    cols = ["vehicle_id", "d", "kind", "n", "cost", "odo", "oil", "tire", "tel_odo"]
    u = day.select(cols).unionByName(tel_day.select(cols)).unionByName(probes.select(cols))
    u = u.withColumn("_k", F.datediff("d", F.lit(dt.date(1970, 1, 1))) * 2
                     + F.when(F.col("kind") == "probe", 1).otherwise(0))
    upto = Window.partitionBy("vehicle_id").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    rng = Window.partitionBy("vehicle_id").orderBy("_k")
    is_rec = F.col("kind") == "rec"
    u = u.select(
        "vehicle_id", "d", "kind",
        F.sum("n").over(upto).alias("records"),
        F.sum("cost").over(upto).alias("cum_cost"),
        F.max(F.when(is_rec, F.col("d"))).over(upto).alias("last_date"),
        F.last(F.when(is_rec, F.struct(F.col("d"), F.col("odo"))), ignorenulls=True).over(upto).alias("last_rec"),
        F.max(F.when(is_rec & F.col("oil"), F.col("d"))).over(upto).alias("last_oil"),
        F.max(F.when(is_rec & F.col("tire"), F.col("d"))).over(upto).alias("last_tire"),
        F.max("tel_odo").over(upto).alias("m"),
        F.sum(F.when(is_rec, F.col("n"))).over(rng.rangeBetween(-59, 0)).alias("f30"),
        F.sum(F.when(is_rec, F.col("n"))).over(rng.rangeBetween(-179, 0)).alias("f90"),
    )
    p = u.where((F.col("kind") == "probe") & (F.col("records") > 0))
    m_ok = F.col("m").isNotNull() & (F.col("m") != 0)
    return p.select(
        F.col("d").alias("feature_date"),
        "vehicle_id",
        F.col("last_date").alias("last_service_date"),
        F.datediff("d", "last_date").alias("days_since_last_maintenance"),
        F.when(m_ok, F.col("m") - F.col("last_rec.odo")).alias("km_since_last_maintenance"),
        F.datediff("d", "last_oil").alias("days_since_oil_change"),
        F.datediff("d", "last_tire").alias("days_since_tire_rotation"),
        F.coalesce(F.col("f30"), F.lit(0)).cast("int").alias("maintenance_frequency_30d"),
        F.coalesce(F.col("f90"), F.lit(0)).cast("int").alias("maintenance_frequency_90d"),
        F.coalesce(F.col("cum_cost"), F.lit(0.0)).alias("cumulative_maintenance_cost_usd"),
        F.when(m_ok, F.coalesce(F.col("cum_cost"), F.lit(0.0)) / F.col("m")).alias("cost_per_km_usd"),
    )


# -- risk, label and engineered features -----------------------------------

def anomaly_score(engine="engine_anomalies_7d", oil="oil_anomalies_7d") -> Column:
    total = F.coalesce(F.col(engine), F.lit(0)) + F.coalesce(F.col(oil), F.lit(0))
    return F.least(F.lit(1.0), total / 100.0)


def failure_risk(max_engine="max_engine_temp_7d", min_oil="min_oil_pressure_7d",
                 tire_var="tire_pressure_variance_7d", anomaly="anomaly_score") -> Column:
    """Sum of four threshold ladders, in exact hundredths (NULL input adds 0)."""
    return hundredths_sum([
        ladder(max_engine, [(115, 30), (110, 25), (105, 15), (100, 10)], ">", 0),
        ladder(min_oil, [(25, 30), (30, 25), (35, 15), (40, 10)], "<", 0),
        ladder(tire_var, [(8, 20), (5, 15), (3, 10)], ">", 0),
        ladder(anomaly, [(0.15, 20), (0.10, 15), (0.05, 10)], ">", 0),
    ])


def with_risk(trailing: DataFrame) -> DataFrame:
    d = trailing.withColumn("anomaly_score", anomaly_score())
    return d.withColumn("failure_risk_score", failure_risk())


def risk_cuts(scored: DataFrame, q: float = 0.5, score: str = "failure_risk_score",
              by: str = "feature_date") -> DataFrame:
    """Exact discrete quantile per date: the smallest score whose cumulative share >= q.

    Works on per-(date, score) counts, which are few (the ladders give at most a
    few dozen distinct scores), never on the sorted rows themselves.
    """
    counts = scored.groupBy(by, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(by).orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(by)
    counts = counts.withColumns({"_cum": F.sum("_n").over(w), "_tot": F.sum("_n").over(total)})
    return counts.groupBy(by).agg(
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col(score))).alias("risk_cut"))


def with_label(scored: DataFrame, q: float = 0.5) -> DataFrame:
    """will_require_maintenance_7d = failure risk strictly above the date's cut."""
    cuts = risk_cuts(scored, q)
    # One row per feature date: a size fixed by the requested dates, safe to broadcast.
    j = scored.join(F.broadcast(cuts), "feature_date", "left")
    return j.withColumn(LABEL, F.coalesce(F.col("failure_risk_score") > F.col("risk_cut"), F.lit(False)))


def engineered(df: DataFrame) -> DataFrame:
    """The eight engineered maintenance features."""
    bat = F.col("avg_battery_voltage_7d")
    age = F.col("vehicle_age_years")
    return df.withColumns({
        "engine_temp_trend": F.col("max_engine_temp_7d") - F.col("avg_engine_temp_7d"),
        "oil_pressure_drop": F.lit(60.0) - F.col("min_oil_pressure_7d"),
        "battery_health_category": F.when(bat < 12, 0).when(bat < 12.5, 1).otherwise(2).cast("int"),
        "high_temp_events": F.when(F.col("max_engine_temp_7d") > 110, 1).otherwise(0).cast("int"),
        "low_oil_events": F.when(F.col("min_oil_pressure_7d") < 30, 1).otherwise(0).cast("int"),
        "total_anomaly_count": (F.col("engine_anomalies_7d") + F.col("oil_anomalies_7d")).cast("long"),
        "mileage_per_day_avg": div(div(F.col("total_mileage_km"), age), F.lit(365.0)),
        "maintenance_cost_per_year": div(F.col("cumulative_maintenance_cost_usd"), age),
    })


def with_vehicle_attributes(trailing: DataFrame, vehicles: DataFrame, history: DataFrame,
                            rules: FeatureRules = FeatureRules()) -> DataFrame:
    """Left joins on vehicle_id as stored: master attributes and service history."""
    v = vehicles.select("vehicle_id", "vehicle_model", "in_service_date")
    j = trailing.join(v, "vehicle_id", "left").join(history, ["feature_date", "vehicle_id"], "left")
    return j.withColumn("vehicle_age_years",
                        F.datediff("feature_date", "in_service_date") / rules.days_per_year)


def prediction_features(tel: DataFrame, vehicles: DataFrame, maintenance: DataFrame, as_of_dates,
                        rules: FeatureRules = FeatureRules(), require_rows: bool = False) -> DataFrame:
    """Feature table rows for the given dates: 26 features, model and label."""
    dates = sorted(set(as_of_dates))
    trailing = trailing_features(tel, dates, rules)
    if require_rows and trailing.isEmpty():
        raise ValueError(f"no clean telemetry in the trailing window of {dates}")
    history = service_history(maintenance, tel, dates)
    d = with_vehicle_attributes(trailing, vehicles, history, rules)
    d = engineered(with_risk(d))
    d = with_label(d, rules.label_quantile)
    return d.select(*FEATURE_TABLE_COLUMNS)
