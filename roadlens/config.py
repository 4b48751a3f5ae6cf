"""Domain parameters: thresholds, prices, clocks and geography.

Every job takes these as arguments; the defaults below are the documented
business rules. Thresholds live in frozen dataclasses so a caller can replace
one value with ``dataclasses.replace`` without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

# Clock used by the jobs when the caller gives none: the end of the data span.
DEFAULT_NOW = dt.datetime(2024, 1, 31, 12, 0, 0, tzinfo=UTC)
DEFAULT_AS_OF = dt.date(2024, 1, 30)
DATA_SPAN = (dt.date(2024, 1, 1), dt.date(2024, 1, 30))


@dataclass(frozen=True)
class ServiceBox:
    """Geofence of the service area; points outside are dropped from silver."""

    lat_min: float = 40.5
    lat_max: float = 40.9
    lon_min: float = -74.3
    lon_max: float = -73.7


@dataclass(frozen=True)
class Zones:
    """Quadrant labels of the service area split at a north and an east line."""

    north_lat: float = 40.7
    east_lon: float = -74.0
    north_east: str = "NYC-MANHATTAN"
    south_east: str = "NYC-BROOKLYN"
    north_west: str = "NYC-QUEENS"
    south_west: str = "NYC-BRONX"


@dataclass(frozen=True)
class GpsRules:
    earth_radius_km: float = 6371.0
    max_reported_speed_kmh: float = 120.0
    max_calculated_speed_kmh: float = 150.0
    max_good_accuracy_m: float = 10.0


@dataclass(frozen=True)
class SensorRules:
    engine_min_c: float = 0.0
    engine_max_c: float = 110.0
    oil_min_psi: float = 30.0
    oil_max_psi: float = 100.0
    tire_mean_min_psi: float = 20.0
    tire_mean_max_psi: float = 50.0
    tire_variance_max: float = 5.0
    battery_min_v: float = 12.0
    battery_max_v: float = 15.0
    idle_rpm_below: float = 1000.0
    idle_throttle_below: float = 10.0


@dataclass(frozen=True)
class RawRanges:
    """Plausible ranges used by the raw-feed checks (bounds inclusive)."""

    latitude: tuple = (-90.0, 90.0)
    longitude: tuple = (-180.0, 180.0)
    speed: tuple = (0.0, 200.0)
    engine_temp: tuple = (0.0, 150.0)
    oil_pressure: tuple = (0.0, 100.0)
    battery_voltage: tuple = (10.0, 15.0)
    fuel_level: tuple = (0.0, 100.0)


@dataclass(frozen=True)
class FeatureRules:
    lookback_days: int = 7
    km_per_litre: float = 10.0
    label_quantile: float = 0.5
    empty_cut: float = 0.25
    days_per_year: float = 365.25


# Enumerations documented for the feeds.
DELIVERY_STATUSES = ("SCHEDULED", "IN_PROGRESS", "COMPLETED", "FAILED", "CANCELLED")
MAINTENANCE_TYPES = ("PREVENTIVE", "CORRECTIVE", "EMERGENCY")
SERVICE_CATEGORIES = (
    "OIL_CHANGE", "TIRE_ROTATION", "BRAKE_SERVICE", "ENGINE_REPAIR",
    "TRANSMISSION", "ELECTRICAL", "INSPECTION", "OTHER",
)
WEATHER_CONDITIONS = ("CLEAR", "CLOUDY", "RAIN", "SNOW", "FOG")


@dataclass(frozen=True)
class Costs:
    reactive_usd: float = 2000.0
    preventive_usd: float = 500.0
    breakdown_rate: float = 0.15
    false_positive_usd: float = 500.0
    false_negative_usd: float = 2000.0
    risk_cost_per_km_usd: float = 0.10


@dataclass(frozen=True)
class MonthlyCostRates:
    """Unit prices for the monthly cost and margin report."""

    fuel_price_per_l: float = 1.50
    downtime_cost_per_hour: float = 75.0
    revenue_per_completed_delivery: float = 45.0
    revenue_per_kg: float = 0.10


@dataclass(frozen=True)
class ModelPreset:
    """One classifier's hyper-parameters."""

    kind: str
    params: dict = field(default_factory=dict)


# Tuned and base presets of the three maintenance classifiers.
FOREST_TUNED = ModelPreset("forest", dict(numTrees=200, maxDepth=15, minInstancesPerNode=2,
                                          featureSubsetStrategy="sqrt", weighted=True))
FOREST_BASE = ModelPreset("forest", dict(numTrees=100, maxDepth=10, minInstancesPerNode=1,
                                         featureSubsetStrategy="sqrt", weighted=False))
BOOSTED_TUNED = ModelPreset("boosted", dict(maxIter=150, stepSize=0.05, maxDepth=6,
                                            minInstancesPerNode=4, subsamplingRate=0.8,
                                            featureSubsetStrategy="sqrt"))
BOOSTED_BASE = ModelPreset("boosted", dict(maxIter=100, stepSize=0.1, maxDepth=3,
                                           minInstancesPerNode=1, subsamplingRate=1.0,
                                           featureSubsetStrategy="all"))
LOGISTIC = ModelPreset("logistic", dict(maxIter=1000))

SEED = 42
