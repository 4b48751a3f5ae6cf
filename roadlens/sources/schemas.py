"""Declared schemas of every landed feed and master table.

Raw files are always read with these schemas, never with inference, so a file
whose types do not fit fails the load instead of silently changing the table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' text."""
    types = {
        "string": StringType(), "timestamp": TimestampType(), "double": DoubleType(),
        "int": IntegerType(), "long": LongType(), "boolean": BooleanType(), "date": DateType(),
    }
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


AUDIT = "_ingestion_time timestamp, _source_file string, ingestion_date date"

GPS_READING = _schema(
    "vehicle_id string, timestamp timestamp, latitude double, longitude double, speed double, "
    "heading double, altitude double, gps_accuracy double"
)
GPS_RAW = _schema(
    "vehicle_id string, timestamp timestamp, latitude double, longitude double, speed double, "
    "heading double, altitude double, gps_accuracy double, " + AUDIT
)
TELEMETRY_READING = _schema(
    "vehicle_id string, timestamp timestamp, engine_temp double, oil_pressure double, "
    "tire_pressure_fl double, tire_pressure_fr double, tire_pressure_rl double, "
    "tire_pressure_rr double, fuel_level double, battery_voltage double, odometer double, "
    "rpm double, throttle_position double, brake_status boolean"
)
TELEMETRY_RAW = _schema(
    "vehicle_id string, timestamp timestamp, engine_temp double, oil_pressure double, "
    "tire_pressure_fl double, tire_pressure_fr double, tire_pressure_rl double, "
    "tire_pressure_rr double, fuel_level double, battery_voltage double, odometer double, "
    "rpm double, throttle_position double, brake_status boolean, " + AUDIT
)
TRIPS = _schema(
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, payment_type int, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double"
)
VEHICLES = _schema(
    "vehicle_id string, vin string, vehicle_model string, model_year int, in_service_date date, "
    "fuel_type string, tank_capacity_l double, depot_region string, is_active boolean"
)
MAINTENANCE_LOGS = _schema(
    "maintenance_id string, vehicle_id string, maintenance_date date, maintenance_type string, "
    "service_category string, parts_replaced string, labor_hours double, parts_cost double, "
    "labor_cost double, total_cost double, downtime_hours double, mechanic_id string, "
    "mechanic_notes string, odometer_reading double, next_service_due_km double"
)
DELIVERIES = _schema(
    "delivery_id string, vehicle_id string, driver_id string, origin_address string, "
    "origin_lat double, origin_lon double, destination_address string, destination_lat double, "
    "destination_lon double, scheduled_pickup_time timestamp, actual_pickup_time timestamp, "
    "scheduled_delivery_time timestamp, actual_delivery_time timestamp, status string, "
    "package_count int, total_weight_kg double, delivery_notes string, " + AUDIT
)
WEATHER = _schema(
    "location_id string, timestamp timestamp, latitude double, longitude double, "
    "temperature double, feels_like double, humidity double, precipitation double, "
    "wind_speed double, wind_direction double, visibility double, weather_condition string, "
    "road_condition string"
)
FLEET_SNAPSHOT = _schema(
    "vehicle_id string, vehicle_age_years int, total_mileage_km int, engine_temp_c double, "
    "oil_pressure_psi double, battery_voltage double, days_since_maintenance int, "
    "latitude double, longitude double, estimated_maintenance_cost int, initial_health double, "
    "current_health double"
)
JOB_RUNS = _schema(
    "run_id long, job_id long, job_name string, start_time timestamp, end_time timestamp, "
    "state string, result_state string"
)
TASK_RUNS = _schema(
    "task_run_id long, run_id long, job_name string, task_key string, start_time timestamp, "
    "end_time timestamp, result_state string"
)

# Landed table name -> declared schema.
DECLARED = {
    "gps_readings": GPS_RAW,
    "telemetry_readings": TELEMETRY_RAW,
    "trips": TRIPS,
    "vehicles": VEHICLES,
    "maintenance_logs": MAINTENANCE_LOGS,
    "deliveries": DELIVERIES,
    "weather_readings": WEATHER,
    "fleet_snapshot": FLEET_SNAPSHOT,
    "job_runs": JOB_RUNS,
    "task_runs": TASK_RUNS,
}
