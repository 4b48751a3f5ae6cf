"""Better orders for each vehicle's deliveries of a day: fewer kilometres driven empty, still close to the promised times."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Moves that save less (in km) are not made.
LEAST_SAVING_KM = 0.0005

ROUTE_PLAN = ("delivery_id string, vehicle_id string, route_date date, scheduled_position int, planned_position int, "
              "scheduled_empty_km double, planned_empty_km double")


class EmptyLegs:
    """Distances driven empty from one delivery's destination to the origin of another, by row number."""

    def __init__(self, orders: pd.DataFrame):
        self._from = np.radians(orders[["destination_lat", "destination_lon"]].to_numpy(float))
        self._to = np.radians(orders[["origin_lat", "origin_lon"]].to_numpy(float))

    def km(self, first, then) -> np.ndarray:
        """Distance of each leg; legs from or to -1, the ends of the route, have none."""
        first, then = np.broadcast_arrays(first, then)
        a, b = self._from[first], self._to[then]
        half = np.sin((b - a) / 2) ** 2
        chord = half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1]
        return np.where((first < 0) | (then < 0), 0.0, 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(chord, 1.0))))

    def total(self, order: np.ndarray) -> float:
        return float(self.km(order[:-1], order[1:]).sum())


def shorter_order(legs: EmptyLegs, pickup: np.ndarray, slack: int) -> np.ndarray:
    """Move single deliveries to their best allowed place until no move saves anything.

    ``pickup`` has the scheduled pickups in ascending order. A delivery never comes before one whose pickup is more than
    ``slack`` earlier, so each can move only between its last forerunner and its first follower. Memory grows with the
    number of deliveries, not with its square.
    """
    order = np.arange(len(pickup))
    moved = True
    while moved:
        moved = False
        for delivery in range(len(pickup)):
            at = int(np.flatnonzero(order == delivery)[0])
            rest = np.delete(order, at)
            before, after = pickup[rest] < pickup[delivery] - slack, pickup[rest] > pickup[delivery] + slack
            low = int(np.flatnonzero(before)[-1]) + 1 if before.any() else 0
            high = int(np.flatnonzero(after)[0]) if after.any() else len(rest)
            ends = np.concatenate(([-1], rest, [-1]))
            left, right = ends[low:high + 1], ends[low + 1:high + 2]
            detour = legs.km(left, delivery) + legs.km(delivery, right) - legs.km(left, right)
            best = int(detour.argmin())
            if detour[best] < detour[at - low] - LEAST_SAVING_KM:
                order, moved = np.insert(rest, low + best, delivery), True
    return order


def plan_routes(deliveries: DataFrame, slack: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Scheduled and planned position of every delivery in its vehicle's day, and the empty kilometres of both orders.

    ``deliveries`` has one row per delivery. Cancelled ones and those without vehicle or coordinates are left out. A
    route is a vehicle and the UTC date of the scheduled pickup; one task plans a whole route, as its deliveries are
    driven one after another.
    """
    places = ["origin_lat", "origin_lon", "destination_lat", "destination_lon"]
    slack_micros = slack // dt.timedelta(microseconds=1)

    def plan(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values(["pickup", "delivery_id"], ignore_index=True)
        legs = EmptyLegs(route)
        order = shorter_order(legs, route["pickup"].to_numpy(), slack_micros)
        positions = np.arange(1, len(route) + 1)
        planned = np.empty(len(route), dtype=int)
        planned[order] = positions
        return route[["delivery_id", "vehicle_id", "route_date"]].assign(
            scheduled_position=positions, planned_position=planned,
            scheduled_empty_km=legs.total(np.arange(len(route))), planned_empty_km=legs.total(order))

    usable = F.coalesce(F.upper(F.trim("status")) != "CANCELLED", F.lit(True))
    for column in ["vehicle_id", "scheduled_pickup_time", *places]:
        usable &= F.col(column).isNotNull()
    routes = deliveries.where(usable).select("delivery_id", "vehicle_id", F.to_date("scheduled_pickup_time").alias("route_date"),
                                             F.unix_micros("scheduled_pickup_time").alias("pickup"), *places)
    # Planning costs far more than its few bytes suggest, so a fixed number keeps Spark from merging small partitions.
    tasks = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return routes.repartition(tasks, "vehicle_id", "route_date").groupBy("vehicle_id", "route_date").applyInPandas(plan, ROUTE_PLAN)
