"""Planned routes are allowed, no longer than scheduled, and no single move makes them shorter."""

import datetime as dt
import math
import random
from roadlens.operators.routes import plan_routes

SCHEMA = ("delivery_id string, vehicle_id string, status string, scheduled_pickup_time timestamp, origin_lat double, origin_lon double, "
          "destination_lat double, destination_lon double")


def _km(a, b):
    (y1, x1), (y2, x2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def _empty_km(order):
    return sum(_km((a.destination_lat, a.destination_lon), (b.origin_lat, b.origin_lon)) for a, b in zip(order, order[1:]))


def _allowed(order, slack=dt.timedelta(hours=2)):
    return all(a.scheduled_pickup_time - b.scheduled_pickup_time <= slack for i, a in enumerate(order) for b in order[i + 1:])


def _check(spark, deliveries):
    details = {r.delivery_id: r for r in deliveries.collect()}
    routes = {}
    for row in plan_routes(deliveries).collect():
        routes.setdefault((row.vehicle_id, row.route_date), []).append(row)
    for route in routes.values():
        scheduled = [details[r.delivery_id] for r in sorted(route, key=lambda r: r.scheduled_position)]
        planned = [details[r.delivery_id] for r in sorted(route, key=lambda r: r.planned_position)]
        assert scheduled == sorted(scheduled, key=lambda r: (r.scheduled_pickup_time, r.delivery_id))
        assert sorted(r.planned_position for r in route) == list(range(1, len(route) + 1))
        assert {r.scheduled_empty_km for r in route} == {route[0].scheduled_empty_km}
        assert math.isclose(route[0].scheduled_empty_km, _empty_km(scheduled), abs_tol=1e-6)
        assert math.isclose(route[0].planned_empty_km, _empty_km(planned), abs_tol=1e-6)
        assert route[0].planned_empty_km <= route[0].scheduled_empty_km and _allowed(planned)
        if len(planned) > 15:
            continue
        for i in range(len(planned)):
            rest = planned[:i] + planned[i + 1:]
            for j in range(len(planned)):
                other = rest[:j] + [planned[i]] + rest[j:]
                assert not _allowed(other) or _empty_km(other) > _empty_km(planned) - 0.001
    return routes


def test_no_single_move_shortens_a_route(spark):
    rng = random.Random(3)
    place = lambda: (rng.uniform(40.5, 40.9), rng.uniform(-74.3, -73.7))
    rows = [(f"D{i}", f"V{i % 5}", "completed ", dt.datetime(2024, 1, 1, rng.randrange(6, 20), rng.choice((0, 30))), *place(), *place())
            for i in range(60)]
    rows += [("cancelled", "V1", " Cancelled", rows[0][3], *place(), *place()), ("no vehicle", None, "FAILED", rows[0][3], *place(), *place()),
             ("no place", "V1", "FAILED", rows[0][3], None, 1.0, 1.0, 1.0), ("alone", "V9", None, rows[0][3], *place(), *place())]
    routes = _check(spark, spark.createDataFrame(rows, SCHEMA))
    assert sum(map(len, routes.values())) == 61
    assert sum(r[0].planned_empty_km for r in routes.values()) < 0.8 * sum(r[0].scheduled_empty_km for r in routes.values())
