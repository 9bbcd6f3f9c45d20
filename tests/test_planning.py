"""Planning reports on small rows made up for the tests, with expected values worked out by hand."""

import datetime as dt

from fixtures import stations, trip, trips

from pedalflow.operators import marts, planning, staging, star


def fact(spark, rows):
    return star.build_fact(trips(spark, rows), staging.stage_stations(stations(spark)))


def test_bike_moved_between_trips(spark):
    rows = [
        trip(1, "2022-01-01T08:00", 600, start_id=1, end_id=2),
        trip(1, "2022-01-01T08:00", 600, start_id=1, end_id=2),
        trip(2, "2022-02-01T08:00", 600, start_id=3, end_id=1),  # brought from 2 to 3
        trip(3, "2022-02-02T08:00", 600, start_id=1, end_id=2),
        trip(4, "2022-02-02T09:00", 600, start_id=5, end_id=2, bike_id=8),
    ]
    found = {tuple(row) for row in planning.bike_relocations(fact(spark, rows)).collect()}
    assert found == {(2, 2022, 2, 1, 0), (3, 2022, 2, 0, 1)}


def test_area_has_all_hours_and_means_over_days_with_trips(spark):
    rows = [trip(i, f"2022-01-0{day}T08:00", 600) for i, day in enumerate([1, 1, 1, 2])]
    found = planning.area_hourly_profile(fact(spark, rows)).collect()
    assert len(found) == 24
    assert {(r.start_area, r.trip_count, r.avg_trip_count) for r in found if r.trip_hour == 8} == {("North", 4, 2.0)}
    assert all(r.trip_count == r.avg_trip_count == 0 for r in found if r.trip_hour != 8)


def test_station_that_empties(spark):
    rows = [trip(i, "2022-01-02T08:00", 600) for i in range(3)] + [trip(9, "2022-01-09T08:00", 600, start_id=2, end_id=2)]
    made = fact(spark, rows)
    static = marts.station_static(star.dim_stations(staging.stage_stations(stations(spark))))
    found = planning.station_rebalancing_need(marts.route_popularity(made), static).collect()
    assert {(r.station_id, r.weekday, r.active_days, r.avg_net_flow, r.net_flow_per_dock, r.tendency) for r in found} == {
        (1, 1, 1, -3.0, -0.15, "empties"),
        (2, 1, 2, 1.5, 0.15, "fills"),
    }


def test_date_range_is_open_on_sides_without_a_bound(spark):
    rows = [trip(i, start, 600) for i, start in enumerate(["2022-01-01T08:00", "2022-01-02T08:00", "2022-01-03T08:00", None])]
    daily = marts.daily_summaries(marts.valid_trips(fact(spark, rows)))

    def days(start, end):
        return sorted(r.date.day for r in planning.trips_in_date_range(daily, start, end).collect())

    assert days(None, None) == [1, 2, 3]
    assert days(dt.date(2022, 1, 2), None) == [2, 3]
    assert days(None, dt.date(2022, 1, 2)) == [1, 2]
    assert days(dt.date(2022, 1, 3), dt.date(2022, 1, 1)) == []


def test_stock_need_applies_events_of_one_instant_together(spark):
    rows = [
        trip(1, "2022-01-01T08:00", 600, start_id=1, end_id=2),
        trip(2, "2022-01-01T08:10", 600, start_id=2, end_id=1),  # leaves station 2 as the first one arrives
        trip(3, "2022-01-01T09:00", 600, start_id=2, end_id=2),
        trip(4, "2022-01-01T23:55", 600, start_id=1, end_id=5),  # arrives on the next day
    ]
    static = star.dim_stations(staging.stage_stations(stations(spark)))
    found = planning.station_stock_need(marts.valid_trips(fact(spark, rows)), static).collect()
    assert {(r.station_id, r.date.day, r.bikes_needed, r.docks_needed, r.net_flow, r.needs_visit) for r in found} == {
        (1, 1, 1, 0, -1, False),
        (2, 1, 1, 0, 0, False),
        (5, 2, 0, 1, 1, True),
    }


def test_forecast_learns_the_hour_and_knows_no_later_days(spark):
    day = dt.date(2021, 1, 1)
    rows = [trip(i, f"{day + dt.timedelta(i)}T08:00", 600) for i in range(400)] + [trip(900, "2020-12-01T08:00", 600, start_id=3)]
    valid = marts.valid_trips(fact(spark, rows))
    found = planning.station_demand_forecast(valid).collect()
    assert len(found) == 2 * 28 * 24 and {r.departures for r in found} == {0, 1}
    busy = [r.predicted_departures for r in found if r.station_id == 1 and r.trip_hour == 8]
    assert all(abs(p - 1) < 0.1 for p in busy)
    assert all(r.predicted_departures == 0 for r in found if r.station_id == 3 or r.trip_hour != 8)
    later = planning.station_demand_forecast(valid, day + dt.timedelta(390)).collect()
    assert {r.departures for r in later if r.date > day + dt.timedelta(399)} == {None}
