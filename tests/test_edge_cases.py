"""Edge cases of repair, areas, filters, bands, rounding and calendars on hand-built rows."""

import datetime as dt

from fixtures import stations, trip, trips

from pedalflow.operators import dashboard, explore, marts, quality, staging, star
from pedalflow.operators.quality import NOT_NULL, Check, evaluate_checks


def _build(spark, rows, station_rows=None):
    stg = staging.stage_stations(stations(spark, station_rows))
    resolved = staging.resolve_stations(trips(spark, rows), stg)
    return stg, staging.staged_trips_from_resolved(resolved), star.fact_from_resolved(resolved)


def test_registry_id_wins_even_with_another_stations_name(spark):
    _, stg, _ = _build(spark, [trip(1, "2022-03-01T08:00", 600, start_id=1, start_name="Birch Lane, South")])
    r = stg.first()
    assert (r.start_station_id, r.start_station_id_replaced) == (1, False)


def test_unknown_or_null_id_is_repaired_from_padded_upper_case_name(spark):
    name = "\tBIRCH LANE, SOUTH  "
    _, stg, _ = _build(
        spark,
        [
            trip(1, "2022-03-01T08:00", 600, start_id=999, start_name=name),
            trip(2, "2022-03-01T08:00", 600, start_id=None, start_name=name),
        ],
    )
    got = sorted((r.rental_id, r.start_station_id, r.start_station_id_replaced) for r in stg.collect())
    assert got == [(1, 2, True), (2, 2, True)]


def test_unresolved_id_is_null_and_the_row_is_kept(spark):
    _, stg, fact = _build(
        spark,
        [
            trip(1, "2022-03-01T08:00", 600, start_id=999, start_name="Closed Dock"),
            trip(2, "2022-03-01T08:00", 600, start_id=None, start_name=None),
        ],
    )
    assert sorted((r.start_station_id, r.start_station_id_replaced) for r in stg.collect()) == [
        (None, False),
        (None, False),
    ]
    assert fact.where("start_station_name IS NULL").count() == 2


def test_shared_name_maps_to_the_smallest_id_without_duplicating_the_trip(spark):
    _, stg, _ = _build(spark, [trip(1, "2022-03-01T08:00", 600, start_id=999, start_name="CEDAR YARD, EAST")])
    rows = stg.collect()
    assert len(rows) == 1 and rows[0].start_station_id == 3 and rows[0].start_station_id_replaced


def test_fact_and_aggregate_area_rules(spark):
    reg = [
        (1, "a, b, c", None, None, None, None, None, None, None, 5),
        (2, "a", None, None, None, None, None, None, None, 5),
        (3, "a,", None, None, None, None, None, None, None, 5),
    ]
    rows = [
        trip(1, "2022-03-01T08:00", 600, start_id=1, start_name="x", end_id=1, end_name="x"),
        trip(2, "2022-03-01T08:00", 600, start_id=2, start_name="x", end_id=2, end_name="x"),
        trip(3, "2022-03-01T08:00", 600, start_id=3, start_name="x", end_id=3, end_name="x"),
    ]
    stg_st, _, fact = _build(spark, rows, reg)
    fact_areas = {r.start_station_id: r.start_station_area for r in fact.collect()}
    assert fact_areas == {1: "b, c", 2: None, 3: ""}
    top = marts.top_stations(marts.valid_trips(fact), star.dim_stations(stg_st))
    assert {r.station_id: r.station_area for r in top.collect()} == {1: "b", 2: None, 3: ""}
    routes = marts.route_popularity(fact)
    assert {r.start_station_id: r.start_station_area for r in routes.collect()} == {1: "b", 2: None, 3: ""}


def test_outlier_filter_bounds_are_inclusive_and_drop_null(spark):
    rows = [trip(i, "2022-03-01T08:00", d) for i, d in enumerate([59, 60, 14400, 14401, None])]
    _, _, fact = _build(spark, rows)
    assert sorted(r.duration for r in marts.valid_trips(fact).collect()) == [60, 14400]


def test_seconds_bands_first_match_wins(spark):
    ds = [299, 300, 900, 901, 1800, 2700, 3600, 3601]
    _, _, fact = _build(spark, [trip(i, "2022-03-01T08:00", d) for i, d in enumerate(ds)])
    got = {(r.duration_band, r.trip_count) for r in marts.duration_band(fact).collect()}
    assert got == {
        ("Under 5 min", 1),
        ("5-15 min", 2),
        ("15-30 min", 2),
        ("30-45 min", 1),
        ("45-60 min", 1),
        ("Over 60 min", 1),
    }
    pct = {r.duration_band: r.pct_of_total for r in marts.duration_band(fact).collect()}
    assert pct["5-15 min"] == 25.0 and pct["Under 5 min"] == 12.5


def test_dashboard_bands_are_right_closed(spark):
    b = spark.createDataFrame([(2022, 5.0), (2022, 15.0), (2022, 60.0)], "year bigint, duration_min double")
    got = [(r.band_order, r.trip_count) for r in dashboard.duration_band_share(b).orderBy("band_order").collect()]
    assert got == [(1, 1), (2, 1), (3, 0), (4, 0), (5, 1), (6, 0)]
    pct = [r.pct for r in dashboard.duration_band_share(b).orderBy("band_order").collect()]
    assert pct == [33.3, 33.3, 0.0, 0.0, 33.3, 0.0]


def test_histogram_bins_round_half_away_from_zero(spark):
    _, _, fact = _build(spark, [trip(i, "2022-03-01T08:00", d) for i, d in enumerate([89, 90, 150], start=1)])
    hist = marts.trip_duration_histogram(fact)
    assert sorted(r.duration_minutes_bin for r in hist.collect()) == [1, 2, 3]


def test_mean_minutes_round_half_away_from_zero(spark):
    rows = [trip(i, "2022-03-01T08:00", d) for i, d in enumerate([60, 60, 63, 63], start=1)]
    _, _, fact = _build(spark, rows)
    assert marts.daily_summaries(marts.valid_trips(fact)).first().avg_duration_minutes == 1.03


def test_sunday_weeks_and_both_weekday_conventions(spark):
    days = ["2022-01-01T09:00", "2022-01-02T09:00", "2023-01-01T09:00"]
    _, stg, fact = _build(spark, [trip(i, d, 600) for i, d in enumerate(days, start=1)])
    weeks = {(r.year, r.week) for r in marts.weekly_summaries(fact).collect()}
    assert weeks == {(2022, 0), (2022, 1), (2023, 1)}
    dims = {r.date: r.weekday for r in star.dim_dates(stg).collect()}
    assert [dims[dt.date(2022, 1, 1)], dims[dt.date(2022, 1, 2)], dims[dt.date(2023, 1, 1)]] == [7, 1, 1]
    monday = sorted((r.rental_id, r.weekday) for r in explore.enriched_trips(fact).collect())
    assert [w for _, w in monday] == [6, 7, 7]


def test_month_end_trip_counts_its_arrival_in_the_start_month(spark):
    rows = [trip(1, "2022-01-31T23:50", 1200, start_id=1, end_id=2)]
    stg_st, stg, fact = _build(spark, rows)
    dates = {r.date for r in star.dim_dates(stg).collect()}
    assert dates == {dt.date(2022, 1, 31), dt.date(2022, 2, 1)}
    top = marts.top_stations(marts.valid_trips(fact), star.dim_stations(stg_st))
    assert {(r.station_id, r.month, r.trips_started, r.trips_ended) for r in top.collect()} == {
        (1, 1, 1, 0),
        (2, 1, 0, 1),
    }


def test_null_start_time_is_one_daily_group_and_absent_elsewhere(spark):
    rows = [trip(1, None, 600), trip(2, "2022-03-01T08:00", 600)]
    rows[0] = (1, None, None, 600, 7, 1, "Alder Row, North", 2, "Birch Lane, South")
    _, stg, fact = _build(spark, rows)
    valid = marts.valid_trips(fact)
    daily = marts.daily_summaries(valid).collect()
    assert sorted((r.date is None, r.trip_count) for r in daily) == [(False, 1), (True, 1)]
    assert marts.monthly_summaries(valid).count() == 1
    assert marts.return_to_origin(valid).first().total_trips == 1
    assert star.dim_dates(stg).where("date IS NULL").count() == 1


def test_round_trip_and_null_ids(spark):
    rows = [
        trip(1, "2022-03-01T08:00", 600, start_id=1, end_id=1, end_name="Alder Row, North"),
        trip(2, "2022-03-01T09:00", 600, start_id=None, start_name=None, end_id=None, end_name=None),
    ]
    stg_st, _, fact = _build(spark, rows)
    valid = marts.valid_trips(fact)
    gap = marts.station_demand_supply_gap(valid, star.dim_stations(stg_st)).collect()
    assert [(r.station_id, r.trips_started, r.trips_ended, r.net_inflow) for r in gap] == [(1, 1, 1, 0)]
    rto = marts.return_to_origin(valid).first()
    assert (rto.same_station_trips, rto.total_trips, rto.pct_same_station_trips) == (1, 2, 50.0)


def test_station_without_docks_has_no_ratio(spark):
    rows = [trip(1, "2022-03-01T08:00", 600, start_id=5, start_name="Dock End, West")]
    stg_st, _, fact = _build(spark, rows)
    gap = marts.station_demand_supply_gap(marts.valid_trips(fact), star.dim_stations(stg_st))
    assert {r.station_id: r.inflow_ratio_per_dock for r in gap.collect()} == {5: None, 2: 0.1}


def test_route_window_is_twelve_months_from_the_latest_start(spark):
    rows = [
        trip(1, "2023-01-15T10:00", 10),
        trip(2, "2022-01-15T10:00", 600),
        trip(3, "2022-01-14T10:00", 600),
    ]
    _, _, fact = _build(spark, rows)
    kept = {(r.year, r.month, r.day) for r in marts.route_popularity(fact).collect()}
    assert kept == {(2022, 1, 15)}


def test_latest_full_year_falls_back_to_the_earliest_year(spark):
    daily = spark.createDataFrame(
        [(2021, 11), (2021, 12), (2022, 1), (2022, 2)], "year bigint, month bigint"
    )
    assert dashboard.latest_full_year(daily).first().year == 2021


def test_departure_only_station_is_not_ranked_but_has_zero_inflow(spark):
    routes = spark.createDataFrame(
        [(2023, 5, 1, 8, "Alder Row, North", "Birch Lane, South", 3)],
        "year bigint, month bigint, day bigint, trip_hour bigint, start_station_name string, "
        "end_station_name string, trip_count bigint",
    )
    static = staging.stage_stations(stations(spark))
    least = dashboard.least_used_stations(routes, static).collect()
    assert [r.station_name for r in least] == ["Birch Lane, South"]
    full = dashboard.least_used_stations(routes, static, include_departure_only=True).collect()
    assert {r.station_name for r in full} == {"Alder Row, North", "Birch Lane, South"}
    flow = {r.station_name: (r.inflow, r.outflow) for r in dashboard.hourly_net_flow(routes).collect()}
    assert flow == {"Alder Row, North": (0, 3), "Birch Lane, South": (3, 0)}


def test_not_null_tolerance_passes_at_the_bound_and_fails_beyond(spark):
    def result(nulls):
        df = spark.createDataFrame([(None if i < nulls else i,) for i in range(100)], "v bigint")
        return evaluate_checks(df, [Check(1, NOT_NULL, "v", mostly=0.98)]).first().success

    assert result(2) is True
    assert result(3) is False


def test_empty_table_passes_every_check(spark):
    df = spark.createDataFrame([], "v bigint")
    assert evaluate_checks(df, [Check(1, NOT_NULL, "v", mostly=1.0)]).first().success is True


def test_tests_of_one_relation_from_one_scan_equal_each_test_alone(spark):
    rows = spark.createDataFrame(
        [(1, "a", None), (1, None, 5), (2, "b", 6), (None, "c", 7), (None, None, None), (3, "d", 8)],
        "k long, x string, y long",
    )
    tests = [(1, "unique", "k"), (2, "not_null", "x"), (3, "not_null", "y"), (4, "unique", "x")]
    for df in (rows, rows.where("k > 100")):
        got = {r.check_id: r.failures for r in quality.relation_test_failures(df, tests).collect()}
        alone = {cid: quality.model_test_failures(df, test, col).first().failures for cid, test, col in tests}
        assert got == alone
    assert {r.check_id: r.failures for r in quality.relation_test_failures(rows, tests).collect()} == {1: 1, 2: 2, 3: 2, 4: 0}
    only_nulls = quality.relation_test_failures(rows, [(9, "not_null", "y")]).collect()
    assert [(r.check_id, r.failures) for r in only_nulls] == [(9, 2)]
