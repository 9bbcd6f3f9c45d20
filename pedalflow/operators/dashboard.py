"""Dashboard metrics, computed as Spark queries over the analytics tables.

Inputs: ``daily`` = daily summaries, ``hourly`` = hourly counts, ``top`` = the
station-month table, ``routes`` = route popularity, ``gap`` = demand-supply
gap, ``static`` = the analytics copy of the station dimension.

Conventions shared by all metrics:

* NULL grouping keys are dropped (a dashboard cannot show a NULL station).
* Ties in rankings go to the smaller key (name, year, station id), so every
  top-n and arg-max is deterministic.
* Scalars (the latest year, a day span, a list of n periods) are uncorrelated
  scalar subqueries or broadcast frames of proven size; nothing is collected
  to the driver.
* The "bucket" metrics weigh hourly buckets, not trips: a quiet hour counts as
  much as a busy one.  The monthly band table is the per-trip counterpart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.bands import BAND_LABELS, minutes_band_order
from pedalflow.functions.calendar import quarter_of
from pedalflow.functions.rounding import round_ratio_half_even
from pedalflow.functions.text import unicode_trim
from pedalflow.operators.joins import broadcast_bounded

DAYS_PER_YEAR = 365


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n.

    The distributed top-k runs first, so the numbering window only ever sees
    ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def _with_docks(df: DataFrame, static: DataFrame, name_col: str = "station_name") -> DataFrame:
    """Join stations with docks by trimmed name; a shared name yields one row per station."""
    docks = static.where(F.col("docks_count") > 0).select(
        unicode_trim("station_name").alias("_dock_name"), "docks_count"
    )
    return df.join(docks, F.col(name_col) == F.col("_dock_name"), "inner").drop("_dock_name")


# --- station and year totals -------------------------------------------------


def station_totals(top: DataFrame) -> DataFrame:
    """All-time departures, arrivals and their sum per trimmed station name."""
    return (
        top.select(unicode_trim("station_name").alias("station_name"), "trips_started", "trips_ended")
        .where(F.col("station_name").isNotNull())
        .groupBy("station_name")
        .agg(F.sum("trips_started").alias("trips_started"), F.sum("trips_ended").alias("trips_ended"))
        .withColumn("total_trips", F.col("trips_started") + F.col("trips_ended"))
    )


def prior_year_supply(gap: DataFrame) -> DataFrame:
    """Demand-supply rows of the year before the latest year present."""
    latest = gap.select(F.max("year")).scalar()
    return gap.where(F.col("year") == latest - 1)


def yearly_summary(daily: DataFrame) -> DataFrame:
    """Per year: total trips and the unweighted mean of the daily mean minutes."""
    return (
        daily.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("trip_count").cast("long").alias("total_trips"),
            F.avg("avg_duration_minutes").alias("avg_duration_minutes"),
        )
    )


def _months_per_year(df: DataFrame) -> DataFrame:
    return df.where(F.col("year").isNotNull()).groupBy("year").agg(F.countDistinct("month").alias("_months"))


def latest_full_year(daily: DataFrame) -> DataFrame:
    """Latest year with trips in all 12 months, else the earliest year; no row without years."""
    best = _months_per_year(daily).agg(
        F.coalesce(F.max(F.when(F.col("_months") == 12, F.col("year"))), F.min("year")).alias("year")
    )
    return best.where(F.col("year").isNotNull())


def _max_by_smaller_key(value: str, key: str) -> Column:
    """Key of the largest ``value``; ties go to the smaller key."""
    return F.max_by(key, F.struct(F.col(value), -F.col(key)))


def trend_kpis(daily: DataFrame) -> DataFrame:
    """One row of ridership headlines.

    Mean trips per year (partial years included), the latest full year's trips
    and percent change, the overall mean of daily means (the NULL-date row
    included), that year's mean and its change, and peak years.  A change is
    NULL when the year before is missing or zero.  Nothing is rounded.
    """
    kpi = latest_full_year(daily).select("year").scalar()
    overall = daily.select(F.avg("avg_duration_minutes")).scalar()
    yr = yearly_summary(daily).withColumn("_kpi", kpi)
    is_kpi = F.col("year") == F.col("_kpi")
    is_prev = F.col("year") == F.col("_kpi") - 1
    agg = yr.agg(
        F.avg("total_trips").alias("avg_trips_per_year"),
        F.max("_kpi").alias("kpi_year"),
        F.max(F.when(is_kpi, F.col("total_trips"))).alias("kpi_year_trips"),
        F.max(F.when(is_prev, F.col("total_trips"))).alias("_prev_trips"),
        F.max(F.when(is_kpi, F.col("avg_duration_minutes"))).alias("kpi_year_duration"),
        F.max(F.when(is_prev, F.col("avg_duration_minutes"))).alias("_prev_duration"),
        _max_by_smaller_key("total_trips", "year").alias("peak_trips_year"),
        F.max("total_trips").alias("peak_trips"),
        _max_by_smaller_key("avg_duration_minutes", "year").alias("peak_duration_year"),
        F.max("avg_duration_minutes").alias("peak_duration"),
    )
    prev_t = F.col("_prev_trips")
    prev_d = F.col("_prev_duration")
    return agg.select(
        "avg_trips_per_year",
        F.coalesce(F.col("kpi_year"), kpi).alias("kpi_year"),
        "kpi_year_trips",
        F.when(prev_t != 0, 100.0 * (F.col("kpi_year_trips") - prev_t) / prev_t).alias("trips_pct_change"),
        overall.alias("avg_duration_minutes"),
        "kpi_year_duration",
        F.when(prev_d != 0, F.col("kpi_year_duration") - prev_d).alias("duration_change"),
        "peak_trips_year",
        "peak_trips",
        "peak_duration_year",
        "peak_duration",
    )


def monthly_trend(daily: DataFrame, years: int = 5) -> DataFrame:
    """Monthly trip totals of the last ``years`` years present, with each year's monthly mean."""
    monthly = (
        daily.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("trip_count").cast("long").alias("trip_count"))
    )
    # At most ``years`` rows.
    last_years = broadcast_bounded(monthly.select("year").distinct().orderBy(F.desc("year")).limit(years))
    kept = monthly.join(last_years, "year", "left_semi")
    return kept.select(
        "year",
        "month",
        "trip_count",
        F.avg("trip_count").over(Window.partitionBy("year")).alias("monthly_avg"),
        F.make_date("year", "month", F.lit(1)).alias("period"),
    )


def quarter_hour_profile(hourly: DataFrame) -> DataFrame:
    """Mean trips per hourly bucket for each (quarter, hour), zero-filled to 96 rows.

    Hours missing on a day do not count as zero in the mean; combinations with
    no bucket at all are 0.
    """
    means = hourly.groupBy(quarter_of("date").alias("quarter"), "trip_hour").agg(
        F.avg("trip_count").alias("avg_trip_count")
    )
    grid = hourly.sparkSession.range(96).select(
        (F.col("id") / 24).cast("long").alias("quarter_idx"), (F.col("id") % 24).alias("trip_hour")
    ).select((F.col("quarter_idx") + 1).alias("quarter"), "trip_hour")
    # At most 96 (quarter, hour) rows.
    return grid.join(broadcast_bounded(means), ["quarter", "trip_hour"], "left").select(
        "quarter", "trip_hour", F.coalesce("avg_trip_count", F.lit(0.0)).alias("avg_trip_count")
    )


# --- capacity and areas --------------------------------------------------------


def capacity_kpis(static: DataFrame) -> DataFrame:
    """Distinct station names, total and mean docks over stations with docks."""
    return (
        static.where(F.col("docks_count") > 0)
        .agg(
            F.countDistinct(unicode_trim("station_name")).alias("total_stations"),
            F.sum("docks_count").alias("total_docks"),
            F.avg("docks_count").alias("avg_docks_per_station"),
        )
    )


def busiest_station(static: DataFrame, top: DataFrame) -> DataFrame:
    """The station with docks with the highest traffic per day, a year counted as 365 days."""
    years = top.select(F.countDistinct("year")).scalar()
    totals = station_totals(top).select(F.col("station_name").alias("_name"), "total_trips")
    stations = static.where(F.col("docks_count") > 0).select(
        "station_name", unicode_trim("station_name").alias("_key")
    )
    j = stations.join(totals, F.col("_key") == F.col("_name"), "left").select(
        "station_name", F.coalesce("total_trips", F.lit(0)).cast("long").alias("total_trips")
    )
    scored = j.withColumn("avg_daily_trips", F.try_divide(F.col("total_trips"), years * DAYS_PER_YEAR))
    return scored.orderBy(F.desc_nulls_last("avg_daily_trips"), F.asc("station_name")).limit(1)


def _area_totals(top: DataFrame) -> DataFrame:
    return (
        top.where(F.col("station_area").isNotNull())
        .groupBy("station_area")
        .agg(F.sum(F.col("trips_started") + F.col("trips_ended")).cast("long").alias("total_trips"))
    )


def area_kpis(top: DataFrame) -> DataFrame:
    """Busiest area by departures plus arrivals, its share, and station and area counts; one row also without areas."""
    station_count = top.select(F.countDistinct("station_name")).scalar()
    area_count = top.select(F.countDistinct("station_area")).scalar()
    busiest = F.min(F.struct((-F.col("total_trips")).alias("fewest"), "station_area", "total_trips"))
    best = _area_totals(top).agg(busiest.alias("best"), F.sum("total_trips").alias("all_trips"))
    return best.select(
        F.col("best.station_area").alias("top_area"),
        F.col("best.total_trips").alias("top_area_trips"),
        (100.0 * F.col("best.total_trips") / F.col("all_trips")).alias("top_area_share_pct"),
        station_count.alias("station_count"),
        area_count.alias("area_count"),
    )


def top_stations_by_daily_traffic(top: DataFrame, daily: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` names by all-time traffic over the calendar span of the daily table."""
    days = daily.select(F.datediff(F.max("date"), F.min("date")) + 1).scalar()
    t = station_totals(top).select(
        "station_name",
        "trips_started",
        "trips_ended",
        F.col("total_trips").alias("total_traffic"),
        F.try_divide(F.col("total_trips"), days).alias("avg_daily_traffic"),
    )
    r = _ranked(t, [F.desc_nulls_last("avg_daily_traffic"), F.asc("station_name")], n)
    return r.select("rank", "station_name", "trips_started", "trips_ended", "total_traffic", "avg_daily_traffic")


def top_areas(top: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest areas, lettered A, B, C... by rank."""
    r = _ranked(_area_totals(top), [F.desc("total_trips"), F.asc("station_area")], n)
    return r.select(F.char(F.col("rank") + 64).alias("area_letter"), "station_area", "total_trips")


def top_stations_per_area(top: DataFrame, n: int = 5, k: int = 5) -> DataFrame:
    """In each top area, the ``k`` busiest station-month rows with a marker weight.

    weight = total / (area's largest total) * 40 + 5.  The per-area ranking is a
    window with a rank filter, which Spark runs as a partial top-k before the
    shuffle.
    """
    # At most ``n`` areas.
    areas = broadcast_bounded(top_areas(top, n).select("station_area", "area_letter"))
    rows = top.join(areas, "station_area", "inner").withColumn(
        "total_trips", F.col("trips_started") + F.col("trips_ended")
    )
    w = Window.partitionBy("station_area").orderBy(
        F.desc("total_trips"), F.asc("station_id"), F.asc("year"), F.asc("month")
    )
    best = rows.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    area_max = F.max("total_trips").over(Window.partitionBy("station_area"))
    return best.select(
        "station_area",
        "area_letter",
        "rank",
        "station_id",
        "station_name",
        "year",
        "month",
        "latitude",
        "longitude",
        "total_trips",
        (F.col("total_trips") / area_max * 40 + 5).alias("weight"),
    )


def top_areas_centroid(top: DataFrame, n: int = 5, k: int = 5) -> DataFrame:
    """Unweighted mean position of the busiest station-month rows of the top areas."""
    return top_stations_per_area(top, n, k).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


# --- routes ---------------------------------------------------------------------


def route_matrix(routes: DataFrame, hour: int = 8, n: int = 10) -> DataFrame:
    """Origin-destination counts at one hour among the top origins and destinations.

    Pairs are kept when the origin is a top-``n`` origin and the destination a
    top-``n`` destination (ranked separately).  The result is zero-filled over
    the surviving names, in long form: at most ``n * n`` rows.
    """
    at_hour = routes.where(
        (F.col("trip_hour") == hour)
        & F.col("start_station_name").isNotNull()
        & F.col("end_station_name").isNotNull()
    )
    pairs = at_hour.groupBy("start_station_name", "end_station_name").agg(
        F.sum("trip_count").cast("long").alias("trip_count")
    )

    def top_names(col: str) -> DataFrame:
        totals = pairs.groupBy(col).agg(F.sum("trip_count").alias("_t"))
        # At most ``n`` names.
        return broadcast_bounded(totals.orderBy(F.desc("_t"), F.asc(col)).limit(n).select(col))

    kept = pairs.join(top_names("start_station_name"), "start_station_name", "left_semi").join(
        top_names("end_station_name"), "end_station_name", "left_semi"
    )
    ends = kept.select(F.sort_array(F.collect_set("end_station_name"))).scalar()
    grid = kept.select("start_station_name").distinct().select(
        "start_station_name", F.explode(ends).alias("end_station_name")
    )
    # ``kept`` holds at most n x n pairs.
    return grid.join(broadcast_bounded(kept), ["start_station_name", "end_station_name"], "left").select(
        "start_station_name", "end_station_name", F.coalesce("trip_count", F.lit(0)).alias("trip_count")
    )


def _year_month(df: DataFrame) -> Column:
    return F.col("year") * 100 + F.col("month")


def recent_months(routes: DataFrame, n: int = 12, year_month: int | None = None) -> DataFrame:
    """Route rows of the last ``n`` year-months present, or of one chosen ``year_month``."""
    if year_month is not None:
        return routes.where(_year_month(routes) == year_month)
    ym = routes.select(_year_month(routes).alias("_ym")).distinct().orderBy(F.desc("_ym")).limit(n)
    # At most ``n`` year-months.
    return routes.join(broadcast_bounded(ym), _year_month(routes) == F.col("_ym"), "left_semi")


def least_used_stations(
    recent: DataFrame, static: DataFrame, n: int = 10, include_departure_only: bool = False
) -> DataFrame:
    """The ``n`` stations with docks with the least arrivals plus departures.

    By default only names with arrivals are ranked (a departure-only name drops
    out, as on the dashboard); ``include_departure_only`` keeps them with an
    inflow of 0.
    """
    inflow = (
        recent.where(F.col("end_station_name").isNotNull())
        .groupBy(unicode_trim("end_station_name").alias("station_name"))
        .agg(F.sum("trip_count").cast("long").alias("inflow"))
    )
    outflow = (
        recent.where(F.col("start_station_name").isNotNull())
        .groupBy(unicode_trim("start_station_name").alias("station_name"))
        .agg(F.sum("trip_count").cast("long").alias("outflow"))
    )
    how = "full" if include_departure_only else "left"
    flows = inflow.join(outflow, "station_name", how).select(
        "station_name",
        F.coalesce("inflow", F.lit(0)).alias("inflow"),
        F.coalesce("outflow", F.lit(0)).alias("outflow"),
    )
    flows = flows.withColumn("total_traffic", F.col("inflow") + F.col("outflow"))
    docked = _with_docks(flows, static)
    r = _ranked(docked, [F.asc("total_traffic"), F.asc("station_name"), F.asc("docks_count")], n)
    return r.select("rank", "station_name", "inflow", "outflow", "total_traffic", "docks_count")


def hourly_net_flow(recent: DataFrame, hour: int = 8) -> DataFrame:
    """Per station name and day at one departure hour: inflow, outflow and net.

    Both roles are exploded and aggregated once; arrivals use the departure
    hour.  A NULL name is skipped for that role only; a missing side is 0.
    """
    at_hour = recent.where(F.col("trip_hour") == hour)
    roles = at_hour.select(
        "year",
        "month",
        "day",
        F.explode(
            F.array(
                F.struct(
                    unicode_trim("end_station_name").alias("station_name"),
                    F.col("trip_count").alias("inflow"),
                    F.lit(0).cast("long").alias("outflow"),
                ),
                F.struct(
                    unicode_trim("start_station_name").alias("station_name"),
                    F.lit(0).cast("long").alias("inflow"),
                    F.col("trip_count").alias("outflow"),
                ),
            )
        ).alias("r"),
    ).select("year", "month", "day", "r.*")
    agg = (
        roles.where(F.col("station_name").isNotNull())
        .groupBy("station_name", "year", "month", "day")
        .agg(F.sum("inflow").cast("long").alias("inflow"), F.sum("outflow").cast("long").alias("outflow"))
    )
    return agg.select(
        "station_name",
        "year",
        "month",
        "day",
        F.lit(hour).cast("long").alias("trip_hour"),
        "inflow",
        "outflow",
        (F.col("inflow") - F.col("outflow")).alias("net_flow"),
    )


def station_utilization(flow: DataFrame, static: DataFrame) -> DataFrame:
    """Per station with docks: mean hourly inflow, outflow and net over active days, per dock."""
    means = flow.groupBy("station_name").agg(
        F.avg("inflow").alias("avg_hourly_inflow"),
        F.avg("outflow").alias("avg_hourly_outflow"),
        F.avg("net_flow").alias("avg_hourly_net"),
    )
    j = _with_docks(means, static)
    d = F.col("docks_count")
    return j.select(
        "station_name",
        "docks_count",
        "avg_hourly_inflow",
        "avg_hourly_outflow",
        "avg_hourly_net",
        (F.col("avg_hourly_net") / d).alias("utilization_net"),
        (F.col("avg_hourly_inflow") / d).alias("utilization_inflow"),
        (F.col("avg_hourly_outflow") / d).alias("utilization_outflow"),
        ((F.col("avg_hourly_inflow") + F.col("avg_hourly_outflow")) / d).alias("utilization_total"),
    )


def _label() -> Column:
    return F.format_string("%s (%d docks)", F.col("station_name"), F.col("docks_count"))


def top_imbalanced_stations(util: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the largest absolute net utilisation, sign kept."""
    r = _ranked(util, [F.desc(F.abs("utilization_net")), F.asc("station_name"), F.asc("docks_count")], n)
    return r.select("rank", "station_name", "docks_count", "utilization_net", _label().alias("station_label"))


def top_utilized_stations(util: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the highest total utilisation per dock."""
    r = _ranked(util, [F.desc("utilization_total"), F.asc("station_name"), F.asc("docks_count")], n)
    return r.select("rank", "station_name", "docks_count", "utilization_total", _label().alias("station_label"))


# --- duration buckets ---------------------------------------------------------


def duration_buckets(hourly: DataFrame) -> DataFrame:
    """Hourly buckets with a mean trip length in (0, 60] minutes, as ``duration_min``."""
    m = F.col("avg_duration_minutes")
    return hourly.where((m > 0) & (m <= 60)).withColumn("duration_min", m)


def _full_year_no_fallback(buckets: DataFrame) -> Column:
    full = _months_per_year(buckets).where(F.col("_months") == 12).agg(F.max("year"))
    return full.scalar()


def _pct(cond: Column, within: Column) -> Column:
    return F.try_divide(100.0 * F.count_if(within & cond), F.count_if(within))


def duration_kpis(buckets: DataFrame) -> DataFrame:
    """One row of bucket duration headlines; every bucket weighs the same.

    Share of buckets at most 30 minutes; share above 30 in the latest year with
    all 12 months (no fallback) and in the year before, and the change; exact
    medians overall and in that year.  Nothing is rounded.  The median is exact
    over hourly buckets, whose number is bounded by the calendar span.
    """
    y = _full_year_no_fallback(buckets)
    b = buckets.withColumn("_kpi", y)
    d = F.col("duration_min")
    in_kpi = F.col("year") == F.col("_kpi")
    in_prev = F.col("year") == F.col("_kpi") - 1
    agg = b.agg(
        _pct(d <= 30, F.lit(True)).alias("pct_le_30"),
        _pct(d > 30, in_kpi).alias("pct_gt_30_latest"),
        _pct(d > 30, in_prev).alias("pct_gt_30_prev"),
        F.percentile(d, 0.5).alias("median_all"),
        F.percentile(F.when(in_kpi, d), 0.5).alias("median_latest"),
    )
    return agg.select(
        "pct_le_30",
        y.alias("kpi_year"),
        "pct_gt_30_latest",
        "pct_gt_30_prev",
        (F.col("pct_gt_30_latest") - F.col("pct_gt_30_prev")).alias("pct_gt_30_change"),
        "median_all",
        "median_latest",
    )


def top_duration_year(buckets: DataFrame) -> DataFrame:
    """The year whose buckets have the highest mean ``duration_min``."""
    per_year = buckets.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.avg("duration_min").alias("avg_duration_min")
    )
    return per_year.orderBy(F.desc("avg_duration_min"), F.asc("year")).limit(1)


def duration_band_share(buckets: DataFrame, year: int | None = None) -> DataFrame:
    """Buckets per right-closed band (edges 0, 5, 15, 30, 45, 60 minutes), always six rows.

    ``pct`` is rounded to one decimal with exact halves to even, NULL when there
    are no buckets.
    """
    b = buckets if year is None else buckets.where(F.col("year") == year)
    total = b.select(F.count(F.lit(1))).scalar()
    counts = b.groupBy(minutes_band_order("duration_min").alias("band_order")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    labels = F.array(*[F.lit(x) for x in BAND_LABELS])
    bands = buckets.sparkSession.range(1, len(BAND_LABELS) + 1).select(
        F.col("id").alias("band_order"), F.element_at(labels, F.col("id").cast("int")).alias("duration_band")
    )
    # At most six bands (plus NULL).
    j = bands.join(broadcast_bounded(counts), "band_order", "left").select(
        "band_order", "duration_band", F.coalesce("_n", F.lit(0)).alias("trip_count"), total.alias("_total")
    )
    return j.select(
        "band_order",
        "duration_band",
        "trip_count",
        round_ratio_half_even("trip_count * 100", "_total", 1).alias("pct"),
    )


def duration_distribution(buckets: DataFrame) -> DataFrame:
    """Count, min, quartiles (linear interpolation), max and mean of ``duration_min``."""
    d = F.col("duration_min")
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return buckets.agg(
        F.count(d).alias("bucket_count"),
        F.min(d).alias("min"),
        q.alias("_q"),
        F.max(d).alias("max"),
        F.avg(d).alias("mean"),
    ).select(
        "bucket_count",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
        "mean",
    )


def duration_by_hour(buckets: DataFrame) -> DataFrame:
    """Unweighted mean ``duration_min`` per hour of day present."""
    return buckets.groupBy("trip_hour").agg(F.avg("duration_min").alias("avg_duration_min"))


def available_periods(buckets: DataFrame, routes: DataFrame) -> DataFrame:
    """Valid period choices: bucket years, and route year-months as ``YYYY-MM``."""
    years = buckets.where(F.col("year").isNotNull()).select("year").distinct().select(
        F.lit("year").alias("grain"),
        F.col("year").cast("string").alias("period"),
        F.col("year").alias("sort_key"),
    )
    months = routes.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select("year", "month").distinct().select(
        F.lit("month").alias("grain"),
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period"),
        (F.col("year") * 100 + F.col("month")).alias("sort_key"),
    )
    return years.unionByName(months)
