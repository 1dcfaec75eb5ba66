"""Summaries and checks over the raw on-time flight history.

Every function takes the history as a DataFrame with the columns of
``contrail.sources.schemas.FLIGHT_HISTORY`` and returns a DataFrame. All work
is expressed with built-in expressions, so it runs as partial (map-side) plus
final aggregation and stays inside whole-stage code generation. Repeated rows
are counted each time unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.calendar import iso_weekday, parse_iso_date
from contrail.functions.clocks import (clock_hour, clock_is_short, clock_is_well_formed,
                                       clock_minutes)
from contrail.functions.delays import delay_class
from contrail.sources.schemas import FLIGHT_COLUMNS

CLOCK_COLUMNS = ["CRSDepTime", "CRSArrTime", "DepTime", "ArrTime"]


def _ratio(numerator, denominator):
    return F.when(denominator > 0, numerator / denominator)


def _stack(df: DataFrame, pairs: list[tuple[str, str]], key: str, value: str) -> DataFrame:
    """Turn one wide row of counts into (key, value) rows."""
    args = ", ".join(f"'{label}', `{column}`" for label, column in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {args}) as (`{key}`, `{value}`)")


# ---------------------------------------------------------------- catalogue

def monthly_flight_totals(flights: DataFrame) -> DataFrame:
    """Flights per (Year, Month), repeated rows included, in calendar order."""
    return (flights.groupBy("Year", "Month")
            .agg(F.count(F.lit(1)).alias("total_flights"))
            .orderBy("Year", "Month"))


def flights_per_airplane(flights: DataFrame) -> DataFrame:
    """For each non-null tail number, its flights sorted by date then codes.

    Entries are sorted on (FlightDate, Carrier, FlightNum, Origin, Dest) as text,
    nulls first, and then re-shaped to the display field order.
    """
    keyed = F.struct("FlightDate", "Carrier", "FlightNum", "Origin", "Dest")
    shown = "transform(sorted, e -> named_struct('Carrier', e.Carrier, 'FlightDate', e.FlightDate, " \
            "'FlightNum', e.FlightNum, 'Origin', e.Origin, 'Dest', e.Dest))"
    return (flights.where(F.col("TailNum").isNotNull())
            .groupBy("TailNum")
            .agg(F.array_sort(F.collect_list(keyed)).alias("sorted"))
            .select("TailNum", F.expr(shown).alias("Flights")))


def airplanes_per_carrier(flights: DataFrame) -> DataFrame:
    """Distinct tail numbers flown by each carrier, sorted, with their count."""
    pairs = flights.select("Carrier", "TailNum").distinct()
    return (pairs.groupBy("Carrier")
            .agg(F.array_sort(F.collect_list("TailNum")).alias("TailNumbers"))
            .withColumn("FleetCount", F.size("TailNumbers").cast("bigint")))


# Band edges of the weather-delay bar chart, in minutes.
WEATHER_DELAY_EDGES = (0, 15, 30, 60, 120, 240)


def delay_histogram(flights: DataFrame, column: str = "WeatherDelay",
                    edges: tuple[float, ...] = WEATHER_DELAY_EDGES) -> DataFrame:
    """Rows per left-closed band of ``column`` (non-null values), labelled ``low-high`` and ``top+``.

    Every band is reported, empty ones with 0; values below the first edge go
    to an extra ``<first`` band that appears only when it holds rows. One
    aggregation pass, no join.
    """
    value = F.col(column)

    def label(x):
        return str(int(x)) if float(x).is_integer() else str(x)

    bands = [(f"{label(lo)}-{label(hi)}", (value >= lo) & (value < hi)) for lo, hi in zip(edges, edges[1:])]
    bands.append((f"{label(edges[-1])}+", value >= edges[-1]))
    below = f"<{label(edges[0])}"
    bands.append((below, value < edges[0]))
    counts = flights.where(value.isNotNull()).agg(
        *[F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(bands)])
    stacked = _stack(counts, [(name, f"b{i}") for i, (name, _) in enumerate(bands)], "label", "value")
    return stacked.where((F.col("label") != below) | (F.col("value") > 0))


def weather_delay_histogram(flights: DataFrame) -> DataFrame:
    """Flights by weather-delay band (left-closed edges 0, 15, 30, 60, 120, 240)."""
    return delay_histogram(flights, "WeatherDelay", WEATHER_DELAY_EDGES)


# ---------------------------------------------------------------- cleaning

def dealt_by_content(flights: DataFrame) -> DataFrame:
    """The same rows with equal ones in one partition, e.g. to find distinct rows.

    Grouping then needs no further shuffle. A task holds the distinct rows of its partition only; straight from a
    well-compressed file it would first have to hold those of a whole file split.
    """
    return flights.repartition(*FLIGHT_COLUMNS)


def dedupe_flight_history(flights: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal) with the number of copies."""
    return dealt_by_content(flights).groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


QUALITY_CHECKS: list[str] = (
    ["repeated_row"] + [f"null_{c}" for c in FLIGHT_COLUMNS]
    + [f"bad_clock_{c}" for c in CLOCK_COLUMNS] + [f"short_clock_{c}" for c in CLOCK_COLUMNS]
    + ["date_mismatch", "same_airports", "delay_time_mismatch"])


def _quality_conditions() -> dict:
    conditions = {f"null_{c}": F.col(c).isNull() for c in FLIGHT_COLUMNS}
    for c in CLOCK_COLUMNS:
        conditions[f"bad_clock_{c}"] = F.col(c).isNotNull() & ~clock_is_well_formed(F.col(c))
        conditions[f"short_clock_{c}"] = clock_is_short(F.col(c))
    day = parse_iso_date(F.col("FlightDate"))
    agrees = (F.year(day).eqNullSafe(F.col("Year")) & F.month(day).eqNullSafe(F.col("Month"))
              & F.dayofmonth(day).eqNullSafe(F.col("DayofMonth"))
              & iso_weekday(day).eqNullSafe(F.col("DayOfWeek")))
    conditions["date_mismatch"] = day.isNull() | ~agrees
    conditions["same_airports"] = F.col("Origin") == F.col("Dest")
    conditions["delay_time_mismatch"] = F.col("DepDelay").isNull() != F.col("DepTime").isNull()
    return conditions


def flight_history_quality_report(flights: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, one row per check (0 included).

    The history is first collapsed to distinct rows with their copy counts
    (one shuffle); every per-row check is then a weighted
    count over the distinct rows, and 'repeated_row' is the sum of extra copies.
    """
    distinct = dedupe_flight_history(flights)
    copies = F.col("copies")
    conditions = _quality_conditions()
    sums = [F.sum(copies - 1).alias("repeated_row")]
    sums += [F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in conditions.items()]
    totals = distinct.agg(*sums)
    totals = totals.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in QUALITY_CHECKS])
    return _stack(totals, [(n, n) for n in QUALITY_CHECKS], "check", "failing_rows")


# ---------------------------------------------------------------- delays

def carrier_monthly_on_time(flights: DataFrame) -> DataFrame:
    """Per carrier and month: flights, cancellations, on-time arrivals, mean delay."""
    arr = F.col("ArrDelay")
    agg = flights.groupBy("Carrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("DepDelay").isNull()).alias("cancelled"),
        F.count(arr).alias("arrived"),
        F.count_if(arr < 15).alias("on_time"),
        F.avg(arr).alias("mean_arr_delay"))
    return agg.select("Carrier", "Year", "Month", "flights", "cancelled", "arrived", "on_time",
                      _ratio(F.col("on_time"), F.col("arrived")).alias("on_time_share"),
                      "mean_arr_delay")


def carrier_monthly_rank(flights: DataFrame) -> DataFrame:
    """Carriers ranked within each month by on-time share (ties share a rank)."""
    monthly = carrier_monthly_on_time(flights).where(F.col("arrived") >= 1)
    by_month = Window.partitionBy("Year", "Month").orderBy(F.col("on_time_share").desc())
    return monthly.select("Year", "Month", "Carrier", "on_time_share",
                          F.rank().over(by_month).cast("int").alias("rank"))


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Departure and arrival delay summary per directed route."""
    arr = F.col("ArrDelay")
    return flights.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg(arr).alias("mean_arr_delay"),
        _ratio(F.count_if(arr >= 15), F.count(arr)).alias("late_share"),
        F.max(arr).alias("max_arr_delay"))


def airport_hourly_delay(flights: DataFrame) -> DataFrame:
    """Departure delay by origin and scheduled hour (rows with unusable clocks left out)."""
    dep = F.col("DepDelay")
    return (flights.withColumn("hour", clock_hour(F.col("CRSDepTime")))
            .where(F.col("hour").isNotNull())
            .groupBy("Origin", "hour").agg(
                F.count(F.lit(1)).alias("flights"),
                F.avg(dep).alias("mean_dep_delay"),
                _ratio(F.count_if(dep >= 15), F.count(dep)).alias("delayed_share")))


def route_class_mix(flights: DataFrame) -> DataFrame:
    """Per route, arrived flights in each of the four arrival-delay classes."""
    cls = delay_class(F.col("ArrDelay"))
    return (flights.where(F.col("ArrDelay").isNotNull())
            .groupBy("Origin", "Dest")
            .agg(*[F.count_if(cls == k).alias(f"class{k}") for k in range(4)],
                 F.count(F.lit(1)).alias("flights")))


DISTANCE_BANDS = [("0-250", 0, 250), ("250-500", 250, 500), ("500-1000", 500, 1000),
                  ("1000-2000", 1000, 2000), ("2000+", 2000, None)]


def distance_band(distance):
    """Left-closed distance band label in miles; negative distances are '<0'."""
    expr = F.when(distance < 0, F.lit("<0"))
    for label, low, high in DISTANCE_BANDS:
        expr = expr.when(distance < high, F.lit(label)) if high is not None else expr.otherwise(F.lit(label))
    return expr


def distance_band_delay(flights: DataFrame) -> DataFrame:
    """Arrival delay and on-time share by distance band."""
    arr = F.col("ArrDelay")
    return (flights.where(F.col("Distance").isNotNull())
            .withColumn("band", distance_band(F.col("Distance")))
            .groupBy("band").agg(
                F.count(F.lit(1)).alias("flights"),
                F.avg(arr).alias("mean_arr_delay"),
                _ratio(F.count_if(arr < 15), F.count(arr)).alias("on_time_share")))


def rolling_route_delay_7d(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of each route over the trailing seven calendar days.

    Rows are first reduced to one per (route, day) with a sum and a count, so
    the window only ever sees one row per day of a route, however busy it is.
    """
    daily = (flights.where(F.col("ArrDelay").isNotNull())
             .withColumn("day", parse_iso_date(F.col("FlightDate")))
             .groupBy("Origin", "Dest", "day")
             .agg(F.sum("ArrDelay").alias("total"), F.count(F.lit(1)).alias("n")))
    trailing = (Window.partitionBy("Origin", "Dest")
                .orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select(
        "Origin", "Dest", F.col("day").alias("FlightDate"),
        F.sum("n").over(trailing).alias("window_flights"),
        (F.sum("total").over(trailing) / F.sum("n").over(trailing)).alias("mean_arr_delay"))


def carrier_route_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of the flights on every directed route, ranked within the route.

    Flights are counted per (route, carrier) first, so the window only sees
    one row per carrier of a route. Ties share a rank.
    """
    counts = flights.groupBy("Origin", "Dest", "Carrier").agg(F.count(F.lit(1)).alias("flights"))
    route_w = Window.partitionBy("Origin", "Dest")
    return counts.select(
        "Origin", "Dest", "Carrier", "flights",
        (F.col("flights") / F.sum("flights").over(route_w)).alias("share"),
        F.rank().over(route_w.orderBy(F.col("flights").desc())).cast("int").alias("rank"))


def route_on_time_trend(flights: DataFrame) -> DataFrame:
    """Per route, the on-time arrival share overall and in its first and last month with arrivals.

    ``change`` (last month's share minus the first month's) tells routes that
    got worse from routes that improved. Rows are first reduced to one per
    route-month, so the per-route step sees at most one row per month.
    """
    arr = F.col("ArrDelay")
    monthly = (flights.where(arr.isNotNull())
               .groupBy("Origin", "Dest", "Year", "Month")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(arr < 15).alias("on_time"))
               .withColumn("m", F.col("Year") * 12 + F.col("Month") - 1)
               .withColumn("share", F.col("on_time") / F.col("n")))
    trend = monthly.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("n").alias("arrived"),
        (F.sum("on_time") / F.sum("n")).alias("on_time_share"),
        F.min_by("share", "m").alias("first_month_share"),
        F.max_by("share", "m").alias("last_month_share"))
    return trend.withColumn("change", F.col("last_month_share") - F.col("first_month_share"))


def route_month_over_month(flights: DataFrame) -> DataFrame:
    """Each route's monthly mean arrival delay beside the previous calendar month's."""
    monthly = (flights.where(F.col("ArrDelay").isNotNull())
               .groupBy("Origin", "Dest", "Year", "Month")
               .agg(F.avg("ArrDelay").alias("mean_arr_delay"))
               .withColumn("m", F.col("Year") * 12 + F.col("Month") - 1))
    ordered = Window.partitionBy("Origin", "Dest").orderBy("m")
    prev = F.when(F.lag("m").over(ordered) == F.col("m") - 1, F.lag("mean_arr_delay").over(ordered))
    return (monthly.withColumn("prev_mean_arr_delay", prev)
            .select("Origin", "Dest", "Year", "Month", "mean_arr_delay", "prev_mean_arr_delay",
                    (F.col("mean_arr_delay") - F.col("prev_mean_arr_delay")).alias("change")))


# ---------------------------------------------------------------- airplanes

# Exact repeats of one leg are expanded back in chunks of at most this many rows.
COPY_CHUNK = 100_000


def _tail_legs(flights: DataFrame, repeats: bool = True) -> DataFrame:
    """Legs of each airplane-day in scheduled departure order, with the previous leg attached.

    With ``repeats`` exact repeats are separate legs with consecutive numbers, otherwise they count once. Rows are
    shuffled once, by airplane and day: there repeats are collapsed into one row with a copy count, distinct legs are
    put in order, and each leg is expanded back into its copies, in chunks so that no array grows with their number.
    The previous leg of a repeat's second and later copies is the leg itself.
    """
    legs = flights.where(F.col("TailNum").isNotNull() & clock_minutes(F.col("CRSDepTime")).isNotNull())
    distinct = (legs.repartition("TailNum", "FlightDate").groupBy(*FLIGHT_COLUMNS)
                .agg((F.count(F.lit(1)) if repeats else F.lit(1).cast("bigint")).alias("copies"))
                .withColumn("dep_min", clock_minutes(F.col("CRSDepTime"))).withColumn("arr_min", clock_minutes(F.col("CRSArrTime"))))
    rest = [c for c in FLIGHT_COLUMNS if c not in ("TailNum", "FlightDate", "Origin", "Dest", "FlightNum", "Carrier")]
    order = [F.col(c).asc_nulls_first() for c in ["dep_min", "Origin", "Dest", "FlightNum", "Carrier"] + rest]
    day = Window.partitionBy("TailNum", "FlightDate").orderBy(*order)
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.select(
        "*", F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("before"),
        F.lag("Dest").over(day).alias("lag_dest"), F.lag("ArrDelay").over(day).alias("lag_arr_delay"),
        F.lag("arr_min").over(day).alias("lag_arr_min"))
    last_chunk = F.floor((F.col("copies") - 1) / COPY_CHUNK).cast("bigint")
    chunks = ranked.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    copy_no = F.col("chunk") * COPY_CHUNK + F.col("j")
    in_chunk = F.least(F.lit(COPY_CHUNK).cast("bigint"), F.col("copies") - F.col("chunk") * COPY_CHUNK)
    expanded = chunks.withColumn("j", F.explode(F.sequence(F.lit(1).cast("bigint"), in_chunk)))
    first = copy_no == 1
    return expanded.select(
        *FLIGHT_COLUMNS, "dep_min", "arr_min",
        (F.col("before") + copy_no).cast("int").alias("leg_no"),
        F.when(first, F.col("lag_dest")).otherwise(F.col("Dest")).alias("prev_dest"),
        F.when(first, F.col("lag_arr_delay")).otherwise(F.col("ArrDelay")).alias("prev_arr_delay"),
        (F.col("dep_min") - F.when(first, F.col("lag_arr_min")).otherwise(F.col("arr_min")))
        .cast("int").alias("turnaround_minutes"))


def tail_rotations(flights: DataFrame) -> DataFrame:
    """Each airplane's legs per day in departure order, with the previous leg's
    destination, arrival delay and scheduled turnaround."""
    return _tail_legs(flights).select(
        "TailNum", "FlightDate", "leg_no", "Carrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "ArrDelay",
        "prev_dest", "prev_arr_delay", "turnaround_minutes")


def tail_delay_propagation(flights: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """How often a late inbound leg makes the airplane's next departure late, per carrier.

    Legs with a previous leg the same day and both delays known count.
    ``late_inbound`` legs follow a previous arrival at least ``late_minutes``
    late; ``propagated`` of those also depart at least ``late_minutes`` late.
    Repeated records count once: a leg is never its own inbound leg.
    """
    legs = _tail_legs(flights, repeats=False).where(F.col("prev_arr_delay").isNotNull() & F.col("DepDelay").isNotNull())
    inbound_late = F.col("prev_arr_delay") >= late_minutes
    return legs.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(inbound_late).alias("late_inbound"),
        F.count_if(inbound_late & (F.col("DepDelay") >= late_minutes)).alias("propagated"),
        F.avg(F.when(inbound_late, F.col("DepDelay"))).alias("mean_dep_delay_after_late"),
        F.avg(F.when(~inbound_late, F.col("DepDelay"))).alias("mean_dep_delay_after_on_time"),
        F.avg("turnaround_minutes").alias("mean_turnaround_minutes"),
    ).withColumn("propagation_share",
                 F.when(F.col("late_inbound") > 0, F.col("propagated") / F.col("late_inbound")))


def tail_utilization(flights: DataFrame) -> DataFrame:
    """Legs, days flown, air time, first/last date and carriers per airplane.

    Rows are first reduced per (tail, day, carrier), so the distinct counts run
    over a few rows per airplane-day rather than over every leg.
    """
    per_day = (flights.where(F.col("TailNum").isNotNull())
               .groupBy("TailNum", "FlightDate", "Carrier")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("AirTime").alias("air")))
    day = parse_iso_date(F.col("FlightDate"))
    return per_day.groupBy("TailNum").agg(
        F.sum("n").alias("flights"),
        F.count_distinct("FlightDate").alias("days_flown"),
        F.coalesce(F.sum("air"), F.lit(0.0)).alias("air_minutes"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_distinct("Carrier").alias("carriers"))


# ---------------------------------------------------------------- network

def airport_connectivity(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and distinct connected airports per airport."""
    routes = flights.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("n"))
    out = (routes.where(F.col("Origin").isNotNull()).groupBy(F.col("Origin").alias("airport"))
           .agg(F.sum("n").alias("flights_out"), F.count("Dest").alias("routes_out")))
    inn = (routes.where(F.col("Dest").isNotNull()).groupBy(F.col("Dest").alias("airport"))
           .agg(F.sum("n").alias("flights_in"), F.count("Origin").alias("routes_in")))
    joined = out.join(inn, "airport", "full")
    return joined.select("airport",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["flights_out", "flights_in", "routes_out", "routes_in"]])


# ---------------------------------------------------------------- features

def route_distances(flights: DataFrame) -> DataFrame:
    """Mean distance of every directed airport pair flown (nulls ignored)."""
    return (flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .groupBy("Origin", "Dest").agg(F.avg("Distance").alias("Distance")))


def sort_routes(distances: DataFrame, descending: bool = False) -> DataFrame:
    """Routes by distance (ascending or descending), airport pair as tie-break."""
    by = F.col("Distance").desc_nulls_last() if descending else F.col("Distance").asc_nulls_first()
    return distances.orderBy(by, "Origin", "Dest")


def distinct_routes(routes: DataFrame) -> DataFrame:
    """Drop repeated route rows, e.g. after appending the same distance file twice."""
    return routes.distinct()
