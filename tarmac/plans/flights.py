"""Jobs over the delivered flight lines: counts, routes, delays by group,
filters, joins with the airport lookup.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame. Records follow the lenient reading of
:func:`tarmac.sources.ontime.ontime_records`: lines with 29 fields that are
not headers, repeated lines counted each time, unusable numbers null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import aggregates as agg
from tarmac.operators.filters import filter_contains, filter_equals
from tarmac.operators.joins import MAX_BROADCAST_ROWS, attach_group_count, lookup
from tarmac.plans.common import GROUP_KEYS, ROUTE_KEYS, busiest_origin, flight_records
from tarmac.session import fresh_dir, setting
from tarmac.sources.tables import read_lines, read_table
from tarmac.sources.writers import publish_table

CAUSE_FIELDS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                "late_aircraft_delay"]


def count_ontime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line (headers, blank and junk included) and the number
    of files."""
    lines = read_lines(spark, data_dir)
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.countDistinct("src_file").alias("n_files"))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per (origin, dest); null codes form their own route."""
    recs = flight_records(spark, data_dir, fields=ROUTE_KEYS)
    return agg.count_by_key(recs, ROUTE_KEYS, name="n_flights")


def departures_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departing flights per origin: a small table usable as a dictionary."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    return agg.count_by_key(recs, ["origin"], name="n_flights")


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null origin codes, compared exactly."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    return agg.distinct_keys(recs, ["origin"])


def top_route(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k busiest routes, ranked; ties by origin then dest, nulls last."""
    counts = route_counts(spark, data_dir)
    return agg.top_k(counts, k, by="n_flights", keys=ROUTE_KEYS)


def peek_route_counts(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """A few route counts for a look, in no promised order (no sort)."""
    return route_counts(spark, data_dir).limit(n)


def delay_sum_count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and number of valid arrival delays per carrier, month, origin and
    destination."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.group_sum_count(recs, GROUP_KEYS, "arr_delay",
                               sum_name="sum_delay", count_name="n_valid")


def mean_delay_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier, month, origin and destination."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.group_mean(recs, GROUP_KEYS, "arr_delay", name="mean_delay")


def median_delay_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median arrival delay per carrier, month, origin and destination."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.group_median(recs, GROUP_KEYS, "arr_delay", name="median_delay")


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median of arrival delay per carrier, month,
    origin and destination, in one aggregate."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.group_summary(recs, GROUP_KEYS, "arr_delay", count_name="n_valid",
                             mean_name="mean_delay", median_name="median_delay")


def delay_summary_by_group(spark: SparkSession, data_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """The headline summary, published as a table and returned as read back."""
    root = out_root or fresh_dir(spark, "delay_summary")
    path = publish_table(delay_summary(spark, data_dir), root)
    return spark.read.parquet(path)


def count_delay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of carrier, month, origin and destination groups with a valid
    delay."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.count_groups(recs, GROUP_KEYS, value="arr_delay")


def delay_values_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid delays of each group as one ascending list, repeats kept."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.group_sorted_values(recs, GROUP_KEYS, "arr_delay", name="delays")


def approx_median_delay_by_group(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median delay per group (rank error about
    1 / accuracy), with a fixed-size sketch per group."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return agg.group_approx_median(recs, GROUP_KEYS, "arr_delay", accuracy=accuracy,
                                   count_name="n_valid", name="approx_median")


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct (origin, dest) routes."""
    recs = flight_records(spark, data_dir, fields=ROUTE_KEYS)
    return agg.approx_distinct(recs, ROUTE_KEYS, name="approx_routes")


def mask_invalid_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record kept; a missing or unusable delay is null and flagged."""
    recs = flight_records(spark, data_dir, fields=GROUP_KEYS + ["arr_delay"])
    return recs.select("src_file", "line_no", "carrier", "month", "origin", "dest",
                       "arr_delay", F.col("arr_delay").isNotNull().alias("valid"))


def origin_contains_filter(spark: SparkSession, data_dir: str,
                           s: str | None = None) -> DataFrame:
    """Record lines whose origin contains ``s`` (default: the busiest
    origin's code, which also finds padded or decorated spellings of it)."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    if s is None:
        s = busiest_origin(recs)
        if not s:
            return recs.filter(F.lit(False)).select("src_file", "line_no", "value")
    return filter_contains(recs, "origin", s).select("src_file", "line_no", "value")


def origin_equals_filter(spark: SparkSession, data_dir: str,
                         code: str | None = None) -> DataFrame:
    """Record lines whose origin equals ``code`` (default: busiest origin)."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    if code is None:
        code = busiest_origin(recs)
    return filter_equals(recs, "origin", code).select("src_file", "line_no", "value")


def collect_origin_matches(spark: SparkSession, data_dir: str,
                           code: str | None = None) -> DataFrame:
    """The matching record lines, fetched to the client and handed back as a
    DataFrame over the local rows.

    Bringing rows to the client is only sensible for one airport's flights;
    :func:`origin_equals_filter` is the distributed form. Lines are alike, so
    they travel compressed.
    """
    matches = origin_equals_filter(spark, data_dir, code)
    with setting(spark, "spark.sql.execution.arrow.compression.codec", "zstd"):
        local = matches.toArrow()
    return spark.createDataFrame(local)


def count_origin_matches(spark: SparkSession, data_dir: str, code: str) -> int:
    """The number of records from one origin (a single count job)."""
    return origin_equals_filter(spark, data_dir, code).count()


def departures_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the number of departures from its origin."""
    recs = flight_records(spark, data_dir, fields=["origin"])
    joined = attach_group_count(recs.select("src_file", "line_no", "origin"), ["origin"],
                                name="n_departures")
    return joined.select("src_file", "line_no", "origin", "n_departures")


def airport_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination airport names and places from the lookup."""
    recs = flight_records(spark, data_dir, fields=ROUTE_KEYS).select(
        "src_file", "line_no", "origin", "dest")
    airports = read_table(spark, data_dir, "airports")
    with_origin = lookup(recs, airports, "origin", "iata",
                         {"airport": "origin_airport", "city": "origin_city",
                          "state": "origin_state"})
    both = lookup(with_origin, airports, "dest", "iata", {"airport": "dest_airport"})
    return both.select("src_file", "line_no", "origin", "dest", "origin_airport",
                       "origin_city", "origin_state", "dest_airport")


def route_delay_with_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and count per route, labelled with airport names.

    The route aggregate is computed first, so the lookup joins touch one row
    per route rather than one per flight.
    """
    recs = flight_records(spark, data_dir, fields=ROUTE_KEYS + ["arr_delay"])
    routes = (recs.filter(F.col("arr_delay").isNotNull()).groupBy(*ROUTE_KEYS)
              .agg(F.count(F.lit(1)).alias("n_valid"),
                   F.avg("arr_delay").alias("mean_delay")))
    airports = read_table(spark, data_dir, "airports")
    named = lookup(routes, airports, "origin", "iata", {"airport": "origin_airport"})
    named = lookup(named, airports, "dest", "iata", {"airport": "dest_airport"})
    return named.select("origin", "dest", "origin_airport", "dest_airport",
                        "n_valid", "mean_delay")


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the five delay-cause minute totals over records that
    report all five causes."""
    recs = flight_records(spark, data_dir, fields=["carrier"] + CAUSE_FIELDS)
    full = recs.dropna(subset=CAUSE_FIELDS)
    return agg.column_sums_array(full, ["carrier"], CAUSE_FIELDS, name="cause_minutes",
                                 count_name="n_flights").select(
        "carrier", "n_flights", F.col("cause_minutes").cast("array<bigint>").alias("cause_minutes"))


def sort_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's 1-based position in origin, src_file, line_no order.

    A global sort range-partitions the records (sampled boundaries, so a hub
    airport is spread by the secondary keys); positions are then the rank
    within a partition plus the sizes of the partitions before it, a small
    per-partition count table. No step puts all rows on one task.
    """
    recs = flight_records(spark, data_dir, fields=["origin"]).select(
        "src_file", "line_no", "origin")
    from tarmac.operators.layout import global_positions
    return global_positions(recs, [F.asc_nulls_last("origin"), F.asc("src_file"),
                                   F.asc("line_no")], name="pos")


def late_arrival_rate(spark: SparkSession, data_dir: str, late_after: float = 30.0) -> DataFrame:
    """Screened flights arriving more than ``late_after`` minutes late, per
    carrier and overall (carrier '*ALL*')."""
    from tarmac.models.design import screened_rows
    scr = screened_rows(spark, data_dir, extra_fields=["carrier"])
    out = agg.predicate_rate(scr, F.col("arr_delay") > F.lit(late_after), keys=["carrier"],
                             total_label={"carrier": "*ALL*"}, n_name="n_flights",
                             hit_name="n_late", share_name="late_share")
    return out.select("carrier", "is_total", "n_flights", "n_late", "late_share")


def carrier_delay_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a valid delay and their mean delay per carrier, labelled
    with the carrier's name from the lookup (null when the code is unknown).
    The aggregate comes first, so the lookup joins one row per carrier."""
    recs = flight_records(spark, data_dir, fields=["carrier", "arr_delay"])
    per_carrier = (recs.filter(F.col("arr_delay").isNotNull()).groupBy("carrier")
                   .agg(F.count(F.lit(1)).alias("n_valid"), F.avg("arr_delay").alias("mean_delay")))
    carriers = read_table(spark, data_dir, "carriers")
    named = lookup(per_carrier, carriers, "carrier", "code", {"description": "carrier_name"})
    return named.select("carrier", "carrier_name", "n_valid", "mean_delay")


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and carrier codes used by records but absent from the lookups,
    with the number of records using each (kind = origin, dest or carrier).

    Codes are counted first (one small aggregate per kind, in one pass), then
    compared with the lookups, so no flight row is joined.
    """
    recs = flight_records(spark, data_dir, fields=["origin", "dest", "carrier"])
    used = recs.select(F.explode(F.array(
        F.struct(F.lit("origin").alias("kind"), F.col("origin").alias("code")),
        F.struct(F.lit("dest").alias("kind"), F.col("dest").alias("code")),
        F.struct(F.lit("carrier").alias("kind"), F.col("carrier").alias("code")))).alias("u"))
    counts = (used.select("u.kind", "u.code").filter(F.col("code").isNotNull())
              .groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n_flights")))
    airports = read_table(spark, data_dir, "airports").select(
        F.lit("airport").alias("_table"), F.col("iata").alias("_code"))
    carriers = read_table(spark, data_dir, "carriers").select(
        F.lit("carrier").alias("_table"), F.col("code").alias("_code"))
    known = airports.unionByName(carriers)
    table = F.when(F.col("kind") == "carrier", F.lit("carrier")).otherwise(F.lit("airport"))
    tagged = counts.withColumn("_table", table)
    missing = tagged.join(F.broadcast(known) if known.count() <= MAX_BROADCAST_ROWS else known,
                          (tagged["_table"] == known["_table"]) & (tagged["code"] == known["_code"]),
                          "left_anti")
    return missing.select("kind", "code", "n_flights")


def cancellations_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code (null code: not
    reported, as before 2003), with their share of the carrier's records.

    One pass counts records per (carrier, cancelled, code); the carrier
    totals are then summed over that small result.
    """
    recs = flight_records(spark, data_dir, fields=["carrier", "cancelled", "cancellation_code"])
    is_cancelled = F.col("cancelled") == F.lit(1)
    counted = (recs.groupBy("carrier", is_cancelled.alias("_c"), "cancellation_code")
               .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("carrier"))
    out = counted.withColumn("_total", total).filter(F.col("_c"))
    return out.select("carrier", "cancellation_code", F.col("n").alias("n_cancelled"),
                      (F.col("n") / F.col("_total")).alias("share_of_flights"))


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a valid delay and their mean arrival delay per scheduled
    departure hour (local hhmm / 100; 2400 counts as hour 0). Times outside
    0..2400 are left out."""
    recs = flight_records(spark, data_dir, fields=["crs_dep_time", "arr_delay"])
    valid = recs.filter(F.col("arr_delay").isNotNull() & F.col("crs_dep_time").between(0, 2400))
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")
    return (valid.groupBy(hour.alias("dep_hour"))
            .agg(F.count(F.lit(1)).alias("n_valid"), F.avg("arr_delay").alias("mean_delay")))


def taxi_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: mean taxi-out minutes of its departures and mean taxi-in
    minutes of its arrivals, with their counts, in one pass (each record
    contributes its origin's taxi-out and its destination's taxi-in)."""
    recs = flight_records(spark, data_dir, fields=["origin", "dest", "taxi_in", "taxi_out"])
    legs = recs.select(F.explode(F.array(
        F.struct(F.col("origin").alias("airport"), F.col("taxi_out").alias("out_min"),
                 F.lit(None).cast("int").alias("in_min")),
        F.struct(F.col("dest").alias("airport"), F.lit(None).cast("int").alias("out_min"),
                 F.col("taxi_in").alias("in_min")))).alias("leg")).select("leg.*")
    legs = legs.filter(F.col("airport").isNotNull() &
                       (F.col("out_min").isNotNull() | F.col("in_min").isNotNull()))
    return (legs.groupBy("airport")
            .agg(F.count("out_min").alias("n_taxi_out"), F.avg("out_min").alias("mean_taxi_out"),
                 F.count("in_min").alias("n_taxi_in"), F.avg("in_min").alias("mean_taxi_in")))


def delay_cause_shares_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month, among records reporting all five delay causes: the
    number of such records and each cause's share of their total cause
    minutes (null when the total is 0)."""
    recs = flight_records(spark, data_dir, fields=["year", "month"] + CAUSE_FIELDS)
    full = recs.dropna(subset=CAUSE_FIELDS)
    sums = full.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        *[F.sum(c).cast("double").alias(c) for c in CAUSE_FIELDS])
    total = sum((F.col(c) for c in CAUSE_FIELDS[1:]), F.col(CAUSE_FIELDS[0]))
    shares = [F.try_divide(F.col(c), F.when(total != 0, total)).alias(c.replace("_delay", "_share"))
              for c in CAUSE_FIELDS]
    return sums.select("year", "month", "n_flights", *shares)


def rolling_delay_by_carrier(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per carrier and day with a valid arrival delay: the number of such
    flights and their mean delay over that day and the ``days - 1`` before it.
    Flights are summed per day first, so a carrier's window holds days, not
    flights."""
    recs = flight_records(spark, data_dir, fields=["carrier", "year", "month", "day_of_month", "arr_delay"])
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", "year", "month", "day_of_month"), "yyyy-MM-dd")
    daily = (recs.where("arr_delay is not null and year between 1 and 9999 and month is not null and day_of_month is not null")
             .groupBy("carrier", date.alias("flight_date"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("arr_delay").alias("_sum")).where("flight_date is not null"))
    span = (Window.partitionBy("carrier").orderBy(F.unix_date("flight_date")).rangeBetween(1 - days, 0))
    return daily.select("carrier", "flight_date", F.sum("_n").over(span).alias("n_valid"),
                        (F.sum("_sum").over(span) / F.sum("_n").over(span)).alias("mean_delay"))
