"""Guest behaviour and booking-curve distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.functions.measures import ratio

# Lead-time buckets: label and inclusive day range (None: no upper bound).
LEAD_BUCKETS = (("0", 0, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90),
                ("91+", 91, None))


def lead_bucket(lead) -> F.Column:
    expr = None
    for label, lo, hi in LEAD_BUCKETS:
        cond = lead >= lo if hi is None else lead.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def guest_repeat_rate(bookings: DataFrame) -> DataFrame:
    """Share of each property's identified guests with two or more stays there."""
    per_guest = (bookings.filter((F.col("status") == "stayed") & F.col("guest_id").isNotNull())
                 .groupBy("property_id", "guest_id").agg(F.count("*").alias("stays")))
    return (per_guest.groupBy("property_id")
                     .agg(F.count("*").alias("guests"),
                          F.count_if(F.col("stays") >= 2).alias("repeat_guests"))
                     .withColumn("repeat_rate", ratio(F.col("repeat_guests"), F.col("guests"))))


def lead_time_distribution(bookings: DataFrame, group: str = "channel_type") -> DataFrame:
    """Bookings per lead-time bucket and their share within the group."""
    lead = F.datediff("check_in_date", "booking_date")
    agg = (bookings.groupBy(group, lead_bucket(lead).alias("bucket"))
                   .agg(F.count("*").alias("bookings")))
    w = Window.partitionBy(group)
    return agg.withColumn("share", ratio(F.col("bookings"), F.sum("bookings").over(w)))


def length_of_stay_distribution(bookings: DataFrame) -> DataFrame:
    """Stays and room-nights per room type and stay length, for stays that happened."""
    return (bookings.filter(F.col("status") == "stayed")
                    .groupBy("room_id", "nights")
                    .agg(F.count("*").alias("stays"))
                    .withColumn("room_nights", (F.col("stays") * F.col("nights")).cast("long")))


def guest_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Of the guests whose first stay fell in a month, how many stayed in each
    later month.

    Stays are reduced to distinct (guest, month) pairs before anything else,
    so a guest with many stays weighs one row per month.
    """
    gm = (bookings.filter((F.col("status") == "stayed") & F.col("guest_id").isNotNull())
                  .select("guest_id", dates.month_start(F.col("check_in_date")).alias("month"))
                  .distinct())
    first = gm.groupBy("guest_id").agg(F.min("month").alias("cohort_month"))
    last_month = gm.agg(F.max("month")).scalar()
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("guests"))
    offsets = sizes.select(
        "cohort_month", "guests",
        F.explode(F.sequence(F.lit(0),
                             F.months_between(last_month, F.col("cohort_month")).cast("int")))
        .alias("months_after"))
    active = (gm.join(first, "guest_id")
                .select("cohort_month",
                        F.months_between("month", "cohort_month").cast("int").alias("months_after"))
                .groupBy("cohort_month", "months_after").agg(F.count("*").alias("retained")))
    return (offsets.join(active, ["cohort_month", "months_after"], "left")
                   .select("cohort_month", F.col("months_after").cast("int"), "guests",
                           F.coalesce("retained", F.lit(0)).cast("long").alias("retained"))
                   .withColumn("retention", ratio(F.col("retained"), F.col("guests"))))


def booking_pace_curve(bookings: DataFrame, max_days: int = 120) -> DataFrame:
    """Share of each property's final reservations already made at each number
    of days before check-in, from 0 to ``max_days``.

    Lead times are counted per property and capped at ``max_days`` (a booking
    made earlier is on the books at every day counted), then summed from the
    longest lead down, so the work is one row per property and day.
    """
    lead = F.least(F.datediff("check_in_date", "booking_date"), F.lit(max_days))
    hist = bookings.groupBy("property_id", lead.alias("lead")).agg(F.count("*").alias("n"))
    totals = hist.groupBy("property_id").agg(F.sum("n").alias("total"))
    grid = totals.select("property_id", "total",
                         F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_before"))
    filled = (grid.join(hist.withColumnRenamed("lead", "days_before"),
                        ["property_id", "days_before"], "left")
                  .fillna(0, ["n"]))
    w = (Window.partitionBy("property_id").orderBy(F.col("days_before").desc())
               .rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("property_id", F.col("days_before").cast("int"),
                         F.sum("n").over(w).cast("long").alias("on_books"), "total") \
                 .withColumn("share", ratio(F.col("on_books"), F.col("total"))).drop("total")


def _overlaps_by_sweep(stays: DataFrame) -> DataFrame:
    """Overlaps by a sweep over each guest's arrivals and departures in order of date."""
    # On the same day, departures come first.
    events = stays.withColumn("arrival", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "day", F.when(F.col("arrival") == 1, F.col("check_in_date")).otherwise(F.col("check_out_date")))

    def others(*who: str):
        sweep = Window.partitionBy(*who).orderBy("day", "arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        began, ended = F.sum("arrival").over(sweep), F.sum(1 - F.col("arrival")).over(sweep)
        return F.when(F.col("arrival") == 1, -ended).otherwise(began)
    return (events.withColumns({"all": others("guest_id"), "here": others("guest_id", "property_id")})
            .groupBy(*stays.columns).agg((F.sum("all") - 1).alias("overlaps"), (F.sum("all") - F.sum("here")).alias("elsewhere")))


def _running_counts(days: DataFrame, *who: str) -> DataFrame:
    """Per day with an arrival or departure: stays that ``began`` before it and those that had ``ended`` by it."""
    sweep = Window.partitionBy(*who).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = days.groupBy(*who, "day").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    return daily.select(*who, "day", (F.sum("began").over(sweep) - F.col("began")).alias("began"),
                        F.sum("ended").over(sweep).alias("ended"))


def _overlaps_by_day(stays: DataFrame) -> DataFrame:
    """Overlaps from running counts with a row per day; the stays themselves are spread over tasks by day."""
    days = (stays.withColumn("arrival", F.explode(F.array(F.lit(1), F.lit(0))))
            .groupBy("guest_id", "property_id",
                     F.when(F.col("arrival") == 1, F.col("check_in_date")).otherwise(F.col("check_out_date")).alias("day"))
            .agg(F.sum("arrival").alias("began"), F.sum(1 - F.col("arrival")).alias("ended")))
    anywhere = _running_counts(days, "guest_id").withColumnsRenamed({"began": "all_began", "ended": "all_ended"})
    counts = _running_counts(days, "guest_id", "property_id").join(anywhere, ["guest_id", "day"])
    place = ["guest_id", "property_id"]
    at_end = counts.select(*place, F.col("day").alias("check_out_date"), "began", "all_began")
    at_start = counts.select(*place, F.col("day").alias("check_in_date"), "ended", "all_ended")
    overlaps = F.col("all_began") - F.col("all_ended")
    return (stays.join(at_end, [*place, "check_out_date"]).join(at_start, [*place, "check_in_date"])
            .select(*stays.columns, (overlaps - 1).alias("overlaps"),
                    (overlaps - F.col("began") + F.col("ended")).alias("elsewhere")))


def overlapping_stays(clean: DataFrame, frequent: int = 10_000) -> DataFrame:
    """Stays that share a night with another stay of the same guest, and with how many.

    A stay overlaps all that began before it ends, except those that had ended when it began.
    The cost grows with the number of stays, not of pairs or nights.  A guest with more than
    ``frequent`` stays is too much for one task, so theirs are counted by day.  ``clean`` is
    read several times, so it should be a stored table.
    """
    stays = clean.where("status = 'stayed' and guest_id is not null").select(
        "booking_id", "guest_id", "property_id", "check_in_date", "check_out_date")
    # At most one guest in ``frequent`` stays, so the list is short.
    many = F.broadcast(stays.groupBy("guest_id").count().where(F.col("count") > frequent).select("guest_id"))
    counted = (_overlaps_by_sweep(stays.join(many, "guest_id", "left_anti"))
               .unionByName(_overlaps_by_day(stays.join(many, "guest_id", "left_semi"))))
    return counted.where("overlaps > 0").select(*stays.columns, "overlaps", "elsewhere")
