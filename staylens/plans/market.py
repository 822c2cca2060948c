"""Jobs on sales beyond single stays: competitors, group blocks, channel prices and deposits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.functions.measures import money_sum, ratio, to_cents
from staylens.operators.cleaning import dedupe_rate_cards
from staylens.operators.guests import lead_bucket
from staylens.operators.nights import stay_nights
from staylens.operators.pricing import rate_in_force, rate_intervals
from staylens.plans.star_schema import Star, star_sql
from staylens.sources.tables import read_table


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """The chain's share of rooms sold in each city, month by month.

    ``penetration`` compares it with the share of rooms: below 1 the chain sells less than
    its size suggests.  Competitors' nights without reported rooms or sales are left out.
    """
    s = Star(spark, root)
    chain = (s.with_hotel(s.daily_by_property_month(), "city").groupBy("city", "month_start")
             .agg(F.sum("occupied").alias("chain_sold"), F.sum("available").alias("chain_rooms")))
    rivals = (read_table(spark, root, "market_nights").where("capacity >= 0 and rooms_sold >= 0")
              .distinct()
              .groupBy(F.lower(F.trim("city")).alias("place"), dates.month_start(F.col("stay_date")).alias("month_start"))
              .agg(F.sum("rooms_sold").alias("sold"), F.sum("capacity").alias("rooms")))
    both = (chain.withColumn("place", F.lower("city")).join(rivals, ["place", "month_start"], "left")
            .withColumn("market_sold", F.col("chain_sold") + F.coalesce("sold", F.lit(0)))
            .withColumn("market_rooms", F.col("chain_rooms") + F.coalesce("rooms", F.lit(0)))
            .withColumn("share", ratio(F.col("chain_sold"), F.col("market_sold")))
            .withColumn("fair_share", ratio(F.col("chain_rooms"), F.col("market_rooms"))))
    months = Window.partitionBy("city").orderBy("month_start")
    before = F.when(F.add_months(F.lag("month_start").over(months), 1) == F.col("month_start"),
                    F.lag("share").over(months))
    return both.select("city", "month_start", "chain_sold", "chain_rooms", "market_sold", "market_rooms", "share",
                       "fair_share", ratio(F.col("share"), F.col("fair_share")).alias("penetration"),
                       (F.col("share") - before).alias("share_change"))


def competitor_rate_position(spark: SparkSession, root: str) -> DataFrame:
    """Each property's standard rate against its competitors' lowest rates, night by night.

    Competitors are of the same city and category.  A ``rate_index`` above 1 beside a low
    occupancy marks a night priced out of the market.
    """
    s = Star(spark, root)
    nights = (s.daily.groupBy("property_id", "stay_date")
              .agg(F.sum("occupied").alias("occupied"), F.sum("capacity").alias("capacity"))
              .withColumn("room_id", F.lit("STD")))
    priced = rate_in_force(nights, "stay_date", rate_intervals(dedupe_rate_cards(s.raw.rate_cards)))
    area = [F.lower(F.trim("city")).alias("place"), F.lower(F.trim("category")).alias("class")]
    rivals = (read_table(spark, root, "market_nights").where("lowest_rate IS NOT NULL").distinct()
              .groupBy(*area, "stay_date")
              .agg(F.count("*").alias("competitors"), F.sum("lowest_rate").alias("rates")))
    both = (s.with_hotel(priced, "city", "category").select("*", *area)
            .join(rivals, ["place", "class", "stay_date"], "left")
            .withColumn("market_rate", ratio(F.col("rates"), F.col("competitors"))))
    return both.select("property_id", "stay_date", F.col("base_rate").alias("own_rate"),
                       F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"), "market_rate",
                       ratio(F.col("base_rate"), F.col("market_rate")).alias("rate_index"),
                       ratio(F.col("occupied"), F.col("capacity")).alias("occupancy"))


def allotment_use(spark: SparkSession, root: str) -> DataFrame:
    """How much of each group block was really used, to cut blocks that keep rooms empty.

    A block's members are clean bookings of its own property.  Nights are counted from the
    overlap of stay and block, so no stay is expanded.
    """
    blocks = read_table(spark, root, "group_blocks")
    members = (read_table(spark, root, "group_members").distinct()
               .join(Star(spark, root).clean.select("booking_id", "property_id", "check_in_date", "check_out_date",
                                                    "status", "updated_at"), "booking_id")
               .join(blocks.select("block_id", "property_id", "first_night", "last_night", "release_date"),
                     ["block_id", "property_id"]))
    nights = F.greatest(F.lit(0), F.datediff(F.least("check_out_date", F.date_add("last_night", 1)),
                                             F.greatest("check_in_date", "first_night")))
    cancelled = F.col("status") == "cancelled"
    late = cancelled & (dates.utc_date(F.col("updated_at")) > F.col("release_date"))
    use = members.groupBy("block_id").agg(
        F.sum(F.when(F.col("status") == "stayed", nights).otherwise(0)).alias("used"), F.count("*").alias("members"),
        F.count_if(cancelled).alias("cancelled"), F.count_if(late).alias("late"))
    held = F.col("rooms_held").cast("long") * F.greatest(F.lit(0), F.datediff("last_night", "first_night") + 1)
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("used", "members", "cancelled", "late")}
    return (blocks.join(use, "block_id", "left").withColumns({"held": held, **counts})
            .select("block_id", "property_id", "held", "used",
                    F.greatest(F.lit(0), F.col("held") - F.col("used")).alias("unused"),
                    ratio(F.col("used"), F.col("held")).alias("use_share"), "members", "cancelled",
                    F.when(F.col("release_date").isNotNull(), F.col("late")).alias("late_cancelled")))


def rate_parity_gaps(spark: SparkSession, root: str, tolerance: float = 0.10) -> DataFrame:
    """Nights on which channels sold the same room type at prices further apart than ``tolerance``.

    A channel's price is the mean of its nights in whole cents, halves rounded up.  Ties go
    to the channel that comes first by name.
    """
    night = ["property_id", "room_id", "stay_date"]
    total, n = F.sum(to_cents(F.col("nightly_amount"))), F.count("*")
    prices = (stay_nights(Star(spark, root).clean, keep=["channel"]).groupBy(*night, "channel")
              .agg(F.call_function("div", 2 * total + n, 2 * n).alias("cents")))
    ends = prices.groupBy(*night).agg(F.min(F.struct("cents", "channel")).alias("low"),
                                      F.min(F.struct((-F.col("cents")).alias("minus"), "channel")).alias("high"))
    low, high = F.col("low.cents"), -F.col("high.minus")
    return (ends.where(high - low > high * F.lit(Decimal(str(tolerance))))
            .select(*night, F.col("low.channel").alias("low_channel"), (low / 100).cast("decimal(18,2)").alias("low_price"),
                    F.col("high.channel").alias("high_channel"), (high / 100).cast("decimal(18,2)").alias("high_price"),
                    ratio(high - low, high).alias("gap")))


def cancellation_lead_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations and the revenue they cost, by channel and lead time, to set deposit policies."""
    cancelled = F.col("status") == "cancelled"
    booked, kept = (money_sum(F.when(cancelled, F.col(c))) for c in ("booked_amount", "realized_amount"))
    return (Star(spark, root).clean
            .groupBy("channel", lead_bucket(F.datediff("check_in_date", "booking_date")).alias("bucket"))
            .agg(F.count("*").alias("bookings"), F.count_if(cancelled).alias("cancelled"),
                 booked.alias("booked"), kept.alias("kept"))
            .select("channel", "bucket", "bookings", "cancelled",
                    ratio(F.col("cancelled"), F.col("bookings")).alias("cancellation_rate"),
                    F.coalesce(F.col("booked") - F.col("kept"), F.lit(0)).cast("decimal(28,2)").alias("lost_revenue"),
                    ratio(F.col("kept"), F.col("booked")).alias("kept_share")))


# Reference SQL (DuckDB) stating what each job returns.
MARKET_SHARE_SQL = star_sql("""
chain AS (
  SELECT h.city, date_trunc('month', d.stay_date)::DATE AS m, sum(d.occupied) AS cs, sum(d.capacity) AS cr
  FROM daily d LEFT JOIN hotels_c h USING (property_id) GROUP BY 1, 2
),
rivals AS (
  SELECT lower(trim(city)) AS k, date_trunc('month', stay_date)::DATE AS m, sum(rooms_sold) AS s, sum(capacity) AS r
  FROM (SELECT DISTINCT * FROM market_nights WHERE capacity >= 0 AND rooms_sold >= 0) GROUP BY 1, 2
),
shares AS (
  SELECT c.city, c.m, cs, cr, cs + coalesce(s, 0) AS ms, cr + coalesce(r, 0) AS mr,
         CAST(cs AS DOUBLE) / nullif(cs + coalesce(s, 0), 0) AS share,
         CAST(cr AS DOUBLE) / nullif(cr + coalesce(r, 0), 0) AS fair
  FROM chain c LEFT JOIN rivals v ON v.k = lower(c.city) AND v.m = c.m
)
SELECT a.city, a.m AS month_start, CAST(a.cs AS BIGINT) AS chain_sold, CAST(a.cr AS BIGINT) AS chain_rooms,
       CAST(a.ms AS BIGINT) AS market_sold, CAST(a.mr AS BIGINT) AS market_rooms, a.share, a.fair AS fair_share,
       a.share / nullif(a.fair, 0) AS penetration, a.share - b.share AS share_change
FROM shares a LEFT JOIN shares b ON b.city = a.city AND b.m = a.m - INTERVAL 1 MONTH
""")

ALLOTMENT_USE_SQL = star_sql("""
nights AS (
  SELECT m.block_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM group_members) m JOIN nights_all a USING (booking_id)
  JOIN group_blocks g ON g.block_id = m.block_id AND g.property_id = a.property_id
  WHERE a.status = 'stayed' AND a.stay_date BETWEEN g.first_night AND g.last_night GROUP BY 1
),
people AS (
  SELECT g.block_id, count(*) AS n, count(*) FILTER (WHERE status = 'cancelled') AS c,
         count(*) FILTER (WHERE status = 'cancelled' AND CAST(updated_at AS DATE) > release_date) AS l
  FROM (SELECT DISTINCT * FROM group_members) m JOIN clean b USING (booking_id)
  JOIN group_blocks g ON g.block_id = m.block_id AND g.property_id = b.property_id GROUP BY 1
),
blocks AS (
  SELECT *, CAST(rooms_held AS BIGINT) * greatest(0, date_diff('day', first_night, last_night) + 1) AS held
  FROM group_blocks
)
SELECT b.block_id, b.property_id, held, coalesce(n.n, 0) AS used, greatest(0, held - coalesce(n.n, 0)) AS unused,
       CAST(coalesce(n.n, 0) AS DOUBLE) / nullif(held, 0) AS use_share, coalesce(p.n, 0) AS members,
       coalesce(p.c, 0) AS cancelled, CASE WHEN release_date IS NOT NULL THEN coalesce(p.l, 0) END AS late_cancelled
FROM blocks b LEFT JOIN nights n USING (block_id) LEFT JOIN people p USING (block_id)
""")

RATE_PARITY_GAPS_SQL = star_sql("""
prices AS (
  SELECT n.property_id, n.room_id, n.stay_date, c.channel,
         CAST((2 * sum(CAST(n.nightly_amount * 100 AS BIGINT)) + count(*)) // (2 * count(*)) AS BIGINT) AS p
  FROM nights_all n JOIN clean c USING (booking_id) WHERE n.status = 'stayed' GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id, room_id, stay_date ORDER BY p, channel) AS up,
         row_number() OVER (PARTITION BY property_id, room_id, stay_date ORDER BY p DESC, channel) AS down
  FROM prices
)
SELECT property_id, room_id, stay_date, l.channel AS low_channel, CAST(l.p * 0.01 AS DECIMAL(18, 2)) AS low_price,
       h.channel AS high_channel, CAST(h.p * 0.01 AS DECIMAL(18, 2)) AS high_price,
       CAST(h.p - l.p AS DOUBLE) / h.p AS gap
FROM ranked l JOIN ranked h USING (property_id, room_id, stay_date)
WHERE l.up = 1 AND h.down = 1 AND 10 * (h.p - l.p) > h.p
""")

COMPETITOR_RATE_POSITION_SQL = star_sql("""
own AS (
  SELECT property_id, stay_date, sum(occupied) AS occupied, sum(capacity) AS capacity FROM daily GROUP BY 1, 2
),
cards AS (
  SELECT o.property_id, o.stay_date, arg_max(r.base_rate, r.effective_from) AS base_rate
  FROM own o JOIN rate_cards r ON r.property_id = o.property_id AND r.effective_from <= o.stay_date
  WHERE upper(trim(r.room_id)) = 'STD' GROUP BY 1, 2
),
rivals AS (
  SELECT lower(trim(city)) AS place, lower(trim(category)) AS class, stay_date, count(*) AS n,
         CAST(sum(lowest_rate) AS DOUBLE) / count(*) AS rate
  FROM (SELECT DISTINCT * FROM market_nights WHERE lowest_rate IS NOT NULL) GROUP BY 1, 2, 3
)
SELECT o.property_id, o.stay_date, c.base_rate AS own_rate, coalesce(v.n, 0) AS competitors, v.rate AS market_rate,
       CAST(c.base_rate AS DOUBLE) / nullif(v.rate, 0) AS rate_index,
       CAST(o.occupied AS DOUBLE) / nullif(o.capacity, 0) AS occupancy
FROM own o LEFT JOIN cards c USING (property_id, stay_date) LEFT JOIN hotels_c h USING (property_id)
LEFT JOIN rivals v ON v.place = lower(trim(h.city)) AND v.class = lower(trim(h.category)) AND v.stay_date = o.stay_date
""")

CANCELLATION_LEAD_PROFILE_SQL = star_sql("""
leads AS (
  SELECT *, date_diff('day', booking_date, check_in_date) AS l FROM clean
)
SELECT channel, CASE WHEN l = 0 THEN '0' WHEN l <= 7 THEN '1-7' WHEN l <= 30 THEN '8-30'
                     WHEN l <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS cancellation_rate,
       coalesce(sum(booked_amount - realized_amount) FILTER (WHERE status = 'cancelled'), 0) AS lost_revenue,
       CAST(sum(realized_amount) FILTER (WHERE status = 'cancelled') AS DOUBLE)
         / nullif(sum(booked_amount) FILTER (WHERE status = 'cancelled'), 0) AS kept_share
FROM leads GROUP BY 1, 2
""")
