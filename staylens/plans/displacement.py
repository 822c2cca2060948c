"""Sold-out nights on which cheap bookings took rooms that later guests paid more for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators.nights import stay_nights
from staylens.operators.star import DAILY_KEY
from staylens.plans.star_schema import Star, star_sql
from staylens.sources.tables import read_table


def displacement_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lost to group and agency bookings that displaced individual guests.

    On a sold-out night, a group or agency booking displaces if individual guests who
    booked on later days paid more a night on average.  What later guests paid is a running
    sum over the night's bookings by booking date, so no pairs of bookings are formed.
    """
    s = Star(spark, root).staged("clean")
    members = read_table(spark, root, "group_members").select("booking_id", F.lit(True).alias("member")).distinct()
    agency = (F.col("channel_type") == "ota") | (F.col("channel") == "travel_agent")
    # Prices keep ten decimals, so that equal ones stay equal in sums.
    priced = (s.clean_with_channels().where("status = 'stayed'").join(members, "booking_id", "left")
              .withColumn("kind", F.when(F.col("member"), "group").when(agency, "agency").otherwise("individual"))
              .withColumn("price", (F.col("booked_amount") / F.col("nights")).cast("decimal(24,10)")))
    full = s.daily.where("capacity > 0 and occupied >= capacity").select(*DAILY_KEY, "capacity", "occupied")
    taken = stay_nights(priced, keep=["kind", "price", "booking_date"]).join(full, DAILY_KEY)
    later = (Window.partitionBy(*DAILY_KEY).orderBy(F.unix_date("booking_date"))
             .rangeBetween(1, Window.unboundedFollowing))
    single = F.when(F.col("kind") == "individual", F.col("price"))
    compared = taken.withColumns({"paid": F.sum(single).over(later), "guests": F.count(single).over(later)})
    loss = F.col("paid").cast("double") / F.col("guests") - F.col("price").cast("double")
    return (compared.where((F.col("kind") != "individual") & (F.col("guests") > 0)
                           & (F.col("paid") > F.col("price") * F.col("guests")))
            .groupBy(*DAILY_KEY, "capacity", "occupied")
            .agg(F.count_if(F.col("kind") == "group").alias("group_rooms"),
                 F.count_if(F.col("kind") == "agency").alias("agency_rooms"), F.sum(loss).alias("lost_revenue")))


# Reference SQL (DuckDB) stating what the job returns, from all pairs of bookings of a night.
DISPLACEMENT_REPORT_SQL = star_sql("""
taken AS (
  SELECT n.property_id, n.room_id, n.stay_date, n.booking_id, n.booking_date, d.capacity, d.occupied,
         CAST(c.booked_amount AS DOUBLE) / c.nights AS price,
         CASE WHEN n.booking_id IN (SELECT booking_id FROM group_members) THEN 'group'
              WHEN c.channel_type = 'ota' OR c.channel = 'travel_agent' THEN 'agency' ELSE 'individual' END AS kind
  FROM nights_all n JOIN clean_ch c USING (booking_id)
  JOIN daily d ON d.property_id = n.property_id AND d.room_id = n.room_id AND d.stay_date = n.stay_date
  WHERE n.status = 'stayed' AND d.capacity > 0 AND d.occupied >= d.capacity
),
losses AS (
  SELECT a.property_id, a.room_id, a.stay_date, a.capacity, a.occupied, a.kind, avg(b.price) - a.price AS loss
  FROM taken a JOIN taken b ON b.property_id = a.property_id AND b.room_id = a.room_id AND b.stay_date = a.stay_date
    AND b.kind = 'individual' AND b.booking_date > a.booking_date
  WHERE a.kind <> 'individual'
  GROUP BY a.property_id, a.room_id, a.stay_date, a.capacity, a.occupied, a.kind, a.booking_id, a.price
)
SELECT property_id, room_id, stay_date, capacity, occupied, count(*) FILTER (WHERE kind = 'group') AS group_rooms,
       count(*) FILTER (WHERE kind = 'agency') AS agency_rooms, sum(loss) AS lost_revenue
FROM losses WHERE loss > 1e-7 GROUP BY 1, 2, 3, 4, 5
""")
