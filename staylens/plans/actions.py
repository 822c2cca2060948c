"""Recommendation jobs: whom each recommendation applies to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.measures import ratio
from staylens.operators import actions
from staylens.plans.star_schema import Star, star_sql


def _direct(s: Star) -> DataFrame:
    return actions.direct_booking_targets(s.clean_with_channels())


def _loyalty(s: Star, as_of: str = "2024-09-01", min_stays: int = 2) -> DataFrame:
    return actions.loyalty_candidates(s.clean_with_channels(), as_of, min_stays)


def _service(s: Star) -> DataFrame:
    all_nights = (s.daily.groupBy("property_id")
                  .agg(F.sum("room_revenue").alias("room_revenue"),
                       F.sum("capacity").alias("capacity")))
    chain_revpar = all_nights.agg(ratio(F.sum("room_revenue"), F.sum("capacity"))).scalar()
    nights = all_nights.filter(F.col("capacity") > 0)
    rated = (s.clean.filter((F.col("status") == "stayed") & F.col("rating").isNotNull())
             .groupBy("property_id")
             .agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("rated")))
    chain_rating = rated.agg(ratio(F.sum("rating_sum"), F.sum("rated"))).scalar()
    per = (nights.join(rated, "property_id")
                 .select("property_id",
                         ratio(F.col("room_revenue"), F.col("capacity")).alias("revpar"),
                         ratio(F.col("rating_sum"), F.col("rated")).alias("mean_rating")))
    out = actions.service_targets(per, chain_revpar, chain_rating)
    return out.select("property_id", "revpar", "chain_revpar", "mean_rating", "chain_rating")


def _low_demand(s: Star) -> DataFrame:
    per_property = (s.daily.groupBy("property_id")
                    .agg(F.sum("occupied").alias("occupied"), F.sum("capacity").alias("capacity"),
                         F.sum(F.greatest(F.col("capacity") - F.col("occupied"), F.lit(0)))
                         .alias("unsold")))
    city = (s.with_hotel(per_property, "city").groupBy("city")
            .agg(F.sum("occupied").alias("occupied"), F.sum("capacity").alias("capacity"),
                 F.sum("unsold").alias("unsold")))
    return actions.low_demand_cities(city)


def direct_booking_targets(spark: SparkSession, root: str) -> DataFrame:
    """Properties depending on travel agencies more than the chain does."""
    return _direct(Star(spark, root))


def loyalty_candidates(spark: SparkSession, root: str, as_of: str = "2024-09-01",
                       min_stays: int = 2) -> DataFrame:
    """Repeat guests who book mostly through travel agencies."""
    return _loyalty(Star(spark, root), as_of, min_stays)


def service_targets(spark: SparkSession, root: str) -> DataFrame:
    """Properties below the chain on both RevPAR and guest rating."""
    return _service(Star(spark, root).staged("clean"))


def low_demand_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities below the chain's occupancy, with their unsold room-nights."""
    return _low_demand(Star(spark, root))


def campaign_audience(spark: SparkSession, root: str, as_of: str = "2024-09-01") -> DataFrame:
    """Past guests of low-demand cities, each listed for the city they stayed in most.

    Ties go to the city where the guest spent more, then to the first by name.
    """
    s = Star(spark, root).staged("clean")
    done = s.clean.filter((F.col("status") == "stayed") & F.col("guest_id").isNotNull()
                          & (F.col("check_out_date") <= F.lit(as_of).cast("date")))
    per_property = done.groupBy("guest_id", "property_id").agg(
        F.count("*").alias("stays"), F.sum("realized_amount").alias("spend"),
        F.max("check_out_date").alias("last_check_out"))
    per_city = (s.with_hotel(per_property, "city").join(_low_demand(s).select("city"), "city", "left_semi")
                .groupBy("guest_id", "city").agg(F.sum("stays").alias("stays"), F.sum("spend").alias("spend"),
                                                 F.max("last_check_out").alias("last_check_out")))
    best = F.min(F.struct((-F.col("stays")).alias("fewest"), (-F.col("spend")).alias("least"), "city",
                          "stays", "spend", "last_check_out")).alias("best")
    return per_city.groupBy("guest_id").agg(best).select(
        "guest_id", "best.city", "best.stays", F.col("best.spend").cast("decimal(28,2)").alias("spend"),
        "best.last_check_out")


def action_list(spark: SparkSession, root: str, min_stays: int = 2) -> DataFrame:
    """All recommended actions in one list."""
    s = Star(spark, root).staged("clean", "daily")
    return actions.action_list(
        actions.as_actions(_direct(s), "strengthen_direct", "property", "property_id",
                           "ota_share", "ota_share", F.col("chain_ota_share")),
        actions.as_actions(_loyalty(s, min_stays=min_stays), "loyalty_offer", "guest",
                           "guest_id", "stays", "stays", min_stays),
        actions.as_actions(_service(s), "improve_service", "property", "property_id",
                           "revpar", "revpar", F.col("chain_revpar")),
        actions.as_actions(_low_demand(s), "city_marketing", "city", "city",
                           "occupancy", "occupancy", F.col("chain_occupancy")),
    )


# Reference SQL (DuckDB) stating what each job returns.
_TARGET_CTES = """
per_ota AS (
  SELECT property_id, count(*) AS bookings,
         count(*) FILTER (WHERE channel_type = 'ota') AS ota_bookings,
         sum(CASE WHEN channel_type = 'ota'
                  THEN CAST(round(realized_amount * commission_rate, 2) AS DECIMAL(18, 2)) END)
           AS ota_commission
  FROM clean_ch GROUP BY 1
),
direct_t AS (
  SELECT property_id, bookings, ota_bookings, CAST(ota_bookings AS DOUBLE) / bookings AS ota_share,
         (SELECT CAST(sum(ota_bookings) AS DOUBLE) / sum(bookings) FROM per_ota) AS chain_ota_share,
         CAST(coalesce(ota_commission, 0) AS DECIMAL(28, 2)) AS ota_commission
  FROM per_ota
  WHERE CAST(ota_bookings AS DOUBLE) / bookings
        > (SELECT CAST(sum(ota_bookings) AS DOUBLE) / sum(bookings) FROM per_ota)
),
loyalty_t AS (
  SELECT guest_id, count(*) AS stays, count(*) FILTER (WHERE channel_type = 'ota') AS ota_stays,
         CAST(sum(realized_amount) AS DECIMAL(28, 2)) AS spend,
         max(check_out_date) AS last_check_out,
         CAST(date_diff('day', max(check_out_date), DATE '2024-09-01') AS INTEGER) AS recency_days
  FROM clean_ch
  WHERE status = 'stayed' AND guest_id IS NOT NULL AND check_out_date <= DATE '2024-09-01'
  GROUP BY guest_id
  HAVING count(*) >= 2 AND 2 * count(*) FILTER (WHERE channel_type = 'ota') >= count(*)
),
pn AS (SELECT property_id, sum(room_revenue) AS rev, sum(capacity) AS cap FROM daily GROUP BY 1),
pr AS (
  SELECT property_id, avg(rating) AS mean_rating FROM clean
  WHERE status = 'stayed' AND rating IS NOT NULL GROUP BY 1
),
service_t AS (
  SELECT pn.property_id, CAST(pn.rev AS DOUBLE) / pn.cap AS revpar,
         (SELECT CAST(sum(rev) AS DOUBLE) / nullif(sum(cap), 0) FROM pn) AS chain_revpar,
         pr.mean_rating,
         (SELECT avg(rating) FROM clean WHERE status = 'stayed' AND rating IS NOT NULL)
           AS chain_rating
  FROM pn JOIN pr USING (property_id)
  WHERE pn.cap > 0
),
service_f AS (
  SELECT * FROM service_t WHERE revpar < chain_revpar AND mean_rating < chain_rating
),
pc AS (
  SELECT h.city, sum(d.occupied) AS occ, sum(d.capacity) AS cap,
         sum(greatest(d.capacity - d.occupied, 0)) AS unsold
  FROM daily d LEFT JOIN hotels_c h USING (property_id) GROUP BY 1
),
city_t AS (
  SELECT city, CAST(occ AS DOUBLE) / nullif(cap, 0) AS occupancy,
         (SELECT CAST(sum(occ) AS DOUBLE) / nullif(sum(cap), 0) FROM pc) AS chain_occupancy,
         CAST(unsold AS BIGINT) AS unsold
  FROM pc
),
city_f AS (SELECT * FROM city_t WHERE occupancy < chain_occupancy)
"""

DIRECT_BOOKING_TARGETS_SQL = star_sql(_TARGET_CTES + "SELECT * FROM direct_t")
LOYALTY_CANDIDATES_SQL = star_sql(_TARGET_CTES + "SELECT * FROM loyalty_t")
SERVICE_TARGETS_SQL = star_sql(_TARGET_CTES + "SELECT * FROM service_f")
LOW_DEMAND_CITIES_SQL = star_sql(_TARGET_CTES + "SELECT * FROM city_f")
CAMPAIGN_AUDIENCE_SQL = star_sql(_TARGET_CTES + """
SELECT guest_id, h.city, count(*) AS stays, CAST(sum(realized_amount) AS DECIMAL(28, 2)) AS spend,
       max(check_out_date) AS last_check_out
FROM clean JOIN hotels_c h USING (property_id)
WHERE status = 'stayed' AND guest_id IS NOT NULL AND check_out_date <= DATE '2024-09-01'
  AND h.city IN (SELECT city FROM city_f)
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY guest_id
                           ORDER BY count(*) DESC, sum(realized_amount) DESC, h.city) = 1
""")
ACTION_LIST_SQL = star_sql(_TARGET_CTES + """
SELECT 'strengthen_direct' AS action, 'property' AS entity_type,
       CAST(property_id AS VARCHAR) AS entity_id, 'ota_share' AS metric,
       CAST(ota_share AS DOUBLE) AS value, CAST(chain_ota_share AS DOUBLE) AS benchmark
FROM direct_t
UNION ALL
SELECT 'loyalty_offer', 'guest', CAST(guest_id AS VARCHAR), 'stays', CAST(stays AS DOUBLE), 2.0
FROM loyalty_t
UNION ALL
SELECT 'improve_service', 'property', CAST(property_id AS VARCHAR), 'revpar', revpar, chain_revpar
FROM service_f
UNION ALL
SELECT 'city_marketing', 'city', city, 'occupancy', occupancy, chain_occupancy FROM city_f
""")
