"""Jobs on delivery service: what goes with lateness, streaks, lasting changes, promises and better carriers."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.enrich import calendar_columns
from cargolens.operators.service import late_drivers, late_streaks, promise_backtest, service_changes, switch_candidates
from cargolens.plans.dimensions import dim_carrier, dim_customer, sliced_fact
from cargolens.plans.facts import base_fact
from cargolens.plans.sqlparts import CUSTOMER_DIM_SQL, PRODUCT_DIM_SQL, with_fact

DRIVER_ATTRIBUTES = ["carrier_id", "dest_region", "segment", "category", "subcategory", "month", "day_name"]


def late_delivery_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late ratio and lift for every value, and every pair of values, of the delivered orders' attributes."""
    delivered = sliced_fact(spark, data_dir).where("delivery_date IS NOT NULL")
    return late_drivers(calendar_columns(delivered, names=("month", "day_name")), DRIVER_ATTRIBUTES)


def carrier_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's longest run of late deliveries without one on time, and the run it is in now."""
    return late_streaks(base_fact(spark, data_dir).where("delivery_date IS NOT NULL"))


def carrier_service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of weeks over which each carrier's on-time ratio held, and the changes between them."""
    return service_changes(base_fact(spark, data_dir))


def promise_backtest_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promises drawn from each lane's past year, tested on the month after."""
    return promise_backtest(base_fact(spark, data_dir).where("delivery_date IS NOT NULL"))


def carrier_switch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers let down by one carrier only, with the carriers that are more often on time in their region."""
    return switch_candidates(base_fact(spark, data_dir), dim_customer(spark, data_dir), dim_carrier(spark, data_dir))


_CALENDAR = "order_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'"


def _drivers_sql() -> str:
    groups = [(a, None) for a in DRIVER_ATTRIBUTES]
    groups += [(a, b) for i, a in enumerate(DRIVER_ATTRIBUTES) for b in DRIVER_ATTRIBUTES[i + 1:]]
    return " UNION ALL ".join(f"""
SELECT '{a}' AS attribute_a, {a} AS value_a, {f"'{b}'" if b else 'NULL'} AS attribute_b, {b or 'NULL'} AS value_b,
       count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders, avg(CAST(late AS INTEGER)) AS late_ratio,
       avg(CAST(late AS INTEGER)) / nullif((SELECT avg(CAST(late AS INTEGER)) FROM d), 0) AS lift
FROM d GROUP BY {a}{f', {b}' if b else ''}""" for a, b in groups)


LATE_DELIVERY_DRIVERS_SQL = with_fact(f"""
, d AS (
  SELECT fact.carrier_id, fact.dest_region, cu.segment, p.category, p.subcategory, compliance = 'Atrasado' AS late,
         CASE WHEN {_CALENDAR} THEN CAST(month(order_date) AS VARCHAR) END AS month, CASE WHEN {_CALENDAR} THEN dayname(order_date) END AS day_name
  FROM fact LEFT JOIN ({CUSTOMER_DIM_SQL}) cu ON fact.customer_id = cu.customer_id
  LEFT JOIN ({PRODUCT_DIM_SQL}) p ON fact.product_id = p.product_id WHERE delivery_date IS NOT NULL
)
{_drivers_sql()}
""")

CARRIER_LATE_STREAKS_SQL = with_fact("""
, d AS (SELECT carrier_id, order_date, compliance = 'Atrasado' AS late,
               row_number() OVER (PARTITION BY carrier_id ORDER BY order_date, order_id NULLS LAST) AS pos
        FROM fact WHERE delivery_date IS NOT NULL),
runs AS (SELECT carrier_id, pos - row_number() OVER (PARTITION BY carrier_id ORDER BY pos) AS run, pos, order_date FROM d WHERE late),
streaks AS (SELECT carrier_id, count(*) AS n, min(pos) AS a, max(pos) AS b, min(order_date) AS s, max(order_date) AS e FROM runs GROUP BY carrier_id, run),
longest AS (SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY n DESC, a) AS rn FROM streaks)
SELECT c.carrier_id, c.n AS deliveries, coalesce(l.n, 0) AS longest_streak, l.s AS streak_start, l.e AS streak_end,
       coalesce(now.n, 0) AS current_streak
FROM (SELECT carrier_id, count(*) AS n FROM d GROUP BY carrier_id) c
LEFT JOIN longest l ON l.carrier_id IS NOT DISTINCT FROM c.carrier_id AND l.rn = 1
LEFT JOIN streaks now ON now.carrier_id IS NOT DISTINCT FROM c.carrier_id AND now.b = c.n
""")

PROMISE_BACKTEST_BY_LANE_SQL = with_fact("""
, d AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact WHERE delivery_date IS NOT NULL),
lanes AS (SELECT DISTINCT carrier_id, dest_region, month FROM d),
past AS (
  SELECT l.*, count(*) AS history_orders, quantile_disc(h.actual_days, 0.9) AS proposed_days
  FROM lanes l JOIN d h ON h.carrier_id IS NOT DISTINCT FROM l.carrier_id AND h.dest_region IS NOT DISTINCT FROM l.dest_region
   AND h.delivery_date >= l.month - INTERVAL 12 MONTH AND h.delivery_date < l.month
  GROUP BY ALL
)
SELECT p.*, count(*) AS orders, avg(CAST(d.actual_days <= p.proposed_days AS INTEGER)) AS kept_ratio,
       avg(CAST(d.compliance = 'A Tiempo' AS INTEGER)) AS on_time_ratio
FROM past p JOIN d ON d.carrier_id IS NOT DISTINCT FROM p.carrier_id AND d.dest_region IS NOT DISTINCT FROM p.dest_region AND d.month = p.month
GROUP BY ALL
""")

CARRIER_SWITCH_CANDIDATES_SQL = with_fact(f"""
, late AS (SELECT customer_id, max(carrier_id) AS late_carrier_id, count(*) AS late_orders FROM fact WHERE compliance = 'Atrasado'
           GROUP BY customer_id HAVING count(DISTINCT carrier_id) = 1 AND count(carrier_id) = count(*)),
rates AS (SELECT carrier_id, lower(trim(dest_region, ' ')) AS region,
                 count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo') / nullif(count(*) FILTER (WHERE status = 'Entregado'), 0) AS r
          FROM fact GROUP BY 1, 2)
SELECT l.customer_id, cu.region, l.late_carrier_id, l.late_orders, coalesce(own.r, 0) AS late_carrier_otdr, c.carrier_id, o.r AS otdr_ratio
FROM late l JOIN ({CUSTOMER_DIM_SQL}) cu ON cu.customer_id = l.customer_id AND cu.region IS NOT NULL
LEFT JOIN rates own ON own.carrier_id = l.late_carrier_id AND own.region = lower(trim(cu.region, ' '))
JOIN rates o ON o.region = lower(trim(cu.region, ' ')) AND o.r > coalesce(own.r, 0)
JOIN carrier_master c ON c.carrier_id = o.carrier_id
""")
