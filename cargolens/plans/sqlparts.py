"""Reference SQL, in DuckDB's dialect, that states what the jobs compute.

The statements run over views named after the source tables
(`shipment_staging`, `customer_master`, `product_master`, `carrier_master`).
Tests compare each job with its statement. These fragments are shared by the
statements beside each job.
"""


def parsed_date_sql(col: str) -> str:
    """Typed date of trimmed `yyyy-MM-dd` text, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast(trim({col}) AS DATE) END")


def round_ratio_sql(n: str, d: str, factor: int = 1, precision: int = 10) -> str:
    """factor * n / d for integer n and d, rounded half away from zero to 2 decimals."""
    big_n = f"(CAST({n} AS HUGEINT) * {factor * 100})"
    big_d = f"CAST({d} AS HUGEINT)"
    magnitude = f"((2 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d})))"
    signed = f"(CASE WHEN ({big_n} < 0) <> ({big_d} < 0) THEN -{magnitude} ELSE {magnitude} END)"
    return (f"(CASE WHEN {d} IS NULL OR {n} IS NULL OR {d} = 0 THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(18,0)) * 0.01 AS DECIMAL({precision},2)) END)")


def cents_sql(money: str) -> str:
    """A 2-decimal money value as an integer count of cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"


def div0_sql(n: str, d: str) -> str:
    return f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END)"


TYPED_STAGING_SQL = f"""
SELECT ingest_seq, order_id, customer_id, product_id, carrier_id, dest_region,
       sales_amount, shipping_cost, product_cost,
       {parsed_date_sql('order_date')} AS order_date,
       {parsed_date_sql('promised_date')} AS promised_date,
       {parsed_date_sql('delivery_date')} AS delivery_date,
       status
FROM shipment_staging
"""

COMPLIANCE_SQL = """CASE WHEN delivery_date IS NULL THEN 'En Tránsito / Pendiente'
            WHEN delivery_date <= promised_date THEN 'A Tiempo'
            ELSE 'Atrasado' END"""

DERIVED_COLUMNS_SQL = f"""
       CAST(delivery_date - order_date AS INTEGER) AS actual_days,
       CAST(promised_date - order_date AS INTEGER) AS promised_days,
       {COMPLIANCE_SQL} AS compliance,
       CAST(sales_amount - shipping_cost - product_cost AS DECIMAL(18,2)) AS margin"""

# The order fact of the earliest route.
FACT_EARLIEST_SQL = f"""
WITH typed AS ({TYPED_STAGING_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date, ingest_seq) AS rn
  FROM typed WHERE order_date IS NOT NULL AND sales_amount > 0
),
derived AS (
  SELECT order_id, customer_id, product_id, carrier_id, dest_region,
         order_date, promised_date, delivery_date,
         coalesce(status, 'Desconocido') AS status,
         sales_amount, shipping_cost, product_cost,
         {DERIVED_COLUMNS_SQL}
  FROM ranked WHERE rn = 1
),
windowed AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST) AS INTEGER)
      AS customer_order_seq,
    sum(actual_days) OVER w30 AS ma_sum,
    count(actual_days) OVER w30 AS ma_count
  FROM derived
  WINDOW w30 AS (PARTITION BY carrier_id ORDER BY order_date, order_id NULLS LAST
                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT order_id, customer_id, product_id, carrier_id, dest_region, order_date, promised_date,
       delivery_date, status, compliance, sales_amount, shipping_cost, product_cost, margin,
       actual_days, promised_days, customer_order_seq,
       {round_ratio_sql('ma_sum', 'ma_count')} AS moving_avg_days
FROM windowed
"""

# The order fact of the first-seen route.
FACT_FIRST_SEEN_SQL = f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
    FROM shipment_staging
  ) WHERE rn = 1
),
typed AS (
  SELECT order_id, customer_id, product_id, carrier_id, dest_region,
         sales_amount, shipping_cost, product_cost,
         {parsed_date_sql('order_date')} AS order_date,
         {parsed_date_sql('promised_date')} AS promised_date,
         {parsed_date_sql('delivery_date')} AS delivery_date,
         status
  FROM firsts
)
SELECT order_id, customer_id, product_id, carrier_id, dest_region,
       sales_amount, shipping_cost, product_cost, order_date, promised_date, delivery_date,
       status, {DERIVED_COLUMNS_SQL}
FROM typed WHERE order_date IS NOT NULL AND sales_amount > 0
"""


def with_fact(body: str, first_seen: bool = False) -> str:
    """Prefix a statement over `fact` with the fact's definition."""
    fact = FACT_FIRST_SEEN_SQL if first_seen else FACT_EARLIEST_SQL
    return f"WITH fact AS ({fact})\n{body}"


CUSTOMER_DIM_SQL = "SELECT DISTINCT customer_id, segment, region, tenure_years FROM customer_master"
PRODUCT_DIM_SQL = ("SELECT DISTINCT product_id, category, subcategory, base_price, base_cost "
                   "FROM product_master")

# The dashboard measures over the rows of `fact` in scope.
MEASURES_SQL = f"""
  count(*) AS total_orders,
  count(*) FILTER (WHERE status = 'Entregado') AS delivered_orders,
  count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo') AS on_time_orders,
  count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'Atrasado') AS late_orders,
  {div0_sql("count(*) FILTER (WHERE status = 'Entregado' AND compliance = 'A Tiempo')",
            "count(*) FILTER (WHERE status = 'Entregado')")} AS otdr_ratio,
  {div0_sql("count(*) FILTER (WHERE status = 'Cancelado')", "count(*)")} AS cancellation_ratio,
  CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
  CAST(sum(product_cost) AS DECIMAL(38,2)) AS total_product_cost,
  CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS total_logistics_cost,
  CAST(sum(margin) AS DECIMAL(38,2)) AS operating_margin,
  {div0_sql("sum(margin)", "sum(sales_amount)")} AS margin_ratio,
  {div0_sql("sum(sales_amount)", "count(*)")} AS average_ticket,
  avg(actual_days) AS avg_delivery_days,
  avg(promised_days) AS avg_promised_days,
  avg(CASE WHEN compliance = 'Atrasado' THEN actual_days - coalesce(promised_days, 0) END)
    AS avg_delay_days"""
