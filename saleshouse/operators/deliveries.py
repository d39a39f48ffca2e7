"""How orders move: the time until delivery, and paths through the statuses that should not happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.functions.text import canonical_status, is_status

# An order's normal way, and the statuses in which it ends without delivery.
STEPS = ("created", "approved", "invoiced", "processing", "shipped", "delivered")
CALLED_OFF = ("canceled", "unavailable")


def delivery_time_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of orders still undelivered after each number of days, per customer state.

    This is the Kaplan-Meier estimate: an open order counts as undelivered for as
    long as it has been watched and then leaves, so that slow orders are not lost
    from the curve just because they are still on their way.  Days are full days of
    24 hours.  Orders whose customer or state is unknown are left out, as are
    orders called off or delivered before they were placed.
    """
    latest = orders.agg(F.max(F.greatest("purchase_time", "delivery_time"))).scalar()
    states = customers.groupBy("customer_id").agg(F.min("state").alias("state")).where(F.col("state").isNotNull())
    status = canonical_status(F.col("order_status"))
    delivered = (status == "delivered") & (F.col("delivery_time") >= F.col("purchase_time"))
    open_ = F.col("delivery_time").isNull() & ~F.coalesce(status.isin("delivered", *CALLED_OFF), F.lit(False))
    watched = orders.distinct().select(
        "customer_id",
        delivered.alias("delivered"),
        F.timestamp_diff("DAY", F.col("purchase_time"), F.when(delivered, F.col("delivery_time")).when(open_, latest)).cast("int").alias("days"),
    )
    daily = watched.where(F.col("days").isNotNull()).join(states, "customer_id").groupBy("state", "days").agg(
        F.count_if(F.col("delivered")).alias("delivered"), F.count(F.lit(1)).alias("leaving")
    )
    from_here = Window.partitionBy("state").orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = Window.partitionBy("state").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.withColumn("at_risk", F.sum("leaving").over(from_here))
    share = F.product(1 - F.col("delivered") / F.col("at_risk")).over(up_to_here)
    curve = at_risk.withColumn("undelivered_share", share).where("delivered > 0")
    return curve.select("state", "days", "delivered", "at_risk", "undelivered_share")


def odd_status_paths(history: DataFrame) -> DataFrame:
    """Orders whose status went backwards or skipped a step, with the whole path.

    ``history`` holds moves from old_status to new_status as
    :func:`saleshouse.operators.history.order_status_history` gives them.  A move
    goes back if it leads to an earlier step, or to any step from an order that was
    called off.  A move to a later step skips those between.  Moves from or to other
    statuses are neither.
    """
    step = lambda c: F.nullif(F.array_position(F.array(*map(F.lit, STEPS)), canonical_status(F.col(c))), F.lit(0))
    old, new = step("old_status"), step("new_status")
    called_off = F.coalesce(canonical_status(F.col("old_status")).isin(*CALLED_OFF), F.lit(False))
    back = new.isNotNull() & (called_off | F.coalesce(new < old, F.lit(False)))
    moves = history.select(
        "order_id",
        back.cast("long").alias("back"),
        F.coalesce(F.greatest(new - old - 1, F.lit(0)), F.lit(0)).alias("skipped"),
        F.struct("valid_from", "update_id", "old_status", "new_status").alias("move"),
    )
    orders = moves.groupBy("order_id").agg(
        F.sum("back").alias("moves_back"),
        F.sum("skipped").alias("steps_skipped"),
        F.array_sort(F.collect_list("move")).alias("moves"),
    )
    path = F.concat(F.array(F.col("moves")[0]["old_status"]), F.transform("moves", lambda m: m["new_status"]))
    return orders.where("moves_back > 0 OR steps_skipped > 0").select("order_id", "moves_back", "steps_skipped", path.alias("path"))


# Reference SQL (DuckDB dialect) over the typed tables; the second over the rows of
# ``order_status_history`` as ``history``.
DELIVERY_TIME_CURVE_SQL = """
SELECT state, days, delivered, at_risk,
       product(1 - delivered / at_risk) OVER (PARTITION BY state ORDER BY days) AS undelivered_share
FROM (SELECT state, days, delivered, sum(leaving) OVER (PARTITION BY state ORDER BY days DESC) AS at_risk
      FROM (SELECT state, CAST(floor(epoch(until - purchase_time) / 86400) AS INTEGER) AS days,
                   count(*) FILTER (delivered) AS delivered, count(*) AS leaving
            FROM (SELECT c.state, o.purchase_time, o.status = 'delivered' AS delivered,
                         CASE WHEN o.status = 'delivered' THEN o.delivery_time ELSE l.latest END AS until
                  FROM (SELECT DISTINCT *, lower(strip_accents(order_status)) AS status FROM orders) o
                  JOIN (SELECT customer_id, min(state) AS state FROM customers GROUP BY 1) c USING (customer_id),
                       (SELECT greatest(max(purchase_time), max(delivery_time)) AS latest FROM orders) l
                  WHERE c.state IS NOT NULL AND o.purchase_time IS NOT NULL
                    AND (o.status = 'delivered' AND o.delivery_time >= o.purchase_time
                         OR o.delivery_time IS NULL AND coalesce(o.status, '') NOT IN ('delivered', 'canceled', 'unavailable'))) w
            GROUP BY ALL) d) r
WHERE delivered > 0"""

ODD_STATUS_PATHS_SQL = """
SELECT order_id, CAST(sum(CAST(back AS INT)) AS BIGINT) AS moves_back, CAST(sum(skipped) AS BIGINT) AS steps_skipped,
       list_prepend(first(old_status ORDER BY valid_from, update_id), list(new_status ORDER BY valid_from, update_id)) AS path
FROM (SELECT *, n > 0 AND (o > n OR lower(strip_accents(old_status)) IN ('canceled', 'unavailable')) AS back,
             CASE WHEN o > 0 AND n > o THEN n - o - 1 ELSE 0 END AS skipped
      FROM (SELECT *, coalesce(list_position(steps, lower(strip_accents(old_status))), 0) AS o,
                   coalesce(list_position(steps, lower(strip_accents(new_status))), 0) AS n
            FROM history, (SELECT ['created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered'] AS steps) s) p) m
GROUP BY order_id HAVING moves_back > 0 OR steps_skipped > 0"""
