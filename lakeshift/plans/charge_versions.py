"""The history of every delivery-charge rule as validity intervals, and the fees in force for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.time import epoch_micros
from lakeshift.operators.intervals import in_force, with_next
from lakeshift.operators.keyed import latest_per_key
from lakeshift.workspace import read_table

ATTRIBUTES = [
    "action_name", "st_code", "dis_st", "dis_ed", "hour_st", "hour_ed", "sp_area", "charge", "in_usr_id",
    "add_charge", "work_day", "addr5_st", "addr5_ed", "area_seq",
]
VERSION_COLUMNS = ["charge_no", "valid_from", "valid_to", *ATTRIBUTES]


def versions(rules: DataFrame, log: DataFrame) -> DataFrame:
    """Every state that a rule was in, from its action in the log to the next one.

    Of actions at the same moment the one logged last counts, then the greatest by its
    attributes. A deletion ends a version and starts none. A rule that the log doesn't know
    has one version, from its creation on. A rule with very many actions is spread over tasks by day.
    """
    order = [F.col(c).desc_nulls_last() for c in ("logged_at", *ATTRIBUTES)]
    counted = latest_per_key(log.where(F.col("action_date").isNotNull()), ["charge_no", "action_date"], order).select(
        "charge_no", F.col("action_date").alias("valid_from"), *ATTRIBUTES)
    logged = with_next(counted, ["charge_no"], "valid_from", F.to_date("valid_from"), "valid_to")
    known = log.where(F.col("action_date").isNotNull()).select("charge_no").distinct()
    unlogged = rules.join(known, "charge_no", "left_anti").withColumns({
        "valid_from": F.col("in_date"), "valid_to": F.lit(None).cast("timestamp_ntz"), "action_name": F.lit(None).cast("string")})
    ends_only = F.coalesce(F.col("action_name").contains("DELETE"), F.lit(False))
    return logged.where(~ends_only).select(*VERSION_COLUMNS).unionByName(unlogged.select(*VERSION_COLUMNS))


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of all delivery-charge rules."""
    return versions(read_table(spark, data_dir, "store_charge"), read_table(spark, data_dir, "charge_history"))


RULE_VERSIONS_SQL = """
WITH counted AS (
  SELECT * FROM charge_history WHERE action_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY charge_no, action_date ORDER BY logged_at DESC,
    action_name DESC NULLS LAST, st_code DESC NULLS LAST, dis_st DESC NULLS LAST, dis_ed DESC NULLS LAST,
    hour_st DESC NULLS LAST, hour_ed DESC NULLS LAST, sp_area DESC NULLS LAST, charge DESC NULLS LAST,
    in_usr_id DESC NULLS LAST, add_charge DESC NULLS LAST, work_day DESC NULLS LAST, addr5_st DESC NULLS LAST,
    addr5_ed DESC NULLS LAST, area_seq DESC NULLS LAST) = 1
), held AS (
  SELECT *, lead(action_date) OVER (PARTITION BY charge_no ORDER BY action_date) AS valid_to FROM counted
)
SELECT charge_no, action_date AS valid_from, valid_to, action_name, st_code, dis_st, dis_ed, hour_st, hour_ed,
       sp_area, charge, in_usr_id, add_charge, work_day, addr5_st, addr5_ed, area_seq
FROM held WHERE action_name IS NULL OR NOT contains(action_name, 'DELETE')
UNION ALL
SELECT charge_no, in_date, NULL, NULL, st_code, dis_st, dis_ed, hour_st, hour_ed,
       sp_area, charge, in_usr_id, add_charge, work_day, addr5_st, addr5_ed, area_seq
FROM store_charge WHERE charge_no NOT IN (SELECT charge_no FROM counted WHERE charge_no IS NOT NULL)
"""


def order_fees(orders: DataFrame, rule_history: DataFrame) -> DataFrame:
    """How many fee rules each order's store had when it was placed, and the range of their charges.

    Orders without an order time are left out. Extracts that agree in order, store and time are one.
    """
    placed = orders.where(F.col("ordered_at").isNotNull()).select("order_id", "store_id", "ordered_at").distinct()
    rules = rule_history.select("st_code", "charge", "valid_from", "valid_to")
    found = in_force(placed.withColumnRenamed("store_id", "st_code"), rules, "st_code", epoch_micros(F.col("ordered_at")),
                     epoch_micros(F.col("valid_from")), epoch_micros(F.col("valid_to")), "charge")
    return found.select("order_id", F.col("st_code").alias("store_id"), "ordered_at", F.col("n").alias("n_rules"),
                        F.col("low").alias("min_charge"), F.col("high").alias("max_charge"))


def order_fee_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fees in force at every order's store at its order time."""
    return order_fees(read_table(spark, data_dir, "order_record"), rule_versions(spark, data_dir))


ORDER_FEE_IN_FORCE_SQL = f"""
WITH version AS ({RULE_VERSIONS_SQL}),
placed AS (SELECT DISTINCT order_id, store_id, ordered_at FROM order_record WHERE ordered_at IS NOT NULL)
SELECT order_id, store_id, ordered_at, count(charge_no) AS n_rules, min(charge) AS min_charge, max(charge) AS max_charge
FROM placed LEFT JOIN version ON st_code = store_id AND valid_from <= ordered_at
  AND (valid_to IS NULL OR ordered_at < valid_to)
GROUP BY ALL
"""
