"""Why figures move between months: returned goods, and suppliers behind changed shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.operators import share


def returns_by_sale_month(tagged: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly sales of each supplier, buyer and item, less the returns of goods sold in that month.

    A month's returns are charged to its own sales first, then to those of the
    latest earlier month that still has any. Goods held by the buyer behave
    like a stack, so window functions give the answer: what is left of a
    month's sales is how far the stock never again falls towards its level
    before that month. ``UNMATCHED`` are returns of goods never seen sold.
    """
    known = F.broadcast(items.select(F.col("item_id").alias("ITEM")))
    key = ["SUP_RGNO", "BYR_RGNO", "ITEM"]
    part = lambda sign: F.coalesce(F.sum(F.greatest(F.lit(0.0), sign * F.col("QTY"))), F.lit(0.0))
    lines = tagged.join(known, "ITEM", "left_semi").select(F.col("wr_dt").alias("YM"), F.col("sup_rgno").alias("SUP_RGNO"), F.col("byr_rgno").alias("BYR_RGNO"), "ITEM", "QTY")
    months = lines.groupBy("YM", *key).agg(part(F.lit(1)).alias("SOLD"), part(F.lit(-1)).alias("_back"))
    so_far = Window.partitionBy(*key).orderBy("YM").rowsBetween(Window.unboundedPreceding, 0)
    from_now = Window.partitionBy(*key).orderBy("YM").rowsBetween(0, Window.unboundedFollowing)
    last = Window.partitionBy(*key).orderBy("YM")
    stock = months.withColumn("_sum", F.sum(F.col("SOLD") - F.col("_back")).over(so_far))
    stock = stock.withColumn("_short", F.greatest(F.lit(0.0), -F.min("_sum").over(so_far)))  # returned in vain so far
    stock = stock.withColumn("_held", F.col("_sum") + F.col("_short"))
    before = lambda c: F.coalesce(F.lag(c).over(last), F.lit(0.0))
    stock = stock.withColumn("NET", F.greatest(F.lit(0.0), F.min("_held").over(from_now) - before("_held")))
    return stock.select("YM", *key, "SOLD", (F.col("SOLD") - F.col("NET")).alias("RETURNED"), "NET", (F.col("_short") - before("_short")).alias("UNMATCHED"))


def share_change_drivers(ym: str, previous: str, mart: DataFrame, menus: DataFrame, membership: DataFrame) -> DataFrame:
    """Each supplier's part in the change of a menu's volume share in a province since the month before.

    ``mart`` holds both months, ``menus`` those in force in ``ym``. A supplier
    moves the share by how much more of the target it sells than the province
    did before, so parts add up to the whole change. ``PRESENCE`` tells
    suppliers that appeared or vanished with the collected data.
    """
    menu_items = share.menu_items(menus, membership).drop("YM")
    seen = mart.groupBy("SUP_RGNO").agg(F.bool_or(F.col("YM") == ym).alias("_now"), F.bool_or(F.col("YM") == previous).alias("_before"))
    sold = mart.groupBy("YM", "ADDR1", "SUP_RGNO", "ITEM").agg(F.sum("QT").alias("QT")).join(menu_items, "ITEM")
    of = lambda month, target: F.coalesce(F.sum(F.when((F.col("YM") == month) & (F.col("IS_TARGET") | F.lit(not target)), F.col("QT"))), F.lit(0.0))
    place = ["MN_ID", "ADDR1"]
    own = sold.groupBy(*place, "SUP_RGNO").agg(of(ym, False).alias("M1"), of(ym, True).alias("T1"), of(previous, False).alias("M0"), of(previous, True).alias("T0"))
    whole = own.groupBy(*place).agg(F.sum("M1").alias("A1"), F.sum("M0").alias("A0"), F.sum("T0").alias("_t0")).where("A1 > 0 AND A0 > 0")
    s = F.col("_t0") / F.col("A0")
    change = 100 * ((F.col("T1") - s * F.col("M1")) / F.col("A1") - (F.col("T0") - s * F.col("M0")) / F.col("A0"))
    presence = F.when(~F.col("_before"), "new").when(~F.col("_now"), "lost").otherwise("both")
    return own.join(whole, place).join(seen, "SUP_RGNO").select(F.lit(ym).alias("YM"), *place, "SUP_RGNO", change.alias("CHANGE"), presence.alias("PRESENCE"))
