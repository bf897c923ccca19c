"""Masked cells of the share report that its published cells give away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.operators.company import NATION
from tradeshare.operators.share import PLACE
from tradeshare.session import materialize

CELL = ["YM", "MN_ID", "LEVEL", *PLACE]


def _cell(level: str | Column, *place: str | Column) -> Column:
    """The name of a cell: its month, menu, level and place; the level's other place columns are null."""
    columns = [F.col(c) if isinstance(c, str) else c for c in place]
    columns += [F.lit(None).cast("string")] * (len(PLACE) - len(columns))
    level = F.lit(level) if isinstance(level, str) else level
    return F.to_json(F.struct("YM", "MN_ID", level.alias("LEVEL"), *[c.alias(n) for c, n in zip(columns, PLACE, strict=True)]))


def _sums(undivided: Column) -> tuple[Column, Column]:
    """The sums in which a cell is the whole, and those in which it is a part, as arrays of names.

    A sum is named by its kind and its whole: a nation has provinces, a
    province districts and cities, a city wards, a district neighbourhoods and
    postcodes, a neighbourhood roads, and a road or postcode the places where
    both meet. A province without districts has neighbourhoods itself.
    """
    null = F.lit(None).cast("string")
    named = lambda kind, whole: F.concat(F.lit(f"{kind} of "), whole)
    of = lambda level: F.col("LEVEL") == level
    own = _cell(F.col("LEVEL"), *PLACE)
    wholes = F.when(of("ANVR01"), F.array(*[named(k, own) for k in ("provinces", "districts", "neighbourhoods", "postcodes")]))
    wholes = wholes.when(of("ANVR02"), F.array(*[named(k, own) for k in ("wards", "neighbourhoods", "postcodes")]))
    wholes = wholes.when(of("ANVR03"), F.array(named("roads", own))).when(of("ANVR04") | of("ANVR05"), F.array(named("ends", own)))

    province = _cell("ANVR01", "ADDR1")
    district = F.when(undivided, province).otherwise(_cell("ANVR02", "ADDR1", "ADDR2"))
    ward = F.col("ADDR2").contains(" ")
    parts = F.when(of("ANVR01") & (F.col("ADDR1") != NATION), F.array(named("provinces", _cell("ANVR01", F.lit(NATION)))))
    parts = parts.when(of("ANVR02") & ward, F.array(named("wards", _cell("ANVR02", "ADDR1", F.substring_index("ADDR2", " ", 1)))))
    parts = parts.when(of("ANVR02"), F.array(named("districts", province)))
    parts = parts.when(of("ANVR03"), F.array(named("neighbourhoods", district))).when(of("ANVR05"), F.array(named("postcodes", district)))
    parts = parts.when(of("ANVR04"), F.array(named("roads", _cell("ANVR03", "ADDR1", "ADDR2", "ADDR3D"))))
    ends = [_cell("ANVR04", "ADDR1", "ADDR2", "ADDR3D", "ADDR3R"), _cell("ANVR05", "ADDR1", "ADDR2", null, null, "POST_CD")]
    return F.coalesce(wholes, F.array().cast("array<string>")), F.coalesce(parts.when(of("ANVR06"), F.array(*[named("ends", e) for e in ends])), F.array().cast("array<string>"))


def disclosed_cells(cube: DataFrame, zones: DataFrame) -> DataFrame:
    """Masked cells of the share cube that a reader can work out, with the pass in which they become known.

    Where all but one cell of a sum are known, the last one follows. ``STEP``
    counts the passes, each using only what was known before it. Only masked
    cells and the sums they take part in are carried from pass to pass.
    """
    undivided = zones.groupBy(F.col("addr1").alias("ADDR1")).agg((F.max("addr2") == "").alias("_undivided"))
    rows = cube.join(F.broadcast(undivided), "ADDR1", "left")
    wholes, parts = _sums(F.coalesce("_undivided", F.lit(False)))
    rows = materialize(rows.select(*CELL, "YN", _cell(F.col("LEVEL"), *PLACE).alias("cell"), wholes.alias("wholes"), parts.alias("parts")), "share-cells")
    masked = rows.where("YN = 'Y'")
    split = rows.select(F.explode("parts").alias("sum")).distinct()  # a whole without parts is no sum
    hidden = materialize(masked.select("cell", F.explode(F.concat("wholes", "parts")).alias("sum")).join(split, "sum", "left_semi"), "hidden-cells")

    known, step = None, 0
    while True:
        step += 1
        alone = hidden.groupBy("sum").agg(F.count("*").alias("n"), F.min("cell").alias("cell")).where("n = 1")
        found = materialize(alone.select("cell").distinct().withColumn("STEP", F.lit(step)), "disclosed-cells")
        if found.isEmpty():
            break
        known = found if known is None else known.unionByName(found)
        hidden = materialize(hidden.join(found, "cell", "left_anti"), "hidden-cells")
    known = found if known is None else known
    return masked.join(known, "cell").select(*CELL, "STEP")
