"""Predicting canonical items for unreviewed product keys.

The model is learned from reviewed dictionary entries; for items among their
labels, the active item master adds barcode, brand and vessel size. It is three
lookup tables built with Spark aggregations and applied with equi-joins (no
pairwise comparison of keys):

1. barcode -> item, the majority item of reviewed keys with that barcode,
   completed by the item master's own barcodes;
2. (brand key, size) -> item, where the brand key is the product name
   without sizes, bracketed remarks and container words;
3. liquor type -> item, for out-of-scope classes (wine, rice wine, ...).

A key takes the first route that knows it, else the most common training
label; the score reflects the route and how unanimous the training votes
were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.operators.dictionary import PLACEHOLDER_ITEM, REVIEWED

# Container and packaging words dropped from names to get a brand key:
# bottle, can, PET, keg, draught, box.
CONTAINER_WORDS = ["병", "캔", "페트", "PET", "KEG", "생", "박스", "BOX"]
ROUTE_WEIGHT = {"barcode": 0.95, "brand": 0.8, "type": 0.5}


def brand_key(name: Column) -> Column:
    s = F.upper(F.translate(name, " ", ""))
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, r"[0-9]+(\.[0-9]+)?(ML|L|리터)?", "")
    s = F.regexp_replace(s, "(" + "|".join(CONTAINER_WORDS) + ")+$", "")
    return F.regexp_replace(s, r"[^0-9A-Z가-힣]", "")


def training_labels(dictionary: DataFrame) -> DataFrame:
    """Reviewed entries with a real item: (NAME, SIZE_ML, BARCODE, TYPE, ITEM)."""
    return dictionary.filter(
        (F.coalesce(F.col("saw"), F.lit(REVIEWED)) == REVIEWED) & (F.col("item") != PLACEHOLDER_ITEM)
    ).select(
        F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), F.col("barcode").alias("BARCODE"),
        F.col("type").alias("TYPE"), F.col("item").alias("ITEM"),
    )


def _first_barcode(bc: Column) -> Column:
    return F.when(bc.isNotNull() & (bc != ""), F.substring_index(F.regexp_replace(bc, "^R", ""), " ", 1))


def _majority(df: DataFrame, key: list[str]) -> DataFrame:
    votes = df.groupBy(*key, "ITEM").agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy(*key).agg(
        F.min_by("ITEM", F.struct(-F.col("n"), F.col("ITEM"))).alias("ITEM"),
        (F.max("n") / F.sum("n")).alias("agree"),
    )


def fit(train: DataFrame, items: DataFrame, known: DataFrame | None = None) -> dict[str, DataFrame]:
    """Learn the three lookup tables; the master only describes the items of ``known`` labels, by default the training labels."""
    t = train.withColumn("_bc", _first_barcode(F.col("BARCODE"))).withColumn("_bk", brand_key(F.col("NAME")))
    master = items.filter(F.col("use_yn") == "Y").join((t if known is None else known).select(F.col("ITEM").alias("item_id")).distinct(), "item_id", "left_semi")
    by_barcode = _majority(
        t.filter(F.col("_bc").isNotNull()).select("_bc", "ITEM").unionByName(
            master.select(F.col("barcode").alias("_bc"), F.col("item_id").alias("ITEM"))
        ),
        ["_bc"],
    )
    by_brand = _majority(
        t.select("_bk", "SIZE_ML", "ITEM").unionByName(
            master.select(brand_key(F.col("brnd_nm")).alias("_bk"), F.col("vsl_size").cast("double").alias("SIZE_ML"), F.col("item_id").alias("ITEM"))
        ).filter(F.col("_bk") != ""),
        ["_bk", "SIZE_ML"],
    )
    by_type = _majority(t.filter(F.col("TYPE").isNotNull()).select("TYPE", "ITEM"), ["TYPE"])
    overall = _majority(t.select(F.lit(0).alias("_all"), "ITEM"), ["_all"]).drop("_all")
    return {"barcode": by_barcode, "brand": by_brand, "type": by_type, "overall": overall}


def predict(model: dict[str, DataFrame], keys: DataFrame) -> DataFrame:
    """(NAME, SIZE_ML, PRED_ITEM, SCORE) for every key."""
    k = keys.select("NAME", "SIZE_ML", "BARCODE", "TYPE").withColumn("_bc", _first_barcode(F.col("BARCODE"))).withColumn(
        "_bk", brand_key(F.col("NAME"))
    )
    bc = model["barcode"].select("_bc", F.col("ITEM").alias("_i1"), F.col("agree").alias("_a1"))
    br = model["brand"].select("_bk", "SIZE_ML", F.col("ITEM").alias("_i2"), F.col("agree").alias("_a2"))
    ty = model["type"].select("TYPE", F.col("ITEM").alias("_i3"), F.col("agree").alias("_a3"))
    overall = model["overall"].select("ITEM").scalar()
    j = k.join(bc, "_bc", "left").join(br, ["_bk", "SIZE_ML"], "left").join(ty, "TYPE", "left")
    item = F.coalesce("_i1", "_i2", "_i3", overall)
    score = (
        F.when(F.col("_i1").isNotNull(), F.col("_a1") * ROUTE_WEIGHT["barcode"])
        .when(F.col("_i2").isNotNull(), F.col("_a2") * ROUTE_WEIGHT["brand"])
        .when(F.col("_i3").isNotNull(), F.col("_a3") * ROUTE_WEIGHT["type"])
        .otherwise(F.lit(0.0))
    )
    return j.select("NAME", "SIZE_ML", item.alias("PRED_ITEM"), score.alias("SCORE"))


def holdout_split(train: DataFrame, fraction_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Split labelled keys by a hash of NAME: about ``fraction_pct`` percent held out."""
    bucket = F.pmod(F.xxhash64(F.col("NAME")), F.lit(100))
    return train.filter(bucket >= fraction_pct), train.filter(bucket < fraction_pct)


def holdout_accuracy(dictionary: DataFrame, items: DataFrame) -> DataFrame:
    """Top-1 accuracy on the held-out labelled keys (one row: N, N_SEEN, CORRECT, ACCURACY).

    Which item a held-out key has stays hidden. The item master describes all
    items that the dictionary uses, as it does for new keys, so items whose
    keys are all held out can be found too; ``N_SEEN`` counts the keys whose
    item other keys show in training.
    """
    labelled = training_labels(dictionary)
    fit_part, held = holdout_split(labelled)
    pred = predict(fit(fit_part, items, known=labelled), held).withColumnRenamed("PRED_ITEM", "_p")
    seen = fit_part.select("ITEM").distinct().withColumn("_seen", F.lit(True))
    scored = held.join(pred, ["NAME", "SIZE_ML"]).join(seen, "ITEM", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("N"),
        F.count_if("_seen").alias("N_SEEN"),
        F.count_if(F.col("_p") == F.col("ITEM")).alias("CORRECT"),
    ).withColumn("ACCURACY", F.col("CORRECT") / F.col("N"))
