"""The product dictionary: labelling input, checks, publishing and tagging.

The dictionary maps a product key (canonical ``name``, size in ml) to a
canonical item. Each month new keys from the base are profiled, labelled
(outside this library, or by :mod:`tradeshare.operators.labels`), checked
and merged; the published dictionary then tags every base line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.functions import calendar
from tradeshare.functions.text import try_cast
from tradeshare.operators.extract import BASE_COLUMNS

REVIEWED = "봄"  # review state "seen"
UNREVIEWED = "안봄"  # review state "not seen"
PLACEHOLDER_ITEM = "9999"
OUT_OF_SCOPE_CLASSES = ["WINE", "JAPANESE", "CHINESE", "RICEWINE", "OTHER"]
KNOWN_LABELS = OUT_OF_SCOPE_CLASSES + [PLACEHOLDER_ITEM]

DICTIONARY_COLUMNS = ["wr_dt", "barcode", "type", "name", "item_sz", "item_up", "amt", "item", "saw"]


def ingest_labels(labels: DataFrame) -> DataFrame:
    """Typed label rows: null review state means reviewed, two-digit type,
    numeric size, empty text for null barcode and name."""
    return labels.select(
        "wr_dt",
        F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
        F.lpad(F.col("type"), 2, "0").alias("type"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        try_cast(F.col("item_sz").cast("string"), "double").alias("item_sz"),
        "item_up",
        "amt",
        "item",
        F.coalesce(F.col("saw"), F.lit(REVIEWED)).alias("saw"),
    )


def _newest_entry_order() -> list[Column]:
    reviewed_first = F.when(F.coalesce(F.col("saw"), F.lit(REVIEWED)) == REVIEWED, 0).otherwise(1)
    # Rows still tied (same key, month, state and item) are copies but for
    # the figures; the greatest value of each decides, so the choice is deterministic.
    return [
        F.col("wr_dt").desc(), reviewed_first, F.col("item").asc_nulls_last(),
        F.col("amt").desc_nulls_last(), F.col("item_up").desc_nulls_last(), F.col("barcode").desc_nulls_last(), F.col("type").desc_nulls_last(),
    ]


def newest_per_key(labels: DataFrame, *also: str) -> DataFrame:
    """One row per (name, item_sz) and the columns ``also``: newest month, reviewed first, smallest item.

    Groups are the few versions of one key, so the window never concentrates
    much data in a task.
    """
    w = Window.partitionBy("name", "item_sz", *also).orderBy(*_newest_entry_order())
    return labels.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def label_violations(labels: DataFrame, items: DataFrame) -> DataFrame:
    """Label rows that block publishing: unknown item or blank name."""
    known = items.select(F.col("item_id").alias("item")).unionByName(
        labels.sparkSession.createDataFrame([(x,) for x in KNOWN_LABELS], "item string")
    )
    unknown = labels.join(F.broadcast(known.distinct()), "item", "left_anti").select(
        F.lit("unknown_label").alias("KIND"), F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML")
    )
    blank = labels.filter(F.trim(F.coalesce(F.col("name"), F.lit(""))) == "").select(
        F.lit("blank_key").alias("KIND"), F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML")
    )
    return unknown.unionByName(blank)


def gate(df: DataFrame, violations: DataFrame) -> DataFrame:
    """``df`` when there are no violations, else no rows.

    The check is a scalar subquery, so it is evaluated by Spark inside the
    same job rather than by a driver-side count.
    """
    n_bad = violations.select(F.count(F.lit(1))).scalar()
    return df.filter(n_bad == 0)


def publish_dictionary(labels: DataFrame, items: DataFrame) -> DataFrame:
    """Gate-checked cumulative dictionary, newest entry per key."""
    published = newest_per_key(labels).select(
        "wr_dt",
        F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
        F.lpad(F.col("type"), 2, "0").alias("type"),
        "name",
        F.col("item_sz").cast("double").alias("item_sz"),
        "item_up",
        "amt",
        "item",
        F.coalesce(F.col("saw"), F.lit(REVIEWED)).alias("saw"),
    )
    return gate(published, label_violations(labels, items))


def tag_lines(base: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``ITEM`` to every base line by (NAME, SIZE_ML); unmatched lines keep null.

    The dictionary has one row per key, so the left join never multiplies
    lines and the row count is preserved.
    """
    d = dictionary.select(F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), F.col("item").alias("ITEM"))
    return base.join(d, ["NAME", "SIZE_ML"], "left").select(*BASE_COLUMNS, "ITEM")


def entries_in_force(labels: DataFrame) -> DataFrame:
    """Each entry that was ever in force, with the first month in which it was and the first in which it no longer was.

    A key's entry of a month holds until the key's next month, so later rows never displace it for earlier months.
    """
    later = F.lead("wr_dt").over(Window.partitionBy("name", "item_sz").orderBy("wr_dt"))
    return newest_per_key(labels, "wr_dt").select(
        F.col("name").alias("NAME"), F.col("item_sz").cast("double").alias("SIZE_ML"), F.col("item").alias("ITEM"), F.col("wr_dt").alias("DICT_YM"), later.alias("UNTIL_YM")
    )


def tag_lines_as_of(base: DataFrame, labels: DataFrame, inv_lag: int = 2) -> DataFrame:
    """Base lines of any months with ``ITEM`` and ``DICT_YM`` of the dictionary in force for their month and feed.

    The inv feed borrows the dictionary of ``inv_lag`` months before. One join
    on name, size and the entries' periods tags the whole history; a key's
    periods don't overlap, so no line is multiplied.
    """
    entries = entries_in_force(labels)
    as_of = F.when(F.col("feed") == "inv", calendar.month_col_shift(F.col("wr_dt"), -inv_lag)).otherwise(F.col("wr_dt"))
    lines = base.withColumn("_as_of", as_of)
    in_force = (lines["_as_of"] >= entries["DICT_YM"]) & (entries["UNTIL_YM"].isNull() | (lines["_as_of"] < entries["UNTIL_YM"]))
    same_key = (lines["NAME"] == entries["NAME"]) & (lines["SIZE_ML"] == entries["SIZE_ML"])
    return lines.join(entries, same_key & in_force, "left").select(*[lines[c] for c in BASE_COLUMNS], "ITEM", "DICT_YM")


def supplier_corrections(tagged: DataFrame, items: DataFrame) -> DataFrame:
    """Where a supplier's own barcodes all name one other item than the tagged one.

    Only lines with a single barcode count, and only barcodes that exactly one
    active item of the master has.
    """
    named = (
        items.where((F.col("use_yn") == "Y") & F.col("barcode").rlike(r"^\d{13}\z"))
        .groupBy(F.concat(F.lit("R"), "barcode").alias("BARCODE"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("item_id").alias("_named"))
        .where(F.col("_n") == 1)
    )
    return (
        tagged.where(F.col("ITEM").isNotNull())
        .join(F.broadcast(named), "BARCODE")
        .groupBy(F.col("sup_rgno").alias("SUP_RGNO"), "NAME", "SIZE_ML", F.col("ITEM").alias("OLD_ITEM"))
        .agg(F.min("_named").alias("NEW_ITEM"), F.max("_named").alias("_other"))
        .where((F.col("NEW_ITEM") == F.col("_other")) & (F.col("NEW_ITEM") != F.col("OLD_ITEM")))
        .drop("_other")
    )


def correct_items(tagged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Tagged lines with corrected items; ``OLD_ITEM`` keeps the item before.

    ``corrections`` has one row per supplier, name, size and old item, so no
    line is multiplied.
    """
    lines = tagged.select(*BASE_COLUMNS, F.col("ITEM").alias("OLD_ITEM"))
    keyed = corrections.withColumnRenamed("SUP_RGNO", "sup_rgno")
    return lines.join(keyed, ["sup_rgno", "NAME", "SIZE_ML", "OLD_ITEM"], "left").select(
        *BASE_COLUMNS, F.coalesce("NEW_ITEM", "OLD_ITEM").alias("ITEM"), "OLD_ITEM"
    )


def regional_retag(tagged: DataFrame, master: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve placeholder items by whether the buyer's province of the month is in a group.

    ``rules`` has columns PLACEHOLDER, PROVINCES (array of provinces), INSIDE
    and OUTSIDE; it is a small parameter table and is broadcast.
    """
    buyer = master.select(F.col("YM").alias("wr_dt"), F.col("COM_RGNO").alias("byr_rgno"), F.col("ADDR1").alias("_addr1"), F.lit(True).alias("_known"))
    r = F.broadcast(rules.withColumnRenamed("PLACEHOLDER", "ITEM"))
    joined = tagged.join(r, "ITEM", "left").join(buyer, ["wr_dt", "byr_rgno"], "left")
    inside = F.coalesce(F.array_contains(F.col("PROVINCES"), F.col("_addr1")), F.lit(False))
    new_item = (
        F.when(F.col("INSIDE").isNull() | F.col("_known").isNull(), F.col("ITEM"))
        .when(inside, F.col("INSIDE"))
        .otherwise(F.col("OUTSIDE"))
    )
    return joined.withColumn("ITEM", new_item).select(*BASE_COLUMNS, "ITEM")


def _most_used(base: DataFrame, value: str, keys: list[str], exclude: list[str] | None = None) -> DataFrame:
    """Per key: the non-null value used by the most distinct suppliers, ties smallest."""
    rows = base.filter(F.col(value).isNotNull())
    if exclude:
        rows = rows.filter(~F.col(value).isin(exclude))
    counted = (
        rows.select(*keys, value, "sup_rgno")
        .distinct()
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(-F.col("n"), F.col(value))).alias(value))


def key_profiles(base: DataFrame, by_month: bool = False) -> DataFrame:
    """Per (NAME, SIZE_ML) key (and month): amount, mean unit price, and the
    barcode and type used by the most distinct suppliers (type 03 ignored)."""
    keys = (["wr_dt"] if by_month else []) + ["NAME", "SIZE_ML"]
    profile = base.groupBy(*keys).agg(F.sum("sup_amt").alias("AMT"), F.avg("UNIT_PRICE").alias("UNIT_PRICE"))
    barcode = _most_used(base, "BARCODE", keys)
    typ = _most_used(base, "TYPE", keys, exclude=["03"])
    return profile.join(barcode, keys, "left").join(typ, keys, "left")


def labelling_input(ym: str, base: DataFrame, dictionary: DataFrame, keep_known: bool = False) -> DataFrame:
    """Profile every (NAME, SIZE_ML) key of the month and mark it known or new."""
    d = newest_per_key(dictionary).select(
        F.col("name").alias("NAME"),
        F.col("item_sz").alias("SIZE_ML"),
        F.col("wr_dt").alias("_wr_dt"),
        F.coalesce(F.col("saw"), F.lit(REVIEWED)).alias("_saw"),
        F.col("item").alias("_item"),
        F.lit(True).alias("_known"),
    )
    out = key_profiles(base).join(d, ["NAME", "SIZE_ML"], "left").select(
        "NAME",
        "SIZE_ML",
        "AMT",
        "UNIT_PRICE",
        "BARCODE",
        "TYPE",
        F.when(F.col("_known"), F.col("_wr_dt")).otherwise(F.lit(ym)).alias("WR_DT"),
        F.when(F.col("_known"), F.col("_saw")).otherwise(F.lit(UNREVIEWED)).alias("SAW"),
        F.when(F.col("_known"), F.col("_item")).alias("ITEM"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("KNOWN"),
    )
    return out if keep_known else out.drop("KNOWN")


def training_rows(labelling: DataFrame) -> DataFrame:
    """Reviewed entries of the labelling set, usable as training labels."""
    return labelling.filter((F.col("SAW") == REVIEWED) & F.col("ITEM").isNotNull())


def draft_dictionary(ym: str, labelling: DataFrame, predictions: DataFrame) -> DataFrame:
    """Carried labels for known keys plus predicted labels (unreviewed) for new keys."""
    """``labelling`` must carry the KNOWN flag (``labelling_input(..., keep_known=True)``)."""
    p = predictions.select("NAME", "SIZE_ML", F.col("PRED_ITEM").alias("_pred"))
    known = F.col("KNOWN")
    return labelling.join(p, ["NAME", "SIZE_ML"], "left").select(
        "NAME",
        "SIZE_ML",
        "AMT",
        "UNIT_PRICE",
        "BARCODE",
        "TYPE",
        "WR_DT",
        "SAW",
        F.when(known, F.col("ITEM")).otherwise(F.col("_pred")).alias("ITEM"),
        F.when(known, F.lit("OLD")).otherwise(F.lit("NEW")).alias("SRC"),
    )


def barcode_consensus(tagged: DataFrame) -> DataFrame:
    """Most used barcode and item per key, majority item per barcode, types seen.

    Votes are counted by lines. Every step is an aggregation, so a hot key
    is combined map-side before the shuffle.
    """
    key = ["NAME", "SIZE_ML"]
    bc = (
        tagged.withColumn("_bc", F.coalesce(F.col("BARCODE"), F.lit("")))
        .groupBy(*key, "_bc")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*key)
        .agg(F.min_by(F.col("_bc"), F.struct(-F.col("n"), F.col("_bc"))).alias("BARCODE"))
    )
    it = (
        tagged.filter(F.col("ITEM").isNotNull())
        .groupBy(*key, "ITEM")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*key)
        .agg(F.min_by(F.col("ITEM"), F.struct(-F.col("n"), F.col("ITEM"))).alias("ITEM"))
    )
    types = (
        tagged.filter(F.col("TYPE").isNotNull())
        .select(*key, "TYPE")
        .distinct()
        .groupBy(*key)
        .agg(F.array_sort(F.collect_list("TYPE")).alias("TYPES"))
    )
    keys = tagged.select(*key).distinct()
    per_key = keys.join(bc, key, "left").join(it, key, "left").join(types, key, "left")
    per_key = per_key.withColumn("TYPES", F.coalesce(F.col("TYPES"), F.array().cast("array<string>")))
    maj = (
        per_key.filter((F.col("BARCODE") != "") & F.col("ITEM").isNotNull())
        .groupBy("BARCODE", "ITEM")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("BARCODE")
        .agg(F.min_by(F.col("ITEM"), F.struct(-F.col("n"), F.col("ITEM"))).alias("MAJ_ITEM"))
    )
    return per_key.join(maj, "BARCODE", "left").select(
        *key,
        "BARCODE",
        "ITEM",
        "TYPES",
        F.when(F.col("BARCODE") != "", F.col("MAJ_ITEM")).alias("MAJ_ITEM"),
        F.coalesce(F.col("ITEM") != F.col("MAJ_ITEM"), F.lit(False)).alias("MINORITY"),
    )


# Out-of-scope classes in the order they are tried, each with the general words
# for its drinks. Brand names belong in the caller's own list.
DEFAULT_KEYWORD_CLASSES: list[tuple[str, list[str]]] = [
    ("WINE", ["와인", "샴페인", "wine"]),
    ("JAPANESE", ["사케", "일본주", "sake"]),
    ("CHINESE", ["고량주", "백주", "중국술"]),
    ("RICEWINE", ["막걸리", "탁주", "동동주"]),
    ("OTHER", ["리큐르", "브랜디", "보드카", "데킬라", "과실주"]),
]


def keyword_category(name: Column, classes: list[tuple[str, list[str]]] = DEFAULT_KEYWORD_CLASSES) -> Column:
    """The first class with a word that occurs in the upper-case name, else null."""
    return F.coalesce(
        F.lit(None).cast("string"),
        *[
            F.when(F.exists(F.array(*[F.lit(w.upper()) for w in words]), lambda word: name.contains(word)), cls)
            for cls, words in classes
            if words
        ],
    )


def keyword_categories(labelling: DataFrame, classes: list[tuple[str, list[str]]] = DEFAULT_KEYWORD_CLASSES) -> DataFrame:
    """Unreviewed product keys with their out-of-scope class."""
    return labelling.filter(F.col("SAW") == UNREVIEWED).select(
        "NAME", "SIZE_ML", keyword_category(F.col("NAME"), classes).alias("CATEGORY")
    )


def _character_groups(text: Column, longest: int) -> Column:
    """The distinct groups of up to ``longest`` neighbouring characters."""
    starts = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), F.length(text) - i + 1)), lambda n: F.substring(text, i, n)))))


def categories_by_words(labelling: DataFrame, words: DataFrame, group: int = 3) -> DataFrame:
    """Unreviewed product keys with the class of the first word that their name contains.

    ``words`` (PLACE, CATEGORY, WORD) may be large; classes are tried in the
    order of PLACE, of equal places the smaller CATEGORY wins. Words are matched
    in upper case; null and empty ones match nothing. Each word is looked up by
    the one of its character groups that the fewest names have, and only names
    with that group are searched for the whole word.
    """
    keys = labelling.filter(F.col("SAW") == UNREVIEWED).select("NAME", "SIZE_ML")
    names = keys.select("NAME").filter(F.length("NAME") > 0).distinct()
    in_names = names.select("NAME", F.explode(_character_groups(F.col("NAME"), group)).alias("_group"))
    sought = words.select("PLACE", "CATEGORY", F.upper("WORD").alias("_word")).filter(F.length("_word") > 0).distinct()
    full_length = F.least(F.lit(group), F.length("_word"))
    in_words = sought.select("_word", full_length.alias("_n")).distinct().select("_word", "_n", F.explode(_character_groups(F.col("_word"), group)).alias("_group"))
    common = in_names.groupBy("_group").agg(F.count(F.lit(1)).alias("_names"))
    # A word with a group that no name has can't occur, so its count of zero rules it out.
    rarest = in_words.filter(F.length("_group") == F.col("_n")).join(common, "_group", "left").groupBy("_word").agg(
        F.min(F.struct(F.coalesce("_names", F.lit(0)).alias("_names"), "_group")).alias("_best")
    )
    keyed = sought.join(rarest.filter("_best._names > 0").select("_word", "_best._group"), "_word")
    hits = in_names.join(keyed, "_group").filter(F.col("NAME").contains(F.col("_word")))
    found = hits.groupBy("NAME").agg(F.min(F.struct("PLACE", "CATEGORY")).alias("_first"))
    return keys.join(found, "NAME", "left").select("NAME", "SIZE_ML", F.col("_first.CATEGORY").alias("CATEGORY"))


def review_queue(draft: DataFrame, items: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Flag unreviewed entries for human review (amount, size band, keyword,
    whisky label, whisky type, unusual type and size)."""
    keywords = keywords or []
    whisky = items.filter(F.col("kind") == "whisky").select(F.col("item_id").alias("ITEM"), F.lit(True).alias("_wsk"))
    sz, typ = F.col("SIZE_ML"), F.col("TYPE")
    size_band = (sz <= 200) | sz.between(330, 375) | sz.between(473, 560) | (sz == 640) | (sz == 700) | (sz >= 1000)
    kw = F.lit(False)
    for k in keywords:
        kw = kw | F.col("NAME").contains(k)
    usual = ((typ == "06") & (sz == 750)) | ((typ == "04") & (sz == 720)) | ((typ == "04") & (sz == 900))
    flag = (
        (F.abs(F.col("AMT")) >= 500000)
        | F.coalesce(size_band, F.lit(False))
        | kw
        | F.coalesce(F.col("_wsk"), F.lit(False))
        | F.coalesce(typ.contains("09"), F.lit(False))
        | ~F.coalesce(usual, F.lit(False))
    )
    return (
        draft.filter(F.col("SAW") == UNREVIEWED)
        .join(F.broadcast(whisky), "ITEM", "left")
        .select("NAME", "SIZE_ML", "AMT", "TYPE", "ITEM", F.coalesce(flag, F.lit(True)).alias("FLAG"))
    )


def dictionary_checks(labels: DataFrame, items: DataFrame, labelling: DataFrame, base: DataFrame, tagged: DataFrame) -> DataFrame:
    """Every violation that blocks publishing; empty means publishable."""
    known = items.select(F.col("item_id").alias("item")).unionByName(
        labels.sparkSession.createDataFrame([(x,) for x in KNOWN_LABELS], "item string")
    )
    null_detail = F.lit(None).cast("string").alias("DETAIL")
    unknown = labels.join(F.broadcast(known.distinct()), "item", "left_anti").select(
        F.lit("unknown_label").alias("KIND"), F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), null_detail
    )
    dup = (
        labels.groupBy("wr_dt", "name", "item_sz")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("name", "item_sz")
        .distinct()
        .select(F.lit("duplicate_key").alias("KIND"), F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), null_detail)
    )
    blank = labels.filter(F.trim(F.coalesce(F.col("name"), F.lit(""))) == "").select(
        F.lit("blank_key").alias("KIND"), F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), null_detail
    )
    unlabelled = labelling.filter(F.col("ITEM").isNull()).select(
        F.lit("unlabelled_key").alias("KIND"), "NAME", "SIZE_ML", null_detail
    )
    counts = base.agg(F.count(F.lit(1)).alias("nb"), F.first(tagged.select(F.count(F.lit(1))).scalar()).alias("nt"))
    row_count = counts.filter("nb != nt").select(
        F.lit("row_count").alias("KIND"),
        F.lit(None).cast("string").alias("NAME"),
        F.lit(None).cast("double").alias("SIZE_ML"),
        F.concat(F.lit("base="), F.col("nb"), F.lit(" tagged="), F.col("nt")).alias("DETAIL"),
    )
    return unknown.unionByName(dup).unionByName(blank).unionByName(unlabelled).unionByName(row_count)


def dictionary_progress(ym: str, labelling: DataFrame, previous: DataFrame, reviews: DataFrame) -> DataFrame:
    """Entries per review state in the cumulative dictionary, with the month's new keys, against last month's.

    ``reviews`` is the log of checks. The month's checked keys are counted with
    the state they have now: as automatic where the prediction model gave the
    label, else as manual.
    """
    state = F.coalesce(F.col("SAW"), F.lit(REVIEWED)).alias("SAW")
    entries = newest_per_key(previous).select(F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), F.col("saw").alias("SAW"))
    same = F.col("NAME").eqNullSafe(F.col("_name")) & F.col("SIZE_ML").eqNullSafe(F.col("_size"))
    known = entries.select(F.col("NAME").alias("_name"), F.col("SIZE_ML").alias("_size"))
    added = labelling.select("NAME", "SIZE_ML", "SAW").join(known, same, "left_anti")
    checked = reviews.where(F.col("ym") == ym).groupBy(F.col("name").alias("_name"), F.col("item_sz").alias("_size"))
    checked = checked.agg(F.coalesce(F.bool_or(F.col("predict_label") == "1"), F.lit(False)).alias("_auto"))
    now = entries.unionByName(added).join(checked, same, "left")
    checks = now.groupBy(state).agg(F.count_if("_auto").alias("N_AUTOMATIC"), F.count_if(~F.col("_auto")).alias("N_MANUAL"))
    cur = entries.unionByName(added).groupBy(state).agg(F.count(F.lit(1)).alias("N_NOW"))
    prev = entries.groupBy(state).agg(F.count(F.lit(1)).alias("N_PREV"))
    total = F.sum("N_NOW").over(Window.partitionBy())
    return (
        cur.join(checks, "SAW")
        .join(prev, "SAW", "full")
        .fillna(0, ["N_NOW", "N_PREV"])
        .select(
            F.lit(ym).alias("YM"),
            "SAW",
            "N_NOW",
            "N_PREV",
            (F.col("N_NOW") - F.col("N_PREV")).alias("CHANGE"),
            F.try_divide(F.col("N_NOW") * 100.0, total).alias("PCT_NOW"),
            "N_AUTOMATIC",
            "N_MANUAL",
        )
    )


def dictionary_replay(first_dictionary: DataFrame, month_profiles: DataFrame) -> DataFrame:
    """The dictionary after replaying every month's new keys in order.

    Replaying month by month adds each key once, at its first month, and
    never changes it afterwards; so the final dictionary is the starting one
    plus, for every other key, its profile from the first month it appears.
    ``month_profiles`` holds per-month key profiles (WR_DT = month).
    """
    start = first_dictionary.select(
        F.col("name").alias("NAME"),
        F.col("item_sz").alias("SIZE_ML"),
        F.col("wr_dt").alias("WR_DT"),
        F.col("saw").alias("SAW"),
        F.col("item").alias("ITEM"),
        F.col("amt").alias("AMT"),
        F.col("item_up").alias("UNIT_PRICE"),
        F.col("barcode").alias("BARCODE"),
        F.col("type").alias("TYPE"),
    )
    first = (
        month_profiles.join(start.select("NAME", "SIZE_ML"), ["NAME", "SIZE_ML"], "left_anti")
        .groupBy("NAME", "SIZE_ML")
        .agg(F.min_by(F.struct("WR_DT", "AMT", "UNIT_PRICE", "BARCODE", "TYPE"), F.col("WR_DT")).alias("f"))
    )
    added = first.select(
        "NAME", "SIZE_ML", "f.WR_DT", F.lit(UNREVIEWED).alias("SAW"), F.lit(None).cast("string").alias("ITEM"),
        "f.AMT", "f.UNIT_PRICE", "f.BARCODE", "f.TYPE",
    )
    return start.unionByName(added)
