"""Independent SQL statements of what some jobs return.

Each constant is plain SQL over the input tables registered as views under
their own names, with ``{ym}`` standing for the reporting month where one is
needed. Tests run them in DuckDB and compare with the Spark job, so every
statement here is written from the job's specification, not from its code.
"""

LATEST_BUILDINGS = """
SELECT bd_mng_no AS BD_MNG_NO,
       substr(bd_mng_no, 1, 19) AS PNU,
       sd_nm AS SD_NM,
       coalesce(sgg_nm, '') AS SGG_NM,
       bjd_nm AS BJD_NM,
       CASE WHEN jibn_sb_no IS NULL OR jibn_sb_no IN ('', '0') THEN jibn_ma_no ELSE jibn_ma_no || '-' || jibn_sb_no END AS DNUM,
       rd_nm AS RD_NM,
       CASE WHEN bd_sb_no IS NULL OR bd_sb_no IN ('', '0') THEN bd_ma_no ELSE bd_ma_no || '-' || bd_sb_no END AS RNUM,
       lpad(zip_cd, 5, '0') AS ZIP_CD,
       updt_time AS UPDT_TIME
FROM (
  SELECT *, row_number() OVER (PARTITION BY bd_mng_no ORDER BY updt_time DESC, idx DESC) AS rn
  FROM building_registry
) WHERE rn = 1
"""

EFFECTIVE_MENUS = """
SELECT mn_id, mn_nm, mn_type_cd, fltr_id1, fltr_id2, crtn_ym, use_yn
FROM (
  SELECT *, row_number() OVER (PARTITION BY mn_id ORDER BY crtn_ym DESC) AS rn
  FROM share_menus WHERE use_yn = 'Y' AND crtn_ym <= '{ym}'
) WHERE rn = 1
"""

PERIOD_CALENDAR = """
WITH m AS (
  SELECT DISTINCT wr_dt AS YM, CAST(strptime(wr_dt || '01', '%Y%m%d') AS DATE) AS d
  FROM invoice_lines WHERE regexp_full_match(wr_dt, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT YM,
       strftime(d - INTERVAL 1 MONTH, '%Y%m') AS PREV_YM,
       strftime(d + INTERVAL 1 MONTH, '%Y%m') AS NEXT_YM,
       strftime(d - INTERVAL 12 MONTH, '%Y%m') AS YAGO_YM,
       'F' || strftime(d + INTERVAL 6 MONTH, '%y') || 'P' || strftime(d + INTERVAL 6 MONTH, '%m') AS FISCAL_PERIOD,
       'F' || strftime(d + INTERVAL 6 MONTH, '%y') AS FISCAL_YEAR
FROM m
"""

MARKET_CODES = """
SELECT item_id AS ITEM_ID, kind AS KIND,
  CASE WHEN kind = 'beer' THEN
         CASE WHEN origin_cd = '1' THEN
                CASE WHEN vsl_type_cd = '3' THEN 'B01'
                     WHEN vsl_type_cd = '1' AND vsl_size = 330 THEN 'B02'
                     WHEN vsl_type_cd = '1' AND vsl_size = 500 THEN 'B03'
                     ELSE 'B04' END
              WHEN origin_cd = '2' THEN
                CASE WHEN vsl_type_cd = '3' THEN 'B05'
                     WHEN vsl_type_cd = '1' AND vsl_size = 330 THEN 'B06'
                     ELSE 'B07' END
              ELSE 'B00' END
       ELSE CASE WHEN type_cd = '4' THEN 'S03' WHEN vsl_size = 360 THEN 'S01' ELSE 'S02' END
  END AS MKT_CD
FROM liquor_items
WHERE use_yn = 'Y' AND kind IN ('beer', 'soju')
  AND NOT (kind = 'soju' AND coalesce(type_cd, '') IN ('6', '7'))
"""

CATALOGUE_EXPORT_BEER = """
SELECT CAST(dense_rank() OVER (ORDER BY CAST(regexp_replace(item_id, '[^0-9]', '', 'g') AS DECIMAL(38, 0))) AS INTEGER) AS NO,
       item_id AS ITEM_ID, item_nm AS ITEM_NM, brnd_nm AS BRAND, mfg_nm AS MAKER,
       vsl_type_cd AS VESSEL, vsl_size AS SIZE_ML, mkt_ctgy_nm AS MARKET
FROM liquor_items WHERE kind = 'beer' AND use_yn = 'Y'
"""

MENU_CATALOGUE = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mn_id ORDER BY crtn_ym DESC) AS rn
    FROM share_menus WHERE use_yn = 'Y'
  ) WHERE rn = 1
), d AS (SELECT fltr_id, max(fltr_desc_txt) AS txt FROM filter_rules GROUP BY fltr_id)
SELECT m.mn_id AS MN_ID, m.mn_nm AS MN_NM,
       CASE m.mn_type_cd WHEN 'B' THEN 'Beer' WHEN 'S' THEN 'Soju' WHEN 'W' THEN 'Whisky' ELSE m.mn_type_cd END AS TYPE,
       d1.txt AS MARKET, d2.txt AS TARGET
FROM m LEFT JOIN d d1 ON d1.fltr_id = m.fltr_id1 LEFT JOIN d d2 ON d2.fltr_id = m.fltr_id2
"""

INGEST_LABELS = """
SELECT wr_dt, coalesce(barcode, '') AS barcode, lpad(type, 2, '0') AS type, coalesce(name, '') AS name,
       CAST(item_sz AS DOUBLE) AS item_sz, item_up, amt, item, coalesce(saw, '봄') AS saw
FROM item_dictionary
"""

DICTIONARY_PUBLISH = """
WITH gate AS (
  SELECT count(*) AS bad FROM item_dictionary d
  WHERE d.item NOT IN (SELECT item_id FROM liquor_items)
    AND d.item NOT IN ('WINE', 'JAPANESE', 'CHINESE', 'RICEWINE', 'OTHER', '9999')
     OR trim(coalesce(d.name, '')) = ''
)
SELECT wr_dt, coalesce(barcode, '') AS barcode, lpad(type, 2, '0') AS type, name, item_sz, item_up, amt, item,
       coalesce(saw, '봄') AS saw
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY name, item_sz
    ORDER BY wr_dt DESC, CASE WHEN coalesce(saw, '봄') = '봄' THEN 0 ELSE 1 END, item,
             amt DESC NULLS LAST, item_up DESC NULLS LAST, barcode DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM item_dictionary
) WHERE rn = 1 AND (SELECT bad FROM gate) = 0
"""

STREAM_SUPPLIER_MONTH_TOTALS = """
SELECT wr_dt AS YM, feed AS FEED, sup_rgno AS SUP_RGNO, count(*) AS LINES, sum(sup_amt) AS AMT,
       coalesce(sum(tax_amt), 0) AS TAX, count(DISTINCT byr_rgno) AS BUYERS, max(rcv_ts) AS LAST_RCV
FROM invoice_lines GROUP BY wr_dt, feed, sup_rgno
"""

STREAM_DUPLICATE_LINES = """
SELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,
       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY feed, iss_id, item_no ORDER BY rcv_ts DESC, sup_amt DESC, item_nm DESC NULLS LAST,
      sup_rgno DESC NULLS LAST, sup_nm DESC NULLS LAST, sup_addr DESC NULLS LAST, byr_rgno DESC NULLS LAST,
      byr_nm DESC NULLS LAST, byr_addr DESC NULLS LAST, item_sz DESC NULLS LAST, item_qt DESC NULLS LAST,
      item_up DESC NULLS LAST, tax_amt DESC NULLS LAST, wr_dt DESC NULLS LAST, date DESC NULLS LAST) AS rn
  FROM invoice_lines
) WHERE rn = 1
"""

INVOICE_INTAKE = """
WITH l AS (
  SELECT *, regexp_replace(CASE WHEN trim(item_qt) = '' THEN NULL ELSE item_qt END, '[^0-9.]', '', 'g') AS q
  FROM invoice_lines WHERE wr_dt = '{ym}'
)
SELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,
       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts,
  CASE WHEN item_nm IS NULL OR trim(item_nm) = '' THEN 'no_name'
       WHEN item_sz IS NULL OR trim(item_sz) = '' THEN 'no_size'
       WHEN item_up IS NULL THEN 'no_price'
       WHEN q IS NULL OR q = '' OR try_cast(q AS DOUBLE) IS NULL THEN 'no_quantity'
       WHEN try_cast(q AS DOUBLE) = 0 OR sup_amt IS NULL OR sup_amt = 0 THEN 'zero'
  END AS reject_reason
FROM l
"""

# The coding tests of every row of ``valid``. The loose test reads the first
# field; the strict one must hold with ';' or, both separators swapped, with ':'.
_CODING_TESTS = """), first_fields AS (
  SELECT *, CASE WHEN len(string_split(item_nm, ';')) BETWEEN 2 AND 7 THEN string_split(item_nm, ';')[1]
                 WHEN len(string_split(item_nm, ':')) BETWEEN 3 AND 4 THEN string_split(item_nm, ':')[1] END AS first_field
  FROM valid
), first_digits AS (
  SELECT *, len(regexp_extract_all(first_field, '[0-9]')) AS n_digits FROM first_fields
), tests AS (
  SELECT * EXCLUDE (first_field, n_digits),
    regexp_matches(item_nm, '[:;][0-9]{0,2}[:;]|[0-9]{10};') AS coded,
    coalesce(first_field = '' OR (n_digits >= 10 AND 3 * n_digits > 10 * (length(first_field) - n_digits)), false) AS loose,
    len(list_filter([translate(item_nm, ' ', ''), translate(item_nm, ';: ', ':;')],
                    lambda x: regexp_matches(x, '^([0-9]{10,};[0-9]{0,2};[0-9]{2}|;[0-9]{2};([0-9]{2})?)[^0-9]'))) > 0 AS strict
  FROM first_digits
"""

# The on-trade recheck of an item text.
_RECHECK = """(
  regexp_matches(translate(item_nm, ': ', ';'), ';0?3;([0-9]{0,2};|[0-9]{1,2}[가-힣a-zA-Z])')
  OR regexp_matches(translate(item_nm, ': ', ';'), ';;[0-9]{0,2};.*유흥'))"""

# Valid lines of the month and the three coding tests, shared by the next two statements.
_CODED_LINES = r"""
WITH v AS (
  SELECT *, regexp_replace(CASE WHEN trim(item_qt) = '' THEN NULL ELSE item_qt END, '[^0-9.]', '', 'g') AS q
  FROM invoice_lines WHERE wr_dt = '{ym}'
), valid AS (
  SELECT * EXCLUDE (q) FROM v
  WHERE item_nm IS NOT NULL AND trim(item_nm) <> '' AND item_sz IS NOT NULL AND trim(item_sz) <> ''
    AND item_up IS NOT NULL AND try_cast(q AS DOUBLE) IS NOT NULL AND try_cast(q AS DOUBLE) <> 0
    AND sup_amt IS NOT NULL AND sup_amt <> 0
""" + _CODING_TESTS + r"""), conf AS (
  SELECT wr_dt AS YM, sup_rgno AS SUP_RGNO, count(*) AS VALID_LINES,
         count(*) FILTER (WHERE loose) AS LOOSE_LINES, count(*) FILTER (WHERE strict) AS STRICT_LINES
  FROM tests WHERE feed = 'dti' GROUP BY wr_dt, sup_rgno
)
"""

SUPPLIER_CONFORMANCE = _CODED_LINES + """
SELECT YM, SUP_RGNO, VALID_LINES, LOOSE_LINES, STRICT_LINES, LOOSE_LINES / VALID_LINES AS LOOSE_SHARE,
       LOOSE_LINES / VALID_LINES >= 0.5 OR STRICT_LINES >= 1 AS QUALIFIES
FROM conf
"""

LIQUOR_LINE_EXTRACTION = _CODED_LINES + """
SELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,
       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts
FROM tests
WHERE coded AND (
  (feed = 'dti' AND sup_rgno IN (SELECT SUP_RGNO FROM conf WHERE LOOSE_LINES / VALID_LINES >= 0.5 OR STRICT_LINES >= 1))
  OR (feed = 'inv' AND sup_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'blocked_supplier'))
)
"""


# Valid lines of every month and the coding tests, conformance per month and supplier.
_CODED_LINES_ALL_MONTHS = r"""
WITH v AS (
  SELECT *, regexp_replace(CASE WHEN trim(item_qt) = '' THEN NULL ELSE item_qt END, '[^0-9.]', '', 'g') AS q
  FROM invoice_lines
), valid AS (
  SELECT * EXCLUDE (q) FROM v
  WHERE item_nm IS NOT NULL AND trim(item_nm) <> '' AND item_sz IS NOT NULL AND trim(item_sz) <> ''
    AND item_up IS NOT NULL AND try_cast(q AS DOUBLE) IS NOT NULL AND try_cast(q AS DOUBLE) <> 0
    AND sup_amt IS NOT NULL AND sup_amt <> 0
""" + _CODING_TESTS + r"""), conf AS (
  SELECT wr_dt AS YM, sup_rgno AS SUP_RGNO, count(*) AS VALID_LINES,
         count(*) FILTER (WHERE loose) AS LOOSE_LINES, count(*) FILTER (WHERE strict) AS STRICT_LINES
  FROM tests WHERE feed = 'dti' GROUP BY wr_dt, sup_rgno
)
"""


_LIQUOR_ALL_MONTHS = _CODED_LINES_ALL_MONTHS + """
, liquor AS (
  SELECT * FROM tests
  WHERE coded AND (
    (feed = 'dti' AND (wr_dt, sup_rgno) IN (
      SELECT (YM, SUP_RGNO) FROM conf WHERE LOOSE_LINES / VALID_LINES >= 0.5 OR STRICT_LINES >= 1))
    OR (feed = 'inv' AND sup_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'blocked_supplier'))
  )
)
"""

HEAVY_SUPPLIERS = _LIQUOR_ALL_MONTHS + """
SELECT YM, SUP_RGNO, SHARE FROM (
  SELECT wr_dt AS YM, sup_rgno AS SUP_RGNO,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY wr_dt) AS SHARE
  FROM liquor GROUP BY wr_dt, sup_rgno
) WHERE SHARE >= 1.0
"""

ROSTER_REPLAY = _LIQUOR_ALL_MONTHS + """
SELECT COM_RGNO, min(ym) AS FIRST_YM FROM (
  SELECT com_rgno AS COM_RGNO, '000000' AS ym FROM company_lists WHERE list_cd = 'vendor'
  UNION ALL
  SELECT sup_rgno, wr_dt FROM liquor
) GROUP BY COM_RGNO
"""

BLOCKLIST_REVIEW = _CODED_LINES + """
SELECT DISTINCT wr_dt AS YM, item_nm AS ITEM_NM FROM tests
WHERE coded AND sup_rgno IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'blocked_supplier')
"""

COLLECTION_TREND = _LIQUOR_ALL_MONTHS + """
, base_month AS (SELECT CAST(strptime('{ym}' || '01', '%Y%m%d') AS DATE) AS d)
, months AS (
  SELECT strftime(d - to_months(k), '%Y%m') AS t FROM base_month, (VALUES (0), (1), (2), (12), (13), (14)) AS v(k)
)
, all_lines AS (
  SELECT wr_dt AS YM, feed AS FEED, count(*) AS ALL_LINES FROM invoice_lines
  WHERE wr_dt IN (SELECT t FROM months) GROUP BY wr_dt, feed
)
, liq AS (
  SELECT wr_dt AS YM, feed AS FEED, count(*) AS LIQ_LINES, count(DISTINCT sup_rgno) AS SUPPLIERS,
         count(DISTINCT byr_rgno) AS BUYERS, sum(sup_amt) AS AMT
  FROM liquor WHERE wr_dt IN (SELECT t FROM months) GROUP BY wr_dt, feed
)
SELECT a.YM, a.FEED, a.ALL_LINES, coalesce(l.LIQ_LINES, 0) AS LIQ_LINES,
       coalesce(l.LIQ_LINES, 0) / a.ALL_LINES AS RATIO,
       coalesce(l.SUPPLIERS, 0) AS SUPPLIERS, coalesce(l.BUYERS, 0) AS BUYERS, coalesce(l.AMT, 0) AS AMT,
       CASE WHEN coalesce(l.SUPPLIERS, 0) > 0 THEN l.LIQ_LINES / l.SUPPLIERS END AS LINES_PER_SUPPLIER
FROM all_lines a LEFT JOIN liq l ON a.YM = l.YM AND a.FEED = l.FEED
"""

MONTHLY_BASE_BUILD = LIQUOR_LINE_EXTRACTION.replace("\nSELECT iss_id, item_no, feed, sup_rgno", "\n, liq AS (SELECT iss_id, item_no, feed, sup_rgno", 1) + r"""
)
, retail AS (
  SELECT * FROM liq
  WHERE byr_rgno IS NOT NULL
    AND byr_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'vendor')
    AND byr_rgno NOT IN (SELECT sup_rgno FROM liq)
)
, fields AS (
  SELECT *, string_split(translate(item_nm, ': ', ';'), ';') AS f, string_split(rtrim(item_nm, ';'), ';') AS named
  FROM retail
)
, on_trade AS (
  SELECT * FROM fields
  WHERE CASE WHEN len(f) <> 4 THEN list_contains(f[2:len(f) - 1], '03')
             WHEN f[1] IN ('01', '02', '04') AND regexp_full_match(f[2], '[0-9]{0,2}') THEN false
             WHEN right(f[2], 2) IN ('01', '02', '04') AND regexp_full_match(f[3], '[0-9]{0,2}') THEN false
             ELSE NOT (contains(f[4], '가정') AND length(f[3]) <= 2 AND regexp_full_match(f[2], '[^03()]{0,2}')) END
)
, fragments AS (
  SELECT *,
    CASE WHEN len(named) IN (3, 4) THEN named[len(named)]
         ELSE list_filter(
           string_split_regex(translate(item_nm, '- ' || chr(12288), ''), '([0-9]{10,}|1[0-3]|0?[1-9])?[:;,]'),
           lambda x: regexp_matches(x, '[^0-9]'))[1] END AS fragment
  FROM on_trade
)
, names AS (
  SELECT *,
    regexp_replace(
      upper(replace(translate(trim(fragment),
        '[{<]}>˚ℓ入本大中小紙生★☆▲!#$*/@_+~`^&-=?\' || chr(12288), '((()))도L입본대중소지생'), '㎖', 'ML')),
      '(유흥|가정|일반|할인|면세)용?|\([유가일할]\)|RFID', '', 'g') AS unmarked
  FROM fragments
)
, codes AS (
  SELECT *,
    nullif(regexp_replace(ltrim(unmarked, '''"():.%'), '[''"()\s]', '', 'g'), '') AS NAME,
    'R' || nullif(array_to_string(regexp_extract_all(regexp_replace(item_nm, '[ \t-]', '', 'g'), '([0-9]{13})[:;,]', 1), ' '), '') AS BARCODE,
    -- the number at the end of every closed field, if it has one or two digits
    list_filter(
      list_transform(string_split(regexp_replace(
        CASE WHEN contains(item_nm, ';') THEN item_nm ELSE replace(item_nm, ':', ';') END, '[ \t]', '', 'g'), ';')[:-2],
        lambda x: regexp_extract(x, '[0-9]*$')),
      lambda x: length(x) IN (1, 2)) AS closing,
    translate(upper(item_sz), '리ℓ, ', 'LL.') AS size_text
  FROM names
)
, parsed AS (
  SELECT *,
    CASE WHEN CAST(closing[len(closing)] AS INTEGER) BETWEEN 1 AND 13 THEN lpad(closing[len(closing)], 2, '0') END AS TYPE,
    try_cast(nullif(regexp_extract(regexp_replace(size_text, '[*-][0-9]+', '', 'g'), '[0-9]*\.?[0-9]+'), '') AS DOUBLE) AS sz_num,
    regexp_matches(size_text, '[0-9]L') AS litre
  FROM codes
)
SELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,
       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts, NAME, BARCODE, TYPE,
       CASE WHEN litre OR sz_num <= 30 THEN sz_num * 1000.0 ELSE sz_num END AS SIZE_ML,
       CASE WHEN sup_amt < 0 THEN -abs(CAST(regexp_replace(item_qt, '[^0-9.]', '', 'g') AS DOUBLE))
            ELSE abs(CAST(regexp_replace(item_qt, '[^0-9.]', '', 'g') AS DOUBLE)) END AS QTY,
       abs(item_up) AS UNIT_PRICE, '03' AS CHANNEL
FROM parsed
WHERE sz_num IS NOT NULL AND NAME IS NOT NULL
"""

# The parsed base as a CTE named ``base``, for the statements built on it.
_BASE = MONTHLY_BASE_BUILD.replace(
    "\nSELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,\n"
    "       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts, NAME, BARCODE, TYPE,",
    "\n, base AS (SELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,\n"
    "       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts, NAME, BARCODE, TYPE,",
    1,
) + ")\n"

_PUBLISHED = """
, gate AS (
  SELECT count(*) AS bad FROM item_dictionary d
  WHERE d.item NOT IN (SELECT item_id FROM liquor_items)
    AND d.item NOT IN ('WINE', 'JAPANESE', 'CHINESE', 'RICEWINE', 'OTHER', '9999')
     OR trim(coalesce(d.name, '')) = ''
)
, published AS (
  SELECT name, item_sz, item FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name, item_sz
      ORDER BY wr_dt DESC, CASE WHEN coalesce(saw, '봄') = '봄' THEN 0 ELSE 1 END, item,
               amt DESC NULLS LAST, item_up DESC NULLS LAST, barcode DESC NULLS LAST, type DESC NULLS LAST) AS rn
    FROM item_dictionary
  ) WHERE rn = 1 AND (SELECT bad FROM gate) = 0
)
, tagged AS (
  SELECT base.*, p.item AS ITEM FROM base LEFT JOIN published p ON p.name = base.NAME AND p.item_sz = base.SIZE_ML
)
"""

REPRESENTATIVE_NAME = _BASE + """
, named AS (
  SELECT sup_rgno AS c, sup_nm AS n, sup_amt AS a FROM base
  UNION ALL SELECT byr_rgno, byr_nm, sup_amt FROM base
), sums AS (SELECT c, n, sum(a) AS a FROM named WHERE c IS NOT NULL AND n IS NOT NULL GROUP BY c, n)
SELECT c AS COM_RGNO, n AS COM_NM FROM (
  SELECT *, row_number() OVER (PARTITION BY c ORDER BY a DESC, n) AS rn FROM sums
) WHERE rn = 1
"""

RETAILER_ROSTER = _BASE + """
, roster AS (SELECT DISTINCT com_rgno FROM company_lists WHERE list_cd = 'retailer')
, vendors AS (
  SELECT com_rgno FROM company_lists WHERE list_cd = 'vendor' UNION SELECT sup_rgno FROM liq
)
, buyers AS (SELECT DISTINCT byr_rgno AS com_rgno FROM base)
SELECT '{ym}' AS YM, com_rgno AS COM_RGNO,
  CASE WHEN com_rgno IN (SELECT com_rgno FROM roster) AND com_rgno IN (SELECT com_rgno FROM vendors) THEN 'removed'
       WHEN com_rgno IN (SELECT com_rgno FROM roster) THEN 'kept' ELSE 'new' END AS STATUS
FROM (SELECT com_rgno FROM roster UNION SELECT com_rgno FROM buyers)
"""

TAGGED_BASE_PUBLISH = _BASE + _PUBLISHED + """
SELECT * FROM tagged
"""

STRICT_CHANNEL_LINES = _BASE + _PUBLISHED + r"""
SELECT * FROM tagged
WHERE """ + _RECHECK + r"""
"""

_STRICT = _BASE + _PUBLISHED + r"""
, strict AS (
  SELECT * FROM tagged
  WHERE """ + _RECHECK + r"""
)
"""

END_BUYER_MART = _STRICT + """
, dropped AS (
  SELECT com_rgno FROM company_lists WHERE list_cd IN ('plant', 'direct_account')
  UNION SELECT byr_rgno FROM strict WHERE sup_rgno IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'plant')
)
SELECT s.wr_dt AS YM, s.sup_rgno AS SUP_RGNO, s.byr_rgno AS BYR_RGNO, s.ITEM, i.kind AS KIND, i.brnd_nm AS BRND_NM,
       i.mfg_cd AS MFG_CD, i.vsl_type_cd AS VSL_TYPE_CD, i.vsl_size AS VSL_SIZE, s.QTY, s.QTY * i.vsl_size AS QT, s.sup_amt AS AMT
FROM strict s JOIN liquor_items i ON i.item_id = s.ITEM AND i.use_yn = 'Y' AND i.kind IN ('beer', 'soju')
WHERE s.byr_rgno NOT IN (SELECT com_rgno FROM dropped WHERE com_rgno IS NOT NULL)
"""

ADDRESS_EVIDENCE = _BASE + _PUBLISHED.replace("  SELECT name, item_sz, item FROM (", "  SELECT name, item_sz, item, coalesce(saw, '봄') AS saw FROM (") + """
, classed AS (
  SELECT b.*, CASE WHEN p.item IS NULL THEN 'other'
                   WHEN substr(p.item, 1, 2) IN ('BR', 'BZ') THEN 'beer'
                   WHEN substr(p.item, 1, 2) = 'SJ' THEN 'soju' ELSE 'other' END AS CLASS
  FROM base b LEFT JOIN published p ON p.name = b.NAME AND p.item_sz = b.SIZE_ML AND p.saw = '봄'
), roles AS (
  SELECT 'SUP' AS ROLE, sup_rgno AS COM_RGNO, sup_nm AS COM_NM, trim(sup_addr) AS COM_ADDR, CLASS, sup_amt FROM classed
  UNION ALL
  SELECT 'BYR', byr_rgno, byr_nm, trim(byr_addr), CLASS, sup_amt FROM classed
)
SELECT ROLE, COM_RGNO, COM_NM, COM_ADDR, CLASS, sum(sup_amt) AS AMT FROM roles GROUP BY ALL
"""

LABELLING_INPUT_BUILD = _BASE + """
, prof AS (SELECT NAME, SIZE_ML, sum(sup_amt) AS AMT, avg(UNIT_PRICE) AS UNIT_PRICE FROM base GROUP BY NAME, SIZE_ML)
, bc AS (
  SELECT NAME, SIZE_ML, arg_min(BARCODE, (-n, BARCODE)) AS BARCODE FROM (
    SELECT NAME, SIZE_ML, BARCODE, count(DISTINCT sup_rgno) AS n FROM base WHERE BARCODE IS NOT NULL GROUP BY ALL
  ) GROUP BY NAME, SIZE_ML
)
, ty AS (
  SELECT NAME, SIZE_ML, arg_min(TYPE, (-n, TYPE)) AS TYPE FROM (
    SELECT NAME, SIZE_ML, TYPE, count(DISTINCT sup_rgno) AS n FROM base WHERE TYPE IS NOT NULL AND TYPE <> '03' GROUP BY ALL
  ) GROUP BY NAME, SIZE_ML
)
, dict AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name, item_sz
      ORDER BY wr_dt DESC, CASE WHEN coalesce(saw, '봄') = '봄' THEN 0 ELSE 1 END, item,
               amt DESC NULLS LAST, item_up DESC NULLS LAST, barcode DESC NULLS LAST, type DESC NULLS LAST) AS rn
    FROM item_dictionary
  ) WHERE rn = 1
)
SELECT p.NAME, p.SIZE_ML, p.AMT, p.UNIT_PRICE, bc.BARCODE, ty.TYPE,
       CASE WHEN d.name IS NOT NULL THEN d.wr_dt ELSE '{ym}' END AS WR_DT,
       CASE WHEN d.name IS NOT NULL THEN coalesce(d.saw, '봄') ELSE '안봄' END AS SAW,
       d.item AS ITEM
FROM prof p
LEFT JOIN bc ON bc.NAME = p.NAME AND bc.SIZE_ML = p.SIZE_ML
LEFT JOIN ty ON ty.NAME = p.NAME AND ty.SIZE_ML = p.SIZE_ML
LEFT JOIN dict d ON d.name = p.NAME AND d.item_sz = p.SIZE_ML
"""

COMPANY_MASTER = ADDRESS_EVIDENCE.replace(
    "\nSELECT ROLE, COM_RGNO, COM_NM, COM_ADDR, CLASS, sum(sup_amt) AS AMT FROM roles GROUP BY ALL\n",
    "\n, evidence AS (SELECT ROLE, COM_RGNO, COM_NM, COM_ADDR, CLASS, sum(sup_amt) AS AMT FROM roles GROUP BY ALL)\n",
) + r"""
, addrs AS (
  SELECT DISTINCT trim(a) AS addr FROM (SELECT sup_addr AS a FROM base UNION ALL SELECT byr_addr FROM base)
  WHERE a IS NOT NULL AND trim(a) <> ''
)
, keyed AS (SELECT addr, trim(regexp_replace(regexp_replace(addr, '\([^)]*\)', '', 'g'), '\d층', '', 'g')) AS k FROM addrs)
, page AS (
  SELECT src_adrs, html FROM (
    SELECT *, row_number() OVER (PARTITION BY src_adrs ORDER BY fetched_ts DESC) AS rn FROM address_pages WHERE page_no = 1
  ) WHERE rn = 1
)
, page_parts AS (
  SELECT src_adrs AS k,
    regexp_extract_all(html, '<li\s+class="hit"\s+data-building_code="([^"]*)"', 1) AS hits,
    regexp_extract_all(html, '<span\s+class="road"\s+data-building_code="([^"]*)"', 1) AS roads,
    regexp_extract_all(html, '<span\s+class="lot"\s+data-building_code="([^"]*)"', 1) AS lots,
    regexp_extract(html, '<p\s+class="alert">([^<]*)</p>', 1) AS alert,
    coalesce(try_cast(regexp_extract(html, 'data-pagetotal="(\d+)"', 1) AS INTEGER), 0) AS total
  FROM page
)
, resolved AS (
  SELECT k, CASE WHEN coalesce(hits[1], '') <> '' THEN hits[1] WHEN coalesce(roads[1], '') <> '' THEN roads[1] ELSE coalesce(lots[1], '') END AS code
  FROM page_parts
  WHERE total * len(hits) > 0 AND trim(alert) = ''
    AND len(list_distinct(list_transform(list_filter(hits, lambda x: x <> ''), lambda x: substr(x, 1, 19)))) <= 1
    AND len(list_distinct(list_transform(list_filter(roads, lambda x: x <> ''), lambda x: substr(x, 1, 19)))) <= 1
    AND len(list_distinct(list_transform(list_filter(lots, lambda x: x <> ''), lambda x: substr(x, 1, 19)))) <= 1
)
, lookups AS (SELECT addr AS src_adrs, code FROM keyed JOIN resolved USING (k))
, cache AS (
  SELECT src_adrs, bldng_mgmt_nmb AS code FROM address_cache WHERE src_adrs NOT IN (SELECT src_adrs FROM lookups)
  UNION ALL SELECT src_adrs, code FROM lookups
)
, matched AS (
  SELECT ROLE, COM_RGNO, COM_NM, CLASS, AMT, coalesce(c.code, '') AS BMN, min(COM_ADDR) AS COM_ADDR,
         CASE CLASS WHEN 'beer' THEN 1 WHEN 'soju' THEN 2 ELSE 3 END AS RK
  FROM evidence e LEFT JOIN cache c ON c.src_adrs = e.COM_ADDR GROUP BY ALL
)
, rep AS (
  SELECT COM_RGNO,
         arg_min(BMN, (RK, -AMT, COM_ADDR, BMN)) AS BMN,
         arg_min(COM_NM, (RK, -AMT, COM_ADDR, BMN)) FILTER (WHERE COM_NM IS NOT NULL) AS COM_NM,
         count(DISTINCT BMN) AS LEN
  FROM matched WHERE BMN <> '' GROUP BY COM_RGNO
)
, lb AS (
  SELECT bd_mng_no AS BD_MNG_NO, substr(bd_mng_no, 1, 19) AS PNU,
    concat_ws(',', sd_nm, coalesce(sgg_nm, ''), bjd_nm,
      CASE WHEN jibn_sb_no IS NULL OR jibn_sb_no IN ('', '0') THEN jibn_ma_no ELSE jibn_ma_no || '-' || jibn_sb_no END,
      rd_nm,
      CASE WHEN bd_sb_no IS NULL OR bd_sb_no IN ('', '0') THEN bd_ma_no ELSE bd_ma_no || '-' || bd_sb_no END,
      lpad(zip_cd, 5, '0')) AS A
  FROM (SELECT *, row_number() OVER (PARTITION BY bd_mng_no ORDER BY updt_time DESC, idx DESC) AS rn FROM building_registry)
  WHERE rn = 1
)
, ba AS (
  SELECT r.COM_RGNO, r.COM_NM, r.LEN, coalesce(ex.A, pc.A) AS ADDR
  FROM rep r
  LEFT JOIN lb ex ON ex.BD_MNG_NO = r.BMN
  LEFT JOIN (SELECT PNU, arg_min(A, BD_MNG_NO) AS A FROM lb GROUP BY PNU) pc ON pc.PNU = substr(r.BMN, 1, 19)
  WHERE coalesce(ex.A, pc.A) IS NOT NULL
)
, named AS (
  SELECT sup_rgno AS c, sup_nm AS n, sup_amt AS a FROM base UNION ALL SELECT byr_rgno, byr_nm, sup_amt FROM base
)
, rn AS (
  SELECT c, n FROM (
    SELECT c, n, row_number() OVER (PARTITION BY c ORDER BY sum(a) DESC, n) AS r
    FROM named WHERE c IS NOT NULL AND n IS NOT NULL GROUP BY c, n
  ) WHERE r = 1
)
, tok AS (SELECT ba.*, string_split(replace(ADDR, ' ', ','), ',') AS t FROM ba WHERE COM_RGNO NOT IN (SELECT com_rgno FROM company_overrides))
, comp AS (
  SELECT COM_RGNO, coalesce(rn.n, tok.COM_NM) AS COM_NM, t[1] AS ADDR1,
    CASE WHEN len(t) = 8 THEN t[2] || ' ' || t[3] ELSE t[2] END AS ADDR2,
    t[len(t) - 4] AS ADDR3D, t[len(t) - 2] AS ADDR3R, t[len(t) - 4] || ' ' || t[len(t) - 2] AS ADDR3,
    t[len(t) - 3] AS DNUM, t[len(t) - 1] AS RNUM, t[len(t)] AS POST_CD, CAST(LEN AS INTEGER) AS LEN
  FROM tok LEFT JOIN rn ON rn.c = tok.COM_RGNO WHERE len(t) IN (7, 8)
)
, ids AS (
  SELECT sup_rgno AS c FROM base WHERE sup_rgno IS NOT NULL
  UNION SELECT byr_rgno FROM base WHERE byr_rgno IS NOT NULL
  UNION SELECT com_rgno FROM company_overrides
)
SELECT ids.c AS COM_RGNO,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.com_nm WHEN comp.COM_RGNO IS NOT NULL THEN comp.COM_NM
       WHEN p.com_rgno IS NOT NULL THEN coalesce(rn.n, p.com_nm) ELSE rn.n END AS COM_NM,
  coalesce(CASE WHEN o.com_rgno IS NOT NULL THEN o.addr1 END, CASE WHEN o.com_rgno IS NULL AND comp.COM_RGNO IS NOT NULL THEN comp.ADDR1 END,
           CASE WHEN o.com_rgno IS NULL AND comp.COM_RGNO IS NULL THEN p.addr1 END) AS ADDR1,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.addr2 WHEN comp.COM_RGNO IS NOT NULL THEN comp.ADDR2 ELSE p.addr2 END AS ADDR2,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.addr3d WHEN comp.COM_RGNO IS NOT NULL THEN comp.ADDR3D ELSE p.addr3d END AS ADDR3D,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.addr3r WHEN comp.COM_RGNO IS NOT NULL THEN comp.ADDR3R ELSE p.addr3r END AS ADDR3R,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.addr3 WHEN comp.COM_RGNO IS NOT NULL THEN comp.ADDR3 ELSE p.addr3 END AS ADDR3,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.dnum WHEN comp.COM_RGNO IS NOT NULL THEN comp.DNUM ELSE p.dnum END AS DNUM,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.rnum WHEN comp.COM_RGNO IS NOT NULL THEN comp.RNUM ELSE p.rnum END AS RNUM,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.post_cd WHEN comp.COM_RGNO IS NOT NULL THEN comp.POST_CD ELSE p.post_cd END AS POST_CD,
  CASE WHEN o.com_rgno IS NOT NULL THEN o.len WHEN comp.COM_RGNO IS NOT NULL THEN comp.LEN ELSE p.len END AS LEN,
  CASE WHEN o.com_rgno IS NOT NULL THEN 'FIX' WHEN comp.COM_RGNO IS NOT NULL THEN 'NEW' ELSE p.addr_type END AS ADDR_TYPE,
  CASE WHEN o.com_rgno IS NOT NULL OR comp.COM_RGNO IS NOT NULL THEN '{ym}' ELSE p.addr_date END AS ADDR_DATE
FROM ids
LEFT JOIN company_overrides o ON o.com_rgno = ids.c
LEFT JOIN comp ON comp.COM_RGNO = ids.c
LEFT JOIN (SELECT * FROM company_master_prev WHERE addr1 IS NOT NULL) p ON p.com_rgno = ids.c
LEFT JOIN rn ON rn.c = ids.c
"""

# The company master as a CTE named ``master`` (after every CTE of COMPANY_MASTER).
_MASTER = COMPANY_MASTER.replace("\nSELECT ids.c AS COM_RGNO,", "\n, master AS (SELECT ids.c AS COM_RGNO,", 1) + ")\n"

_END_BUYER = _MASTER + r"""
, strict AS (
  SELECT * FROM tagged
  WHERE """ + _RECHECK + r"""
)
, dropped AS (
  SELECT com_rgno FROM company_lists WHERE list_cd IN ('plant', 'direct_account')
  UNION SELECT byr_rgno FROM strict WHERE sup_rgno IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'plant')
)
, ebm AS (
  SELECT s.wr_dt AS YM, s.sup_rgno AS SUP_RGNO, s.byr_rgno AS BYR_RGNO, s.ITEM, i.kind AS KIND, i.brnd_nm AS BRND_NM,
         i.mfg_cd AS MFG_CD, i.vsl_type_cd AS VSL_TYPE_CD, i.vsl_size AS VSL_SIZE, s.QTY, s.QTY * i.vsl_size AS QT, s.sup_amt AS AMT
  FROM strict s JOIN liquor_items i ON i.item_id = s.ITEM AND i.use_yn = 'Y' AND i.kind IN ('beer', 'soju')
  WHERE s.byr_rgno NOT IN (SELECT com_rgno FROM dropped WHERE com_rgno IS NOT NULL)
)
, tgm AS (
  SELECT e.YM, e.SUP_RGNO, e.BYR_RGNO, e.ITEM, e.KIND, e.BRND_NM, e.MFG_CD, e.VSL_TYPE_CD, e.VSL_SIZE,
         sum(e.QTY) AS QTY, sum(e.QT) AS QT, sum(e.AMT) AS AMT,
         CASE WHEN coalesce(b.ADDR1, '') = '' THEN '전체' ELSE b.ADDR1 END AS ADDR1,
         CASE WHEN coalesce(b.ADDR2, '') = '' THEN '전체' ELSE b.ADDR2 END AS ADDR2,
         CASE WHEN coalesce(b.ADDR3D, '') = '' THEN '전체' ELSE b.ADDR3D END AS ADDR3D,
         CASE WHEN coalesce(b.ADDR3R, '') = '' THEN '전체' ELSE b.ADDR3R END AS ADDR3R,
         CASE WHEN coalesce(b.POST_CD, '') = '' THEN '전체' ELSE b.POST_CD END AS POST_CD,
         CASE WHEN coalesce(s.ADDR1, '') = '' THEN '전체' ELSE s.ADDR1 END AS SUP_ADDR1,
         CASE WHEN coalesce(s.ADDR2, '') = '' THEN '전체' ELSE s.ADDR2 END AS SUP_ADDR2
  FROM ebm e
  JOIN master b ON b.COM_RGNO = e.BYR_RGNO AND b.ADDR1 IS NOT NULL AND b.POST_CD IS NOT NULL
  LEFT JOIN master s ON s.COM_RGNO = e.SUP_RGNO
  GROUP BY ALL
)
"""

TRADE_GEO_MART = _END_BUYER + """
SELECT * FROM tgm
"""

_MEMBERSHIP_CTES = """
, attrs AS (
  SELECT _item, _kind, item_col_cd, _val FROM (
    SELECT item_id AS _item, kind AS _kind,
      CAST(item_id AS VARCHAR) AS item_id, CAST(kind AS VARCHAR) AS kind, CAST(item_nm AS VARCHAR) AS item_nm,
      CAST(brnd_nm AS VARCHAR) AS brnd_nm, CAST(mfg_cd AS VARCHAR) AS mfg_cd, CAST(mfg_nm AS VARCHAR) AS mfg_nm,
      CAST(vsl_type_cd AS VARCHAR) AS vsl_type_cd, CAST(vsl_size AS VARCHAR) AS vsl_size, CAST(origin_cd AS VARCHAR) AS origin_cd,
      CAST(type_cd AS VARCHAR) AS type_cd, CAST(prod_cd AS VARCHAR) AS prod_cd, CAST(prod_nm AS VARCHAR) AS prod_nm,
      CAST(mkt_ctgy_nm AS VARCHAR) AS mkt_ctgy_nm, CAST(hk_ctgy_nm AS VARCHAR) AS hk_ctgy_nm, CAST(dist_nm AS VARCHAR) AS dist_nm,
      CAST(barcode AS VARCHAR) AS barcode, CAST(use_yn AS VARCHAR) AS use_yn
    FROM liquor_items WHERE use_yn = 'Y'
  ) UNPIVOT INCLUDE NULLS (_val FOR item_col_cd IN (
    item_id, kind, item_nm, brnd_nm, mfg_cd, mfg_nm, vsl_type_cd, vsl_size, origin_cd, type_cd, prod_cd, prod_nm,
    mkt_ctgy_nm, hk_ctgy_nm, dist_nm, barcode, use_yn))
)
, rules AS (
  SELECT fltr_id, item_col_cd, cnd_opr, cnd_val, CASE item_tbl_cd WHEN 'BEER' THEN 'beer' WHEN 'SOJU' THEN 'soju' END AS _kind
  FROM filter_rules WHERE item_col_cd IS NOT NULL
)
, evaluated AS (
  SELECT r.fltr_id, r.item_col_cd, r.cnd_opr, a._item, a._val,
    coalesce(CASE
      WHEN r.item_col_cd = 'vsl_size' THEN CASE r.cnd_opr
        WHEN 'in' THEN try_cast(a._val AS DOUBLE) = try_cast(r.cnd_val AS DOUBLE)
        WHEN 'not in' THEN try_cast(a._val AS DOUBLE) = try_cast(r.cnd_val AS DOUBLE)
        WHEN '=' THEN try_cast(a._val AS DOUBLE) = try_cast(r.cnd_val AS DOUBLE)
        WHEN '!=' THEN try_cast(a._val AS DOUBLE) <> try_cast(r.cnd_val AS DOUBLE)
        WHEN '>' THEN try_cast(a._val AS DOUBLE) > try_cast(r.cnd_val AS DOUBLE)
        WHEN '>=' THEN try_cast(a._val AS DOUBLE) >= try_cast(r.cnd_val AS DOUBLE)
        WHEN '<' THEN try_cast(a._val AS DOUBLE) < try_cast(r.cnd_val AS DOUBLE)
        WHEN '<=' THEN try_cast(a._val AS DOUBLE) <= try_cast(r.cnd_val AS DOUBLE)
        WHEN 'like' THEN a._val LIKE r.cnd_val END
      ELSE CASE r.cnd_opr
        WHEN 'in' THEN a._val = r.cnd_val WHEN 'not in' THEN a._val = r.cnd_val WHEN '=' THEN a._val = r.cnd_val
        WHEN '!=' THEN a._val <> r.cnd_val WHEN '>' THEN a._val > r.cnd_val WHEN '>=' THEN a._val >= r.cnd_val
        WHEN '<' THEN a._val < r.cnd_val WHEN '<=' THEN a._val <= r.cnd_val WHEN 'like' THEN a._val LIKE r.cnd_val END
    END, false) AS m
  FROM rules r JOIN attrs a ON a._kind = r._kind AND a.item_col_cd = r.item_col_cd
)
, groups_ok AS (
  SELECT fltr_id, _item FROM (
    SELECT fltr_id, item_col_cd, cnd_opr, _item, bool_or(m) AS any_m, bool_and(m) AS all_m, bool_or(_val IS NOT NULL) AS has
    FROM evaluated GROUP BY ALL
  ) WHERE CASE cnd_opr WHEN 'in' THEN any_m WHEN 'not in' THEN has AND NOT any_m
                       WHEN '=' THEN all_m WHEN '!=' THEN all_m WHEN '>' THEN all_m WHEN '>=' THEN all_m
                       WHEN '<' THEN all_m WHEN '<=' THEN all_m WHEN 'like' THEN all_m ELSE false END
)
, n_groups AS (SELECT fltr_id, count(DISTINCT (item_col_cd, cnd_opr)) AS n FROM rules GROUP BY fltr_id)
, membership AS (
  SELECT g.fltr_id AS FLTR_ID, g._item AS ITEM_ID FROM groups_ok g JOIN n_groups USING (fltr_id)
  GROUP BY g.fltr_id, g._item, n_groups.n HAVING count(*) = n_groups.n
)
"""

SEGMENT_MEMBERSHIP = "WITH _none AS (SELECT 1)" + _MEMBERSHIP_CTES + """
SELECT FLTR_ID, ITEM_ID FROM membership
"""

MENU_SHARE_REPORT = _END_BUYER + _MEMBERSHIP_CTES + """
, menus AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mn_id ORDER BY crtn_ym DESC) AS rn
    FROM share_menus WHERE use_yn = 'Y' AND crtn_ym <= '{ym}'
  ) WHERE rn = 1
)
, menu_items AS (
  SELECT m.mn_id AS MN_ID, a.ITEM_ID AS ITEM, (b.ITEM_ID IS NOT NULL) AS IS_T
  FROM menus m JOIN membership a ON a.FLTR_ID = m.fltr_id1
  LEFT JOIN membership b ON b.FLTR_ID = m.fltr_id2 AND b.ITEM_ID = a.ITEM_ID
)
, per_buyer AS (
  SELECT t.YM, mi.MN_ID, t.BYR_RGNO, t.ADDR1, t.ADDR2, t.ADDR3D, t.ADDR3R, t.POST_CD,
         CASE WHEN contains(t.ADDR2, ' ') THEN split_part(t.ADDR2, ' ', 1) END AS CITY,
         sum(t.QT) AS QT, sum(t.AMT) AS AMT,
         sum(CASE WHEN mi.IS_T THEN t.QT ELSE 0 END) AS T_QT, sum(CASE WHEN mi.IS_T THEN t.AMT ELSE 0 END) AS T_AMT,
         bool_or(mi.IS_T) AS IS_T
  FROM tgm t JOIN menu_items mi ON mi.ITEM = t.ITEM
  GROUP BY ALL
)
, cells AS (
  SELECT YM, MN_ID, 'ANVR01' AS LEVEL, '전국' AS ADDR1, NULL AS ADDR2, NULL AS ADDR3D, NULL AS ADDR3R, NULL AS POST_CD,
         sum(QT) AS QT, sum(AMT) AS AMT, sum(T_QT) AS T_QT, sum(T_AMT) AS T_AMT, count(*) AS N, count(*) FILTER (WHERE IS_T) AS N_T
  FROM per_buyer GROUP BY YM, MN_ID
  UNION ALL
  SELECT YM, MN_ID, 'ANVR01', ADDR1, NULL, NULL, NULL, NULL, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer GROUP BY YM, MN_ID, ADDR1
  UNION ALL
  SELECT YM, MN_ID, 'ANVR02', ADDR1, ADDR2, NULL, NULL, NULL, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer WHERE ADDR1 NOT IN (SELECT addr1 FROM geo_zones GROUP BY addr1 HAVING max(addr2) = '') GROUP BY YM, MN_ID, ADDR1, ADDR2
  UNION ALL
  SELECT YM, MN_ID, 'ANVR02', ADDR1, CITY, NULL, NULL, NULL, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer WHERE ADDR1 NOT IN (SELECT addr1 FROM geo_zones GROUP BY addr1 HAVING max(addr2) = '') AND CITY IS NOT NULL GROUP BY YM, MN_ID, ADDR1, CITY
  UNION ALL
  SELECT YM, MN_ID, 'ANVR03', ADDR1, ADDR2, ADDR3D, NULL, NULL, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer GROUP BY YM, MN_ID, ADDR1, ADDR2, ADDR3D
  UNION ALL
  SELECT YM, MN_ID, 'ANVR04', ADDR1, ADDR2, ADDR3D, ADDR3R, NULL, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer GROUP BY YM, MN_ID, ADDR1, ADDR2, ADDR3D, ADDR3R
  UNION ALL
  SELECT YM, MN_ID, 'ANVR05', ADDR1, ADDR2, NULL, NULL, POST_CD, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer GROUP BY YM, MN_ID, ADDR1, ADDR2, POST_CD
  UNION ALL
  SELECT YM, MN_ID, 'ANVR06', ADDR1, ADDR2, ADDR3D, ADDR3R, POST_CD, sum(QT), sum(AMT), sum(T_QT), sum(T_AMT), count(*), count(*) FILTER (WHERE IS_T)
  FROM per_buyer GROUP BY YM, MN_ID, ADDR1, ADDR2, ADDR3D, ADDR3R, POST_CD
)
SELECT YM, MN_ID, LEVEL, ADDR1, ADDR2, ADDR3D, ADDR3R, POST_CD,
  CASE WHEN N < 3 THEN 0.00 ELSE round_even(CAST(QT AS DECIMAL(38, 10)) * 0.001, 2) END::DECIMAL(18, 2) AS MKT_VOL,
  CASE WHEN N < 3 THEN 0.00 ELSE round_even(CAST(AMT AS DECIMAL(38, 10)) * 0.00001, 2) END::DECIMAL(18, 2) AS MKT_AMT,
  CASE WHEN N < 3 THEN 0.00 ELSE N END::DECIMAL(18, 2) AS MKT_BYR,
  CASE WHEN N < 3 OR QT = 0 THEN 0.00 ELSE round_even(CAST(100 * T_QT / QT AS DECIMAL(38, 10)), 2) END::DECIMAL(18, 2) AS SHR_VOL,
  CASE WHEN N < 3 OR AMT = 0 THEN 0.00 ELSE round_even(CAST(100 * T_AMT / AMT AS DECIMAL(38, 10)), 2) END::DECIMAL(18, 2) AS SHR_AMT,
  CASE WHEN N < 3 THEN 0.00 ELSE round_even(CAST(100.0 * N_T / N AS DECIMAL(38, 10)), 2) END::DECIMAL(18, 2) AS SHR_BYR,
  CASE WHEN N < 3 THEN 'Y' ELSE '' END AS YN
FROM cells
"""

_REGROUPED = r"""
, rg0 AS (
  SELECT *,
    regexp_full_match(coalesce(ADDR2, ''), '\S+ \S+') AND coalesce(ADDR_TYPE, '') <> 'OLD' AS two_word,
    regexp_extract(coalesce(ADDR3D, ''), '^(\S*구) ', 1) AS ward
  FROM master
)
, regrouped AS (
  SELECT COM_RGNO, COM_NM, ADDR1,
    CASE WHEN two_word THEN split_part(ADDR2, ' ', 1)
         WHEN ADDR_TYPE = 'OLD' AND ward <> '' THEN ADDR2 || ' ' || ward ELSE ADDR2 END AS ADDR2,
    CASE WHEN two_word THEN split_part(ADDR2, ' ', 2) || ' ' || ADDR3D
         WHEN ADDR_TYPE = 'OLD' AND ward <> '' THEN substr(ADDR3D, length(ward) + 2) ELSE ADDR3D END AS ADDR3D,
    ADDR3R, ADDR3, DNUM, RNUM, POST_CD, LEN, ADDR_TYPE, ADDR_DATE, two_word OR (ADDR_TYPE = 'OLD' AND ward <> '') AS moved
  FROM rg0
)
"""

REGROUP_DISTRICTS = _MASTER + _REGROUPED + """
SELECT COM_RGNO, COM_NM, ADDR1, ADDR2, ADDR3D, ADDR3R,
       CASE WHEN moved THEN ADDR3D || ' ' || ADDR3R ELSE ADDR3 END AS ADDR3,
       DNUM, RNUM, POST_CD, LEN, ADDR_TYPE, ADDR_DATE
FROM regrouped
"""

SUPPLIER_ZONE_SHARE = _END_BUYER + _MEMBERSHIP_CTES + """
, zones AS (SELECT DISTINCT addr1, addr2, level2w FROM geo_zones)
, sup_zone AS (SELECT r.COM_RGNO, z.level2w FROM master r JOIN zones z ON z.addr1 = r.ADDR1 AND z.addr2 = coalesce(r.ADDR2, ''))
, wmenus AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mn_id ORDER BY crtn_ym DESC) AS rn
    FROM share_menus WHERE use_yn = 'Y' AND crtn_ym <= '{ym}'
  ) WHERE rn = 1 AND mn_type_cd = 'W'
)
, wmi AS (
  SELECT m.mn_id AS MN_ID, m.fltr_id2 AS NUMER_CD, a.ITEM_ID AS ITEM, (b.ITEM_ID IS NOT NULL) AS IS_T
  FROM wmenus m JOIN membership a ON a.FLTR_ID = m.fltr_id1
  LEFT JOIN membership b ON b.FLTR_ID = m.fltr_id2 AND b.ITEM_ID = a.ITEM_ID
)
, per_sup AS (
  SELECT e.YM, mi.MN_ID, mi.NUMER_CD, sz.level2w AS LEVEL2W, e.SUP_RGNO,
         sum(e.QT) AS QT, sum(e.AMT) AS AMT,
         sum(CASE WHEN mi.IS_T THEN e.QT ELSE 0 END) AS T_QT, sum(CASE WHEN mi.IS_T THEN e.AMT ELSE 0 END) AS T_AMT,
         bool_or(mi.IS_T) AS IS_T
  FROM ebm e JOIN sup_zone sz ON sz.COM_RGNO = e.SUP_RGNO JOIN wmi mi ON mi.ITEM = e.ITEM
  GROUP BY ALL
)
, cells AS (
  SELECT YM, MN_ID, NUMER_CD, LEVEL2W, sum(QT) AS QT, sum(AMT) AS AMT, sum(T_QT) AS T_QT, sum(T_AMT) AS T_AMT,
         count(*) AS N, count(*) FILTER (WHERE IS_T) AS N_T
  FROM per_sup GROUP BY ALL
)
SELECT YM, MN_ID, NUMER_CD, LEVEL2W,
  CASE WHEN N BETWEEN 1 AND 2 THEN 0 ELSE floor(QT / 1000.0 * 100 + 0.5) / 100 END::DECIMAL(18, 2) AS MKT_VOL,
  CASE WHEN N BETWEEN 1 AND 2 THEN 0 ELSE floor(AMT / 100000.0 * 100 + 0.5) / 100 END::DECIMAL(18, 2) AS MKT_AMT,
  CASE WHEN N BETWEEN 1 AND 2 THEN 0 ELSE N END::DECIMAL(18, 2) AS MKT_SUP,
  CASE WHEN N BETWEEN 1 AND 2 OR QT = 0 THEN 0 ELSE floor(T_QT * 100.0 / QT * 100 + 0.5) / 100 END::DECIMAL(18, 2) AS SHR_VOL,
  CASE WHEN N BETWEEN 1 AND 2 OR AMT = 0 THEN 0 ELSE floor(T_AMT * 100.0 / AMT * 100 + 0.5) / 100 END::DECIMAL(18, 2) AS SHR_AMT,
  CASE WHEN N BETWEEN 1 AND 2 THEN 0 ELSE floor(N_T * 100.0 / N * 100 + 0.5) / 100 END::DECIMAL(18, 2) AS SHR_SUP,
  CASE WHEN N BETWEEN 1 AND 2 THEN 'Y' ELSE '' END AS YN
FROM cells
"""

_OUTLET = _END_BUYER + _REGROUPED + """
, outlet AS (
  SELECT t.wr_dt AS YM, t.sup_rgno AS SUP_RGNO, t.byr_rgno AS BYR_RGNO, t.ITEM, i.kind AS KIND, i.brnd_nm AS BRND_NM,
         i.mfg_cd AS MFG_CD, i.vsl_type_cd AS VSL_TYPE_CD, i.vsl_size AS VSL_SIZE, t.QTY, t.QTY * i.vsl_size AS QT, t.sup_amt AS AMT,
         r.ADDR1, r.ADDR2, r.ADDR3D, r.ADDR3R, r.POST_CD
  FROM tagged t
  JOIN liquor_items i ON i.item_id = t.ITEM AND i.use_yn = 'Y' AND i.kind IN ('beer', 'whisky')
  JOIN regrouped r ON r.COM_RGNO = t.byr_rgno
  WHERE t.byr_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'wholesaler')
)
"""

OUTLET_MART = _OUTLET + """
SELECT * FROM outlet
"""

MENU_ROLLUP = _OUTLET + _MEMBERSHIP_CTES + """
, fmenus AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mn_id ORDER BY crtn_ym DESC) AS rn FROM share_menus WHERE use_yn = 'Y'
  ) WHERE rn = 1
)
, fmi AS (
  SELECT m.mn_id AS MN_ID, a.ITEM_ID AS ITEM, (b.ITEM_ID IS NOT NULL) AS IS_T
  FROM fmenus m JOIN membership a ON a.FLTR_ID = m.fltr_id1
  LEFT JOIN membership b ON b.FLTR_ID = m.fltr_id2 AND b.ITEM_ID = a.ITEM_ID
)
, sided AS (
  SELECT o.*, mi.MN_ID, 'DENO' AS SIDE FROM outlet o JOIN fmi mi ON mi.ITEM = o.ITEM
  UNION ALL
  SELECT o.*, mi.MN_ID, 'NUME' FROM outlet o JOIN fmi mi ON mi.ITEM = o.ITEM AND mi.IS_T
)
, placed AS (
  SELECT *, CASE WHEN coalesce(ADDR1, '') = '' THEN '주소없음' ELSE ADDR1 END AS P1,
            CASE WHEN coalesce(ADDR2, '') = '' THEN '주소없음' ELSE ADDR2 END AS P2,
            CASE WHEN coalesce(ADDR3D, '') = '' THEN '주소없음' ELSE ADDR3D END AS P3
  FROM sided
)
SELECT YM, MN_ID, '전국' AS ADDR1, '전체' AS ADDR2, '전체' AS ADDR3, 0 AS ADDR_LVL, SIDE,
       sum(QT) AS VOL, sum(QTY) AS BOTTLES, sum(AMT) AS AMT, count(DISTINCT BYR_RGNO) AS BYR
FROM placed GROUP BY YM, MN_ID, SIDE
UNION ALL
SELECT YM, MN_ID, P1, '전체', '전체', 0, SIDE, sum(QT), sum(QTY), sum(AMT), count(DISTINCT BYR_RGNO) FROM placed GROUP BY YM, MN_ID, SIDE, P1
UNION ALL
SELECT YM, MN_ID, P1, P2, '전체', 1, SIDE, sum(QT), sum(QTY), sum(AMT), count(DISTINCT BYR_RGNO) FROM placed GROUP BY YM, MN_ID, SIDE, P1, P2
UNION ALL
SELECT YM, MN_ID, P1, P2, P3, 2, SIDE, sum(QT), sum(QTY), sum(AMT), count(DISTINCT BYR_RGNO) FROM placed GROUP BY YM, MN_ID, SIDE, P1, P2, P3
"""

BRAND_MART = _END_BUYER + """
SELECT t.wr_dt AS YM, t.sup_rgno AS SUP_RGNO, t.byr_rgno AS BYR_RGNO, t.ITEM, i.kind AS KIND, i.brnd_nm AS BRND_NM,
       i.mfg_cd AS MFG_CD, i.vsl_type_cd AS VSL_TYPE_CD, i.vsl_size AS VSL_SIZE, t.QTY, t.QTY * i.vsl_size AS QT, t.sup_amt AS AMT,
       m.ADDR1, m.ADDR2, m.ADDR3D, m.ADDR3R, m.POST_CD
FROM tagged t
JOIN liquor_items i ON i.item_id = t.ITEM AND i.use_yn = 'Y' AND i.kind = 'beer'
JOIN master m ON m.COM_RGNO = t.byr_rgno AND m.ADDR1 IS NOT NULL
WHERE t.byr_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'excluded_chain')
  AND NOT contains(t.item_nm, ';;05;')
"""

MATCH_ADDRESSES = _MASTER + """
SELECT ROLE, COM_RGNO, COM_NM, COM_ADDR, CLASS, RK AS CLASS_RANK, AMT, BMN FROM matched
"""

REPRESENTATIVE_BUILDING = _MASTER + """
SELECT COM_RGNO, COM_NM, BMN, LEN FROM rep
"""

BUILDING_ADDRESS = _MASTER + """
SELECT r.COM_RGNO, r.COM_NM, r.BMN, r.LEN, coalesce(ex.A, pc.A) AS ADDR,
       CASE WHEN ex.A IS NOT NULL THEN 'exact' ELSE 'parcel' END AS MATCH
FROM rep r
LEFT JOIN lb ex ON ex.BD_MNG_NO = r.BMN
LEFT JOIN (SELECT PNU, arg_min(A, BD_MNG_NO) AS A FROM lb GROUP BY PNU) pc ON pc.PNU = substr(r.BMN, 1, 19)
WHERE coalesce(ex.A, pc.A) IS NOT NULL
"""

ADDRESS_COMPONENTS = _MASTER + """
SELECT COM_RGNO, COM_NM, ADDR1, ADDR2, ADDR3D, ADDR3R, ADDR3, DNUM, RNUM, POST_CD, LEN, 'NEW' AS ADDR_TYPE, '{ym}' AS ADDR_DATE
FROM comp
"""

MASTER_COVERAGE = _MASTER + """
, typed AS (
  SELECT coalesce(ADDR_TYPE, 'NONE') AS TYPE,
         CASE WHEN ADDR_DATE IS NULL THEN 'none' WHEN ADDR_DATE = '{ym}' THEN 'current' ELSE 'carried' END AS AGE
  FROM master
)
, counted AS (
  SELECT TYPE, AGE, count(*) AS N FROM typed GROUP BY TYPE, AGE
  UNION ALL SELECT TYPE, 'ALL', count(*) FROM typed GROUP BY TYPE
  UNION ALL SELECT 'ALL', 'ALL', count(*) FROM typed
)
SELECT '{ym}' AS YM, TYPE, AGE, N,
       CAST(round(CAST(N AS DECIMAL(38, 6)) * 100 / (SELECT count(*) FROM typed), 1) AS DECIMAL(4, 1)) AS PCT
FROM counted
"""

_ROLLUP = MENU_ROLLUP.replace("\nSELECT YM, MN_ID, '전국' AS ADDR1", "\n, rollup AS (SELECT YM, MN_ID, '전국' AS ADDR1", 1) + ")\n"

SHARE_WITH_STATUS = _ROLLUP + """
, d AS (SELECT * FROM rollup WHERE SIDE = 'DENO')
, n AS (SELECT * FROM rollup WHERE SIDE = 'NUME')
SELECT d.YM, d.MN_ID, d.ADDR1, d.ADDR2, d.ADDR3, d.ADDR_LVL,
  d.VOL AS MKT_VOL, d.BOTTLES AS MKT_BOTTLES, d.AMT AS MKT_AMT, d.BYR AS MKT_BYR,
  CASE WHEN d.VOL = 0 THEN CASE WHEN coalesce(n.VOL, 0) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END ELSE 100.0 * coalesce(n.VOL, 0) / d.VOL END AS SOM_VOL,
  CASE WHEN d.BOTTLES = 0 THEN CASE WHEN coalesce(n.BOTTLES, 0) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END ELSE 100.0 * coalesce(n.BOTTLES, 0) / d.BOTTLES END AS SOM_BOTTLES,
  CASE WHEN d.AMT = 0 THEN CASE WHEN coalesce(n.AMT, 0) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END ELSE 100.0 * coalesce(n.AMT, 0) / d.AMT END AS SOM_AMT,
  CASE WHEN d.BYR = 0 THEN CASE WHEN coalesce(n.BYR, 0) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END ELSE 100.0 * coalesce(n.BYR, 0) / d.BYR END AS SOM_BYR
FROM d LEFT JOIN n ON n.YM = d.YM AND n.MN_ID = d.MN_ID AND n.ADDR1 = d.ADDR1 AND n.ADDR2 = d.ADDR2 AND n.ADDR3 = d.ADDR3 AND n.ADDR_LVL = d.ADDR_LVL
"""

_PANEL = _END_BUYER + """
, market_codes AS (

SELECT item_id AS ITEM_ID, kind AS KIND,
  CASE WHEN kind = 'beer' THEN
         CASE WHEN origin_cd = '1' THEN
                CASE WHEN vsl_type_cd = '3' THEN 'B01'
                     WHEN vsl_type_cd = '1' AND vsl_size = 330 THEN 'B02'
                     WHEN vsl_type_cd = '1' AND vsl_size = 500 THEN 'B03'
                     ELSE 'B04' END
              WHEN origin_cd = '2' THEN
                CASE WHEN vsl_type_cd = '3' THEN 'B05'
                     WHEN vsl_type_cd = '1' AND vsl_size = 330 THEN 'B06'
                     ELSE 'B07' END
              ELSE 'B00' END
       ELSE CASE WHEN type_cd = '4' THEN 'S03' WHEN vsl_size = 360 THEN 'S01' ELSE 'S02' END
  END AS MKT_CD
FROM liquor_items
WHERE use_yn = 'Y' AND kind IN ('beer', 'soju')
  AND NOT (kind = 'soju' AND coalesce(type_cd, '') IN ('6', '7'))
)
, territory AS (SELECT addr1, min(addr1_order) AS o FROM geo_zones GROUP BY addr1)
, spend AS (
  SELECT e.BYR_RGNO AS COM_RGNO, sum(e.AMT) AS SPEND FROM ebm e JOIN market_codes c ON c.ITEM_ID = e.ITEM
  WHERE c.MKT_CD IN ('B01', 'B02', 'B03', 'B04', 'S01', 'S02', 'S03') GROUP BY e.BYR_RGNO
)
, panel AS (
  SELECT '{ym}' AS YM, CAST(row_number() OVER (ORDER BY s.SPEND DESC, t.o ASC NULLS LAST, s.COM_RGNO) AS INTEGER) AS RANK, s.COM_RGNO, s.SPEND
  FROM spend s JOIN master m ON m.COM_RGNO = s.COM_RGNO AND m.ADDR_TYPE IN ('NEW', 'FIX') AND m.LEN > 0
  LEFT JOIN territory t ON t.addr1 = m.ADDR1
  WHERE s.SPEND > 0
  QUALIFY RANK <= 200000
)
, pmart AS (
  SELECT e.YM, e.SUP_RGNO, e.BYR_RGNO, e.ITEM, e.MFG_CD, c.MKT_CD, e.QT, e.AMT,
         e.QT / CASE WHEN starts_with(c.MKT_CD, 'S') THEN 10800.0 ELSE 10000.0 END AS CASES
  FROM ebm e JOIN market_codes c ON c.ITEM_ID = e.ITEM WHERE e.BYR_RGNO IN (SELECT COM_RGNO FROM panel)
)
"""

TOP_SPEND_PANEL = _PANEL + """
SELECT YM, RANK, COM_RGNO, SPEND FROM panel
"""

PANEL_MART = _PANEL + """
SELECT * FROM pmart
"""

RETAILER_CONTRIBUTION = _PANEL + """
, geo AS (SELECT p.*, m.ADDR1 AS PROV FROM pmart p LEFT JOIN master m ON m.COM_RGNO = p.BYR_RGNO)
, prov AS (SELECT PROV, sum(CASES) AS PC, sum(AMT) AS PA FROM geo GROUP BY PROV)
SELECT g.YM, g.BYR_RGNO AS COM_RGNO, g.MKT_CD,
  CAST(round(CAST(p.PC AS DECIMAL(38, 6)), 2) AS DECIMAL(18, 2)) AS QT_TERRITORY,
  CAST(round(CAST(p.PA AS DECIMAL(38, 6)), 2) AS DECIMAL(18, 2)) AS AMT_TERRITORY,
  100.0 * sum(g.CASES) / p.PC AS QT_RETAILER_RATIO, 100.0 * sum(g.AMT) / p.PA AS AMT_RETAILER_RATIO,
  100.0 * sum(CASE WHEN g.MFG_CD = 'M01' THEN g.CASES ELSE 0 END) / p.PC AS QT_CLIENT_RATIO,
  100.0 * sum(CASE WHEN g.MFG_CD = 'M01' THEN g.AMT ELSE 0 END) / p.PA AS AMT_CLIENT_RATIO
FROM geo g JOIN prov p ON p.PROV IS NOT DISTINCT FROM g.PROV
GROUP BY g.YM, g.BYR_RGNO, g.MKT_CD, p.PC, p.PA
"""

_BRAND_MART_CTE = _END_BUYER + """
, bm AS (
  SELECT t.ITEM, m.ADDR1, m.ADDR2, t.QTY * i.vsl_size / 1000.0 AS Q, t.sup_amt AS A
  FROM tagged t
  JOIN liquor_items i ON i.item_id = t.ITEM AND i.use_yn = 'Y' AND i.kind = 'beer'
  JOIN master m ON m.COM_RGNO = t.byr_rgno AND m.ADDR1 IS NOT NULL
  WHERE t.byr_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'excluded_chain')
    AND NOT contains(t.item_nm, ';;05;')
)
"""

BRAND_SHARE_REPORT = _BRAND_MART_CTE + """
, lines AS (
  SELECT bm.ADDR1, bm.ADDR2, i.brnd_nm AS b, i.hk_ctgy_nm AS h, i.mkt_ctgy_nm AS c, bm.Q, bm.A
  FROM bm JOIN liquor_items i ON i.item_id = bm.ITEM
)
, members_of_lines AS (
  SELECT ADDR1, ADDR2, 'Total' AS BRNDNM, 'Total' AS HK, 'Total' AS MKT, Q, A FROM lines
  UNION ALL SELECT ADDR1, ADDR2, b, 'Total', 'Total', Q, A FROM lines
  UNION ALL SELECT ADDR1, ADDR2, b, h, 'Total', Q, A FROM lines
  UNION ALL SELECT ADDR1, ADDR2, b, 'Total', c, Q, A FROM lines
  UNION ALL SELECT ADDR1, ADDR2, b, h, c, Q, A FROM lines
)
, sold AS (SELECT ADDR1, ADDR2, BRNDNM, HK, MKT, sum(Q) AS Q, sum(A) AS A FROM members_of_lines GROUP BY ALL)
, catalogue AS (
  SELECT 'Total' AS BRNDNM, 'Total' AS HK, 'Total' AS MKT FROM liquor_items WHERE use_yn = 'Y'
  UNION SELECT brnd_nm, 'Total', 'Total' FROM liquor_items WHERE use_yn = 'Y'
  UNION SELECT brnd_nm, hk_ctgy_nm, 'Total' FROM liquor_items WHERE use_yn = 'Y'
  UNION SELECT brnd_nm, 'Total', mkt_ctgy_nm FROM liquor_items WHERE use_yn = 'Y'
  UNION SELECT brnd_nm, hk_ctgy_nm, mkt_ctgy_nm FROM liquor_items WHERE use_yn = 'Y'
)
, totals AS (SELECT ADDR1, ADDR2, sum(Q) AS TQ, sum(A) AS TA FROM lines GROUP BY ADDR1, ADDR2)
, cats AS (SELECT ADDR1, ADDR2, c, sum(Q) AS CQ, sum(A) AS CA FROM lines GROUP BY ADDR1, ADDR2, c)
, branch AS (SELECT DISTINCT addr1, addr2, branch FROM geo_zones)
, grid AS (
  SELECT t.ADDR1, t.ADDR2, k.BRNDNM, k.HK, k.MKT, t.TQ, t.TA, coalesce(s.Q, 0) AS Q, coalesce(s.A, 0) AS A,
         CASE WHEN coalesce(k.MKT, 'Total') = 'Total' THEN t.TQ ELSE coalesce(ct.CQ, 0) END AS CQ,
         CASE WHEN coalesce(k.MKT, 'Total') = 'Total' THEN t.TA ELSE coalesce(ct.CA, 0) END AS CA, br.branch AS BRANCH
  FROM totals t CROSS JOIN catalogue k
  LEFT JOIN sold s ON s.ADDR1 IS NOT DISTINCT FROM t.ADDR1 AND s.ADDR2 IS NOT DISTINCT FROM t.ADDR2
    AND s.BRNDNM IS NOT DISTINCT FROM k.BRNDNM AND s.HK IS NOT DISTINCT FROM k.HK AND s.MKT IS NOT DISTINCT FROM k.MKT
  LEFT JOIN cats ct ON ct.ADDR1 IS NOT DISTINCT FROM t.ADDR1 AND ct.ADDR2 IS NOT DISTINCT FROM t.ADDR2 AND ct.c = k.MKT
  LEFT JOIN branch br ON br.addr1 IS NOT DISTINCT FROM t.ADDR1 AND br.addr2 IS NOT DISTINCT FROM t.ADDR2
)
SELECT '{ym}' AS YM, ADDR1, ADDR2, BRNDNM, HK AS HK_CTGY_NM, MKT AS MKT_CTGY_NM, 'Quantity' AS MEASURE, Q AS VALUE,
       CASE WHEN TQ = 0 THEN 0 ELSE 100.0 * Q / TQ END AS MKT_SHARE, CASE WHEN CQ = 0 THEN 0 ELSE 100.0 * Q / CQ END AS CTGY_SHARE, BRANCH
FROM grid
UNION ALL
SELECT '{ym}', ADDR1, ADDR2, BRNDNM, HK, MKT, 'Amount', A,
       CASE WHEN TA = 0 THEN 0 ELSE 100.0 * A / TA END, CASE WHEN CA = 0 THEN 0 ELSE 100.0 * A / CA END, BRANCH
FROM grid
"""

TRANSACTION_FEED_DELIVERY = _BASE + _PUBLISHED + """
, dist AS (
  SELECT arg_min(dist_nm, (-n, dist_nm)) AS d FROM (
    SELECT dist_nm, count(*) AS n FROM liquor_items WHERE kind IN ('beer', 'whisky') AND use_yn = 'Y' GROUP BY dist_nm
  )
)
, products AS (
  SELECT item_id, CASE WHEN kind = 'beer' OR mkt_ctgy_nm IN ('Scotch', 'Bourbon') THEN 'N' ELSE 'L' END AS PTYPE
  FROM liquor_items WHERE kind IN ('beer', 'whisky') AND dist_nm = (SELECT d FROM dist)
)
SELECT t.wr_dt AS YM, t.byr_rgno, t.byr_nm, t.date, t.ITEM, p.PTYPE, '2' AS USE_CD, CAST(trunc(t.QTY) AS BIGINT) AS QTY, t.sup_amt,
       CAST(row_number() OVER (PARTITION BY t.wr_dt, t.byr_rgno ORDER BY t.date, t.ITEM, t.iss_id, t.item_no, t.rcv_ts) AS INTEGER) AS SEQ
FROM tagged t JOIN products p ON p.item_id = t.ITEM
"""

RETAILER_DIRECTORY = RETAILER_CONTRIBUTION.replace(
    "\nSELECT g.YM, g.BYR_RGNO AS COM_RGNO, g.MKT_CD,", "\n, contrib AS (SELECT g.YM, g.BYR_RGNO AS COM_RGNO, g.MKT_CD,", 1
) + """)
SELECT DISTINCT c.YM, c.COM_RGNO, replace(m.COM_NM, '=', '') AS COM_NM,
  concat_ws(' ', nullif(m.ADDR1, ''), nullif(m.ADDR2, ''), nullif(m.ADDR3D, ''), nullif(m.DNUM, ''), nullif(m.ADDR3R, ''), nullif(m.RNUM, '')) AS ADDRESS,
  m.LEN, c.QT_TERRITORY, c.AMT_TERRITORY
FROM contrib c LEFT JOIN master m ON m.COM_RGNO = c.COM_RGNO
"""

DICTIONARY_CHECKS = LABELLING_INPUT_BUILD.replace(
    "\nSELECT p.NAME, p.SIZE_ML, p.AMT,", "\n, labelling AS (SELECT p.NAME, p.SIZE_ML, p.AMT,", 1
) + """)
, labels AS (
  SELECT wr_dt, coalesce(name, '') AS name, CAST(item_sz AS DOUBLE) AS item_sz, item FROM item_dictionary
)
SELECT 'unknown_label' AS KIND, name AS NAME, item_sz AS SIZE_ML, NULL AS DETAIL FROM labels
WHERE item NOT IN (SELECT item_id FROM liquor_items) AND item NOT IN ('WINE', 'JAPANESE', 'CHINESE', 'RICEWINE', 'OTHER', '9999')
UNION ALL
SELECT DISTINCT 'duplicate_key', name, item_sz, NULL FROM (
  SELECT wr_dt, name, item_sz FROM labels GROUP BY wr_dt, name, item_sz HAVING count(*) > 1
)
UNION ALL
SELECT 'blank_key', name, item_sz, NULL FROM labels WHERE trim(name) = ''
UNION ALL
SELECT 'unlabelled_key', NAME, SIZE_ML, NULL FROM labelling WHERE ITEM IS NULL
"""

ADDRESS_CACHE_REFRESH = _MASTER + """
, fresh AS (
  SELECT kd.addr AS src_adrs, r.code AS bldng_mgmt_nmb, substr(r.code, 1, 19) AS pnu, CAST(pp.total * len(pp.hits) AS INTEGER) AS srch_rslts_cnt
  FROM keyed kd JOIN resolved r ON r.k = kd.k JOIN page_parts pp ON pp.k = kd.k
)
SELECT src_adrs, bldng_mgmt_nmb, pnu, srch_rslts_cnt FROM address_cache WHERE src_adrs NOT IN (SELECT src_adrs FROM fresh)
UNION ALL SELECT * FROM fresh
"""

_LIQUOR_BY_MONTH = _LIQUOR_ALL_MONTHS + """
, prev_month AS (SELECT strftime(CAST(strptime('{ym}' || '01', '%Y%m%d') AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS p)
, liq_m AS (SELECT * FROM liquor WHERE wr_dt = '{ym}')
, liq_p AS (SELECT * FROM liquor WHERE wr_dt = (SELECT p FROM prev_month))
"""

NEW_SUPPLIERS = _LIQUOR_BY_MONTH + """
, new AS (SELECT * FROM liq_m WHERE sup_rgno NOT IN (SELECT sup_rgno FROM liq_p))
, items AS (
  SELECT sup_rgno, regexp_replace(item_nm, '^[^;:,]*[;:,]', '') AS txt, sum(sup_amt) AS amt FROM new GROUP BY ALL
)
, ranked AS (SELECT *, rank() OVER (PARTITION BY sup_rgno ORDER BY amt DESC) AS rk FROM items)
, tops AS (SELECT sup_rgno, string_agg(txt, ', ' ORDER BY rk, txt) AS TOP_ITEMS FROM ranked WHERE rk <= 3 GROUP BY sup_rgno)
SELECT '{ym}' AS YM, n.sup_rgno AS SUP_RGNO,
  max({'a': sup_nm, 'b': sup_addr}).a AS SUP_NM, max({'a': sup_nm, 'b': sup_addr}).b AS SUP_ADDR,
  sum(sup_amt) AS AMT, any_value(t.TOP_ITEMS) AS TOP_ITEMS,
  n.sup_rgno NOT IN (SELECT sup_rgno FROM liquor WHERE wr_dt < '{ym}') AS FIRST_EVER
FROM new n LEFT JOIN tops t ON t.sup_rgno = n.sup_rgno
GROUP BY n.sup_rgno
"""

LOST_BUYERS = _LIQUOR_BY_MONTH + """
, lost AS (SELECT * FROM liq_p WHERE sup_rgno NOT IN (SELECT sup_rgno FROM liq_m))
, gone AS (
  SELECT * FROM lost WHERE byr_rgno IS NOT NULL
    AND byr_rgno NOT IN (SELECT byr_rgno FROM liq_m WHERE byr_rgno IS NOT NULL)
)
, names AS (SELECT byr_rgno, max(byr_nm) AS bn FROM liq_p GROUP BY byr_rgno)
, by_buyer AS (
  SELECT g.sup_rgno, g.byr_rgno, n.bn, sum(g.sup_amt) AS a FROM gone g LEFT JOIN names n ON n.byr_rgno = g.byr_rgno GROUP BY ALL
)
, by_item AS (SELECT sup_rgno, item_nm, sum(sup_amt) AS a FROM gone GROUP BY ALL)
, tb AS (
  SELECT sup_rgno, string_agg(bn || ' : ' || CAST(CAST(round(a) AS BIGINT) AS VARCHAR), ', ' ORDER BY rk, bn) AS TOP_BUYERS FROM (
    SELECT *, rank() OVER (PARTITION BY sup_rgno ORDER BY a DESC) AS rk FROM by_buyer
  ) WHERE rk <= 5 GROUP BY sup_rgno
)
, ti AS (
  SELECT sup_rgno, string_agg(item_nm || ' : ' || CAST(CAST(round(a) AS BIGINT) AS VARCHAR), ', ' ORDER BY rk, item_nm) AS TOP_ITEMS FROM (
    SELECT *, rank() OVER (PARTITION BY sup_rgno ORDER BY a DESC) AS rk FROM by_item
  ) WHERE rk <= 5 GROUP BY sup_rgno
)
SELECT '{ym}' AS YM, b.sup_rgno AS SUP_RGNO, count(DISTINCT b.byr_rgno) AS N_BUYERS, sum(b.a) AS AMT,
       any_value(tb.TOP_BUYERS) AS TOP_BUYERS, any_value(ti.TOP_ITEMS) AS TOP_ITEMS
FROM by_buyer b LEFT JOIN tb ON tb.sup_rgno = b.sup_rgno LEFT JOIN ti ON ti.sup_rgno = b.sup_rgno
GROUP BY b.sup_rgno
"""

BLOCKLIST_UPDATE = """
SELECT DISTINCT 'blocked_supplier' AS LIST_CD, com_rgno AS COM_RGNO FROM company_lists WHERE list_cd = 'blocked_supplier'
"""

REPORT_DIMENSIONS = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mn_id ORDER BY crtn_ym DESC) AS rn
    FROM share_menus WHERE use_yn = 'Y' AND crtn_ym <= '{ym}'
  ) WHERE rn = 1
), d AS (SELECT fltr_id, max(fltr_desc_txt) AS txt FROM filter_rules GROUP BY fltr_id)
SELECT m.mn_id AS MN_ID, m.mn_nm AS MN_NM, m.mn_type_cd AS MN_TYPE_CD, m.fltr_id1 AS FLTR_ID1, d1.txt AS DESC1,
       m.fltr_id2 AS FLTR_ID2, d2.txt AS DESC2
FROM m LEFT JOIN d d1 ON d1.fltr_id = m.fltr_id1 LEFT JOIN d d2 ON d2.fltr_id = m.fltr_id2
"""

NEW_SUPPLIER_SAMPLES = _LIQUOR_BY_MONTH + """
, coded_m AS (
  SELECT * FROM tests WHERE wr_dt = '{ym}' AND coded
    AND sup_rgno NOT IN (SELECT com_rgno FROM company_lists WHERE list_cd = 'blocked_supplier')
    AND sup_rgno NOT IN (SELECT sup_rgno FROM tests WHERE wr_dt = (SELECT p FROM prev_month))
)
, firsts AS (
  SELECT sup_rgno, string_agg(item_nm, ' | ' ORDER BY item_nm) AS SAMPLES FROM (
    SELECT DISTINCT sup_rgno, item_nm FROM coded_m
    QUALIFY row_number() OVER (PARTITION BY sup_rgno ORDER BY item_nm) <= 3
  ) GROUP BY sup_rgno
)
, names AS (SELECT sup_rgno, max(sup_nm) AS n FROM invoice_lines WHERE wr_dt = '{ym}' GROUP BY sup_rgno)
SELECT '{ym}' AS YM, c.sup_rgno AS SUP_RGNO, any_value(nm.n) AS SUP_NM, count(DISTINCT c.item_nm) AS N_ITEMS, any_value(f.SAMPLES) AS SAMPLES
FROM coded_m c LEFT JOIN firsts f ON f.sup_rgno = c.sup_rgno LEFT JOIN names nm ON nm.sup_rgno = c.sup_rgno
GROUP BY c.sup_rgno
"""

SUPPLIER_DRILLDOWN = _LIQUOR_BY_MONTH + """
, s AS (SELECT arg_min(sup_rgno, (-n, sup_rgno)) AS s FROM (SELECT sup_rgno, count(*) AS n FROM liq_p GROUP BY sup_rgno))
, former AS (
  SELECT byr_rgno, sum(sup_amt) AS AMT_PREV FROM liq_p WHERE sup_rgno = (SELECT s FROM s) AND byr_rgno IS NOT NULL GROUP BY byr_rgno
)
, now AS (
  SELECT byr_rgno, sum(sup_amt) AS AMT_NOW, sum(CASE WHEN sup_rgno = (SELECT s FROM s) THEN sup_amt ELSE 0 END) AS AMT_NOW_S
  FROM liq_m GROUP BY byr_rgno
)
SELECT '{ym}' AS YM, (SELECT s FROM s) AS SUP_RGNO, f.byr_rgno AS BYR_RGNO, f.AMT_PREV,
  f.byr_rgno IN (SELECT byr_rgno FROM invoice_lines WHERE wr_dt = '{ym}' AND byr_rgno IS NOT NULL) AS IN_RAW,
  n.byr_rgno IS NOT NULL AS IN_LIQUOR, coalesce(n.AMT_NOW, 0) AS AMT_NOW, coalesce(n.AMT_NOW_S, 0) AS AMT_NOW_S,
  n.byr_rgno IS NULL AS "LEFT"
FROM former f LEFT JOIN now n ON n.byr_rgno = f.byr_rgno
"""

STREAM_LIQUOR_LINES = _LIQUOR_ALL_MONTHS + """
SELECT iss_id, item_no, feed, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm, item_sz, item_qt,
       item_up, sup_amt, tax_amt, wr_dt, date, rcv_ts
FROM liquor
"""

_PREVIOUS_MONTH = "strftime(CAST(strptime('{ym}' || '01', '%Y%m%d') AS DATE) - INTERVAL 1 MONTH, '%Y%m')"


def _gap(m: str) -> str:
    ok = (
        f"isfinite(c.SOM_{m}) AND c.SOM_{m} BETWEEN 0 AND 100 AND c.MKT_{m} >= 0 AND "
        f"isfinite(p.SOM_{m}) AND p.SOM_{m} BETWEEN 0 AND 100 AND p.MKT_{m} >= 0"
    )
    return f"CASE WHEN {ok} THEN c.SOM_{m} - p.SOM_{m} END AS GAP_{m}"


SHARE_GAP = (
    "SELECT c.YM, c.MN_ID, c.ADDR1, c.ADDR2, c.ADDR3, c.ADDR_LVL, "
    + ", ".join(_gap(m) for m in ("VOL", "BOTTLES", "AMT", "BYR"))
    + "\nFROM (" + SHARE_WITH_STATUS + ") c\nLEFT JOIN ("
    + SHARE_WITH_STATUS.replace("'{ym}'", "(" + _PREVIOUS_MONTH + ")")
    + ") p ON p.MN_ID = c.MN_ID AND p.ADDR1 = c.ADDR1 AND p.ADDR2 = c.ADDR2 AND p.ADDR3 = c.ADDR3 AND p.ADDR_LVL = c.ADDR_LVL\n"
)

_TGM_NOW = "(" + TRADE_GEO_MART + ")"
_TGM_PREV = "(" + TRADE_GEO_MART.replace("'{ym}'", "(" + _PREVIOUS_MONTH + ")") + ")"

MAKER_MIX_SHIFT = f"""
WITH now AS (SELECT MFG_CD, QT FROM {_TGM_NOW}), prev AS (SELECT MFG_CD, QT FROM {_TGM_PREV}),
tn AS (SELECT sum(QT) AS t FROM now), tp AS (SELECT sum(QT) AS t FROM prev),
sn AS (SELECT MFG_CD, 100.0 * sum(QT) / (SELECT t FROM tn) AS s FROM now GROUP BY MFG_CD),
sp AS (SELECT MFG_CD, 100.0 * sum(QT) / (SELECT t FROM tp) AS s FROM prev GROUP BY MFG_CD)
SELECT '{{ym}}' AS YM, coalesce(sn.MFG_CD, sp.MFG_CD) AS MFG_CD, coalesce(sn.s, 0) AS SHARE_NOW, coalesce(sp.s, 0) AS SHARE_PREV,
       coalesce(sn.s, 0) - coalesce(sp.s, 0) AS DIFF
FROM sn FULL JOIN sp ON sn.MFG_CD = sp.MFG_CD
"""

PANEL_CONTINUITY = f"""
WITH now AS (SELECT SUP_RGNO, BYR_RGNO, MFG_CD, QT FROM {_TGM_NOW}), prev AS (SELECT SUP_RGNO, BYR_RGNO, MFG_CD, QT FROM {_TGM_PREV}),
common AS (SELECT DISTINCT BYR_RGNO FROM now WHERE BYR_RGNO IN (SELECT BYR_RGNO FROM prev))
SELECT '{{ym}}' AS YM,
  (SELECT count(DISTINCT SUP_RGNO) FROM now WHERE SUP_RGNO IN (SELECT SUP_RGNO FROM prev)) * 1.0
    / nullif((SELECT count(DISTINCT SUP_RGNO) FROM now), 0) AS SUP_KEPT,
  (SELECT coalesce(sum(QT), 0) FROM now WHERE BYR_RGNO IN (SELECT * FROM common)) / nullif((SELECT sum(QT) FROM now), 0) AS BYR_COMMON_SHARE,
  (SELECT coalesce(sum(QT), 0) FROM now WHERE BYR_RGNO IN (SELECT * FROM common))
    / nullif((SELECT sum(QT) FROM prev WHERE BYR_RGNO IN (SELECT * FROM common)), 0) AS RATIO_ALL,
  (SELECT coalesce(sum(QT), 0) FROM now WHERE BYR_RGNO IN (SELECT * FROM common) AND MFG_CD = 'M01')
    / nullif((SELECT sum(QT) FROM prev WHERE BYR_RGNO IN (SELECT * FROM common) AND MFG_CD = 'M01'), 0) AS RATIO_CLIENT,
  (SELECT coalesce(sum(QT), 0) FROM now WHERE BYR_RGNO IN (SELECT * FROM common) AND MFG_CD <> 'M01')
    / nullif((SELECT sum(QT) FROM prev WHERE BYR_RGNO IN (SELECT * FROM common) AND MFG_CD <> 'M01'), 0) AS RATIO_OTHER
"""
