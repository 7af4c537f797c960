"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (`deliveries`, `price_files`, `price_lines`,
`listings`). They are used as test oracles: the Spark jobs must return the
same rows. Queries share building blocks, written once as CTE text.
"""

from __future__ import annotations

from .schema import HEADER_SPELLINGS

_HEADER_CASE = "CASE f " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in HEADER_SPELLINGS.items()) + " END"

# Price files with their ticker and the 1-based field position of each standard column.
_FILE_POSITIONS = f"""
pf AS (
  SELECT drop_id, file_name, upper(left(file_name, length(file_name) - 4)) AS symbol
  FROM price_files WHERE lower(file_name) LIKE '%.csv'
),
hdr AS (
  SELECT pf.drop_id, pf.file_name, pf.symbol,
         list_transform(string_split(l.line, ','), lambda f: {_HEADER_CASE}) AS m
  FROM pf JOIN price_lines l ON l.drop_id = pf.drop_id AND l.file_name = pf.file_name AND l.line_no = 1
),
pos AS (
  SELECT drop_id, file_name, symbol,
         list_position(m, 'date') AS p_date, list_position(m, 'open') AS p_open,
         list_position(m, 'high') AS p_high, list_position(m, 'low') AS p_low,
         list_position(m, 'close') AS p_close, list_position(m, 'adj_close') AS p_adj,
         list_position(m, 'volume') AS p_vol
  FROM hdr
)"""

# Every data line typed by its file's header.
TYPED_BARS = f"""{_FILE_POSITIONS},
ingest AS (
  SELECT l.drop_id, l.file_name, l.line_no, p.symbol,
         CAST(nullif(string_split(l.line, ',')[p.p_date], '') AS DATE) AS date,
         CAST(nullif(string_split(l.line, ',')[p.p_open], '') AS DOUBLE) AS open,
         CAST(nullif(string_split(l.line, ',')[p.p_high], '') AS DOUBLE) AS high,
         CAST(nullif(string_split(l.line, ',')[p.p_low], '') AS DOUBLE) AS low,
         CAST(nullif(string_split(l.line, ',')[p.p_close], '') AS DOUBLE) AS close,
         CAST(nullif(string_split(l.line, ',')[p.p_adj], '') AS DOUBLE) AS adj_close,
         CAST(nullif(string_split(l.line, ',')[p.p_vol], '') AS BIGINT) AS volume
  FROM price_lines l JOIN pos p ON l.drop_id = p.drop_id AND l.file_name = p.file_name
  WHERE l.line_no > 1
)"""

# One bar per (symbol, date) from the latest delivery, then file name, then line.
CONSOLIDATED_BARS = f"""{TYPED_BARS},
ranked AS (
  SELECT i.*, row_number() OVER (
           PARTITION BY i.symbol, i.date
           ORDER BY d.drop_date DESC, i.drop_id DESC, i.file_name DESC, i.line_no DESC) AS k
  FROM ingest i JOIN deliveries d ON d.drop_id = i.drop_id
),
bars AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, drop_id FROM ranked WHERE k = 1
)"""

_LISTINGS = """
lst AS (
  SELECT upper(symbol) AS symbol, security_name, listing_exchange, market_category, etf AS is_etf,
         CAST(round_lot_size AS DOUBLE) AS round_lot_size, test_issue, financial_status,
         cqs_symbol, nasdaq_symbol, nextshares
  FROM listings
)"""

_INDICATORS = f"""{CONSOLIDATED_BARS},
ret AS (
  SELECT b.*, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST), 0) - 1 AS return_1d
  FROM bars b
),
ind AS (
  SELECT r.*,
    stddev_pop(return_1d) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20d,
    avg(close) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
    avg(close) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma_50
  FROM ret r
),{_LISTINGS},
enriched AS (
  SELECT i.symbol, i.date, i.open, i.high, i.low, i.close, i.adj_close, i.volume,
         i.return_1d, i.vol_20d, i.ma_20, i.ma_50,
         l.security_name, l.listing_exchange, l.market_category, l.is_etf, l.round_lot_size,
         l.test_issue, l.financial_status, l.cqs_symbol, l.nasdaq_symbol, l.nextshares
  FROM ind i LEFT JOIN lst l ON l.symbol = i.symbol
)"""

INGESTED_BARS_SQL = f"WITH {TYPED_BARS} SELECT * FROM ingest"

CONSOLIDATED_BARS_SQL = f"WITH {CONSOLIDATED_BARS} SELECT * FROM bars"

INGESTED_LISTINGS_SQL = f"WITH {_LISTINGS} SELECT * FROM lst"

INDICATORS_SQL = f"WITH {_INDICATORS} SELECT symbol, date, open, high, low, close, adj_close, volume, drop_id, return_1d, vol_20d, ma_20, ma_50 FROM ind"

DAILY_RETURN_SQL = f"WITH {_INDICATORS} SELECT symbol, date, close, return_1d FROM ind"

ENRICHED_BARS_SQL = f"WITH {_INDICATORS} SELECT * FROM enriched"

ATTACHED_LISTINGS_SQL = f"""WITH {CONSOLIDATED_BARS},{_LISTINGS}
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.adj_close, b.volume,
       l.security_name, l.listing_exchange, l.market_category, l.is_etf, l.round_lot_size,
       l.test_issue, l.financial_status, l.cqs_symbol, l.nasdaq_symbol, l.nextshares
FROM bars b LEFT JOIN lst l ON l.symbol = b.symbol"""

SYMBOL_SUMMARY_SQL = f"""WITH {_INDICATORS}
SELECT symbol, count(*) AS num_rows, avg(close) AS avg_close, avg(vol_20d) AS avg_volatility
FROM enriched GROUP BY symbol"""

FILE_DISCOVERY_SQL = """
SELECT f.drop_id, d.folder, d.drop_date, f.file_name,
       upper(left(f.file_name, length(f.file_name) - 4)) AS symbol, f.byte_size
FROM price_files f JOIN deliveries d ON d.drop_id = f.drop_id
WHERE lower(f.file_name) LIKE '%.csv'"""

FILE_SYMBOLS_SQL = """
SELECT DISTINCT file_name, upper(left(file_name, length(file_name) - 4)) AS symbol
FROM price_files WHERE lower(file_name) LIKE '%.csv'"""

DELIVERY_MANIFEST_SQL = """
WITH f AS (
  SELECT drop_id,
         count(*) FILTER (WHERE lower(file_name) LIKE '%.csv') AS price_files,
         count(*) FILTER (WHERE lower(file_name) NOT LIKE '%.csv') AS other_files,
         count(*) FILTER (WHERE byte_size = 0) AS empty_files,
         count(DISTINCT CASE WHEN lower(file_name) LIKE '%.csv'
                             THEN upper(left(file_name, length(file_name) - 4)) END) AS symbols,
         sum(byte_size) AS bytes
  FROM price_files GROUP BY drop_id
),
l AS (
  SELECT drop_id, count(*) AS data_lines FROM price_lines
  WHERE line_no > 1 AND lower(file_name) LIKE '%.csv' GROUP BY drop_id
)
SELECT d.drop_id, d.drop_date, d.folder, d.arrived_at,
       coalesce(f.price_files, 0) AS price_files, coalesce(f.other_files, 0) AS other_files,
       coalesce(f.empty_files, 0) AS empty_files, coalesce(l.data_lines, 0) AS data_lines,
       coalesce(f.symbols, 0) AS symbols, coalesce(f.bytes, 0) AS bytes
FROM deliveries d LEFT JOIN f ON f.drop_id = d.drop_id LEFT JOIN l ON l.drop_id = d.drop_id"""

LATE_DELIVERIES_SQL = """
SELECT a.drop_id, a.drop_date, a.arrived_at, count(*) AS overtaken_by
FROM deliveries a JOIN deliveries b
  ON (b.drop_date > a.drop_date OR (b.drop_date = a.drop_date AND b.drop_id > a.drop_id))
 AND b.arrived_at < a.arrived_at
WHERE a.arrived_at IS NOT NULL
GROUP BY a.drop_id, a.drop_date, a.arrived_at"""

UNLISTED_SYMBOLS_SQL = f"""WITH {CONSOLIDATED_BARS},{_LISTINGS}
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM bars WHERE symbol NOT IN (SELECT symbol FROM lst WHERE symbol IS NOT NULL)
GROUP BY symbol"""

LISTINGS_WITHOUT_BARS_SQL = f"""WITH {CONSOLIDATED_BARS},{_LISTINGS}
SELECT symbol, count(*) AS listing_rows FROM lst
WHERE symbol NOT IN (SELECT symbol FROM bars)
GROUP BY symbol"""

DUPLICATE_LISTINGS_SQL = f"""WITH {_LISTINGS},
g AS (SELECT *, count(*) AS n FROM lst GROUP BY ALL)
SELECT symbol, sum(n) AS listing_rows, count(*) AS versions FROM g GROUP BY symbol HAVING sum(n) >= 2"""

GAP_REPORT_SQL = f"""WITH {CONSOLIDATED_BARS},
g AS (
  SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date, date
  FROM bars WHERE date IS NOT NULL
)
SELECT symbol, prev_date, date, CAST(date - prev_date AS INTEGER) AS gap_days
FROM g WHERE date - prev_date > 5"""

DUPLICATE_BAR_REPORT_SQL = f"""WITH {TYPED_BARS}
SELECT drop_id, symbol, date, count(*) AS lines,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       count(DISTINCT file_name) AS files
FROM ingest GROUP BY drop_id, symbol, date HAVING count(*) >= 2"""

RESTATED_HISTORY_SQL = f"""WITH {TYPED_BARS},
per AS (
  SELECT i.*, d.drop_date, row_number() OVER (
           PARTITION BY i.drop_id, i.symbol, i.date ORDER BY i.file_name DESC, i.line_no DESC) AS k
  FROM ingest i JOIN deliveries d ON d.drop_id = i.drop_id
),
one AS (SELECT * FROM per WHERE k = 1),
ends AS (
  SELECT symbol, date, count(*) AS n,
         arg_min((drop_id, open, high, low, close, adj_close, volume), (drop_date, drop_id)) AS f,
         arg_max((drop_id, open, high, low, close, adj_close, volume), (drop_date, drop_id)) AS l
  FROM one GROUP BY symbol, date
)
SELECT symbol, date, f[1] AS first_drop_id, l[1] AS last_drop_id, f[5] AS first_close, l[5] AS last_close
FROM ends
WHERE n >= 2 AND (f[2], f[3], f[4], f[5], f[6], f[7]) IS DISTINCT FROM (l[2], l[3], l[4], l[5], l[6], l[7])"""

_STANDARD_NAMES = "['date', 'open', 'high', 'low', 'close', 'adj_close', 'volume']"

# Per price file (zero-byte ones included): standard names missing or repeated, unknown fields.
HEADER_CHECKS_SQL = f"""WITH {_FILE_POSITIONS},
h AS (
  SELECT pf.drop_id, pf.file_name,
         coalesce(string_split(l.line, ','), []) AS fields,
         coalesce(list_transform(string_split(l.line, ','), lambda f: {_HEADER_CASE}), []) AS m
  FROM pf LEFT JOIN price_lines l ON l.drop_id = pf.drop_id AND l.file_name = pf.file_name AND l.line_no = 1
)
SELECT drop_id, file_name,
       list_filter({_STANDARD_NAMES}, lambda s: len(list_filter(m, lambda x: x = s)) = 0) AS missing,
       list_filter({_STANDARD_NAMES}, lambda s: len(list_filter(m, lambda x: x = s)) >= 2) AS repeated,
       list_filter(fields, lambda f: {_HEADER_CASE} IS NULL) AS extra,
       len(list_filter({_STANDARD_NAMES}, lambda s: len(list_filter(m, lambda x: x = s)) = 1)) = 7 AS ok
FROM h"""

HEADER_VARIANTS_SQL = f"""WITH {_FILE_POSITIONS},
h AS (
  SELECT pf.drop_id, pf.file_name, l.line AS header,
         list_transform(string_split(l.line, ','), lambda f: {_HEADER_CASE}) AS m
  FROM pf JOIN price_lines l ON l.drop_id = pf.drop_id AND l.file_name = pf.file_name AND l.line_no = 1
),
n AS (SELECT drop_id, file_name, count(*) AS n FROM price_lines WHERE line_no > 1 GROUP BY ALL)
SELECT header, any_value(m) AS mapped,
       any_value(len(list_filter({_STANDARD_NAMES}, lambda s: len(list_filter(m, lambda x: x = s)) = 1)) = 7) AS valid,
       count(*) AS files, coalesce(sum(n.n), 0) AS data_lines
FROM h LEFT JOIN n USING (drop_id, file_name)
GROUP BY header"""

FILE_QUALITY_SQL = f"""WITH {TYPED_BARS},
ok AS (SELECT * FROM pos WHERE p_date > 0 AND p_open > 0 AND p_high > 0 AND p_low > 0 AND p_close > 0 AND p_adj > 0 AND p_vol > 0),
t AS (
  SELECT i.*, l.line FROM ingest i JOIN price_lines l USING (drop_id, file_name, line_no)
),
rep AS (SELECT drop_id, file_name, sum(c - 1) AS r FROM (SELECT drop_id, file_name, line, count(*) AS c FROM t GROUP BY ALL) GROUP BY ALL),
ooo AS (
  SELECT a.drop_id, a.file_name, count(*) AS o
  FROM t a JOIN t b ON a.drop_id = b.drop_id AND a.file_name = b.file_name AND b.line_no = a.line_no - 1
  WHERE a.date < b.date GROUP BY ALL
),
agg AS (
  SELECT drop_id, file_name, count(*) AS data_lines,
         count(*) FILTER (WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND adj_close IS NULL) AS empty_price_rows,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE close = 0) AS zero_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         min(date) AS first_date, max(date) AS last_date
  FROM t GROUP BY ALL
)
SELECT ok.drop_id, ok.file_name, ok.symbol,
       coalesce(agg.data_lines, 0) AS data_lines, coalesce(agg.empty_price_rows, 0) AS empty_price_rows,
       coalesce(agg.null_close, 0) AS null_close, coalesce(agg.zero_close, 0) AS zero_close,
       coalesce(agg.null_volume, 0) AS null_volume, coalesce(rep.r, 0) AS repeated_lines,
       coalesce(ooo.o, 0) AS out_of_order, agg.first_date, agg.last_date
FROM ok LEFT JOIN agg USING (drop_id, file_name) LEFT JOIN rep USING (drop_id, file_name)
LEFT JOIN ooo USING (drop_id, file_name)"""

DATASET_PROFILE_SQL = f"""WITH {_INDICATORS}
SELECT 'ingested' AS stage, count(*) AS rows, count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS symbols FROM ingest
UNION ALL
SELECT 'enriched', count(*), count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) FROM enriched"""

LISTING_WHITESPACE_SQL = f"""WITH {CONSOLIDATED_BARS}
SELECT DISTINCT l.symbol, upper(regexp_replace(l.symbol, '^[ \\t]+|[ \\t]+$', '', 'g')) AS trimmed,
       upper(regexp_replace(l.symbol, '^[ \\t]+|[ \\t]+$', '', 'g')) IN (SELECT symbol FROM bars) AS has_bars
FROM listings l
WHERE l.symbol <> regexp_replace(l.symbol, '^[ \\t]+|[ \\t]+$', '', 'g')"""

SUMMARY_BY_EXCHANGE_SQL = f"""WITH {_INDICATORS}
SELECT listing_exchange, count(*) AS bars, count(DISTINCT symbol) AS symbols,
       avg(return_1d) AS avg_return, avg(vol_20d) AS avg_volatility
FROM enriched GROUP BY listing_exchange"""

LATEST_INDICATORS_SQL = f"""WITH {_INDICATORS},
last AS (SELECT symbol, max(date) AS d FROM enriched WHERE date IS NOT NULL GROUP BY symbol)
SELECT DISTINCT ON (e.symbol) e.symbol, e.date, e.close, e.return_1d, e.vol_20d, e.ma_20, e.ma_50,
       e.listing_exchange, e.is_etf
FROM enriched e JOIN last ON last.symbol = e.symbol AND last.d = e.date
ORDER BY e.symbol, e.listing_exchange, e.is_etf"""

VOLATILITY_TOP_K_SQL = f"""WITH {_INDICATORS},
last AS (SELECT symbol, max(date) AS d FROM ind WHERE date IS NOT NULL GROUP BY symbol),
cur AS (SELECT i.symbol, i.date, i.vol_20d FROM ind i JOIN last ON last.symbol = i.symbol AND last.d = i.date)
SELECT CAST(row_number() OVER (ORDER BY vol_20d DESC, symbol) AS INTEGER) AS rank, symbol, date, vol_20d
FROM cur WHERE vol_20d IS NOT NULL
ORDER BY vol_20d DESC, symbol LIMIT 10"""

ORDERED_SAMPLE_SQL = f"""WITH {_INDICATORS}
SELECT symbol, date, close, ma_20, ma_50, vol_20d AS daily_volatility
FROM enriched ORDER BY symbol, date NULLS FIRST LIMIT 5"""

PRICE_JUMPS_SQL = f"""WITH {CONSOLIDATED_BARS},
p AS (
  SELECT symbol, date, close, adj_close,
         lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close, lag(adj_close) OVER w AS prev_adj
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date NULLS FIRST)
),
r AS (SELECT *, close / NULLIF(prev_close, 0) AS close_ratio, adj_close / NULLIF(prev_adj, 0) AS adj_ratio FROM p)
SELECT symbol, prev_date, date, prev_close, close, close_ratio, adj_ratio,
       adj_ratio >= 1.8 OR adj_ratio <= 1 / 1.8 AS adj_jump
FROM r WHERE close_ratio >= 1.8 OR close_ratio <= 1 / 1.8"""

LISTINGS_SUBSET_SQL = "SELECT upper(symbol) AS symbol, security_name, etf AS is_etf FROM listings"

PARTITION_ROWS_SQL = f"""WITH {_INDICATORS}
SELECT symbol, count(*) AS rows FROM enriched GROUP BY symbol"""
