"""Reference SQL (DuckDB dialect) for the market analysis, over the raw tables as views; used as test oracles."""

from __future__ import annotations

from ..reference_sql import CONSOLIDATED_BARS, TYPED_BARS

# Merged bars with the daily return of the adjusted close.
_RETURNS = f"""{CONSOLIDATED_BARS},
returns AS (
  SELECT symbol, date, adj_close,
         CASE WHEN lag(adj_close) OVER w <> 0 THEN adj_close / lag(adj_close) OVER w - 1 END AS r
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date NULLS FIRST)
),
usable AS (SELECT * FROM returns WHERE date IS NOT NULL AND r > -1)"""

MONTHLY_BARS_SQL = f"""
WITH {CONSOLIDATED_BARS}
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS period_start,
       arg_min(open, date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (close IS NOT NULL) AS close,
       arg_max(adj_close, date) FILTER (adj_close IS NOT NULL) AS adj_close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM bars WHERE date IS NOT NULL GROUP BY ALL"""

EXCHANGE_INDEX_SQL = f"""
WITH {_RETURNS},
member AS (SELECT DISTINCT upper(symbol) AS symbol, listing_exchange FROM listings),
daily AS (
  SELECT m.listing_exchange, u.date, count(*) AS symbols, count(*) FILTER (r > 0) AS advancers,
         count(*) FILTER (r < 0) AS decliners, avg(r) AS avg_return
  FROM usable u LEFT JOIN member m ON m.symbol = u.symbol GROUP BY ALL
)
SELECT *, 100 * product(1 + avg_return) OVER (PARTITION BY listing_exchange ORDER BY date) AS index_level FROM daily"""

RISK_REPORT_SQL = f"""
WITH {_RETURNS},
price AS (
  SELECT symbol, date, adj_close, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS high
  FROM returns WHERE date IS NOT NULL AND adj_close > 0
),
worst AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date,
         arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS total_return, min(adj_close / high - 1) AS max_drawdown
  FROM price GROUP BY symbol
),
trough AS (
  SELECT w.*, (SELECT min(date) FROM price p WHERE p.symbol = w.symbol AND p.adj_close / p.high - 1 = w.max_drawdown) AS trough_date
  FROM worst w
),
shared AS (
  SELECT u.symbol, count(*) AS common_days,
         CASE WHEN min(b.r) < max(b.r) THEN regr_slope(u.r, b.r) END AS beta
  FROM usable u JOIN usable b ON b.symbol = 'ZQIX' AND b.date = u.date GROUP BY u.symbol
)
SELECT t.symbol, first_date, last_date, total_return, max_drawdown,
       (SELECT min(p.date) FROM price p WHERE p.symbol = t.symbol AND p.date <= t.trough_date AND p.adj_close =
          (SELECT max(q.adj_close) FROM price q WHERE q.symbol = t.symbol AND q.date <= t.trough_date)) AS peak_date,
       trough_date, coalesce(common_days, 0) AS common_days, beta
FROM trough t LEFT JOIN shared s ON s.symbol = t.symbol"""

CORRELATED_PEERS_SQL = f"""
WITH {_RETURNS},
pair AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS common_days
  FROM usable a JOIN usable b ON a.date = b.date AND a.symbol <> b.symbol GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, correlation, common_days
FROM pair QUALIFY rank <= 5"""

CROSSOVER_TRADES_SQL = f"""
WITH {CONSOLIDATED_BARS},
averages AS (
  SELECT symbol, date, adj_close, row_number() OVER w AS n,
         avg(adj_close) OVER (w ROWS 19 PRECEDING) AS fast, avg(adj_close) OVER (w ROWS 49 PRECEDING) AS slow
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date NULLS FIRST)
),
tradable AS (
  SELECT *, coalesce(fast - slow > 1e-9 * abs(slow), false) AS up,
         lead(date) OVER w AS next_date, lead(adj_close) OVER w AS next_price,
         row_number() OVER w - row_number() OVER (PARTITION BY symbol, coalesce(fast - slow > 1e-9 * abs(slow), false) ORDER BY date) AS run
  FROM averages WHERE n >= 50 AND date IS NOT NULL AND adj_close > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, min(date) AS entry_date, arg_max_null(next_date, date) AS exit_date,
       arg_min(adj_close, date) AS entry_price, arg_max_null(next_price, date) AS exit_price, count(*) AS bars_held,
       arg_max_null(next_price, date) / arg_min(adj_close, date) - 1 AS trade_return
FROM tradable WHERE up GROUP BY symbol, run"""

BAR_VERSIONS_SQL = f"""
WITH {TYPED_BARS},
delivered AS (
  SELECT i.*, d.drop_date FROM ingest i JOIN deliveries d ON d.drop_id = i.drop_id
  QUALIFY row_number() OVER (PARTITION BY i.symbol, i.date, i.drop_id ORDER BY i.file_name DESC, i.line_no DESC) = 1
),
started AS (
  SELECT *, row(open, high, low, close, adj_close, volume) AS v FROM delivered
  WINDOW w AS (PARTITION BY symbol, date ORDER BY drop_date, drop_id)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT symbol, date, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, adj_close, volume,
       drop_id AS from_drop_id, lead(drop_id) OVER w AS to_drop_id
FROM started WINDOW w AS (PARTITION BY symbol, date ORDER BY drop_date, drop_id)"""
