-- The five accounts sending most keyed lines per tenant, ties by account text.
WITH a AS (SELECT tenant, msg_key AS account, count(*) AS lines FROM tslog_lines
           WHERE msg_key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tenant ORDER BY lines DESC, account) AS INTEGER) AS rank,
             round(lines / sum(lines) OVER (PARTITION BY tenant), 6) AS share
      FROM a)
SELECT tenant, rank, account, lines, share FROM r WHERE rank <= 5
