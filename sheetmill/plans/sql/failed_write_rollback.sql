WITH marked AS (
  SELECT amount, coalesce(status = 'success', false) AND amount IS NOT NULL AS settled FROM txns),
second AS (SELECT NOT EXISTS (FROM txns WHERE amount IS NULL) AS commits),
loaded AS (SELECT amount, settled FROM marked, second WHERE settled OR commits)
SELECT 1 AS statement_no, 'committed' AS outcome, count(*) AS affected_rows,
       count(*) AS rows_after, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_after
FROM marked
WHERE settled
UNION ALL
SELECT 2, if((FROM second), 'committed', 'rolled_back'), count(*) FILTER (NOT settled), count(*),
       coalesce(sum(amount), 0)::DECIMAL(28,2)
FROM loaded
UNION ALL
SELECT 3, 'committed', count(*) FILTER (amount < 0), count(*) FILTER (amount >= 0),
       coalesce(sum(amount) FILTER (amount >= 0), 0)::DECIMAL(28,2)
FROM loaded
