WITH present AS (
  SELECT *, CASE WHEN NOT isnan(price_factor) THEN price_factor END AS factor FROM txns)
SELECT user_id, coalesce(product(factor), 1) AS price_factor_prod,
       coalesce(bool_or(is_promo), false) AS is_promo_any,
       coalesce(bool_and(is_promo), true) AS is_promo_all,
       coalesce(bool_or(units <> 0), false) AS units_any,
       coalesce(bool_and(units <> 0), true) AS units_all
FROM present
WHERE user_id IS NOT NULL
GROUP BY ALL
