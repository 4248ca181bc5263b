WITH present AS (
  SELECT *, CASE WHEN NOT isnan(price_factor) THEN price_factor END AS factor FROM txns),
cells AS (
  SELECT txn_id,
         unnest(['channel', 'units', 'amount', 'price_factor', 'is_promo', '单价增长率']) AS name,
         unnest([NULL, '#,##0', '#,##0.00', '#,##0.00', NULL, '0.00%']) AS code,
         unnest([NULL, units::DOUBLE, amount::DOUBLE, factor, NULL, factor - 1]) AS number_value
  FROM present)
SELECT txn_id, name AS column_name, if(number_value IS NULL, NULL, code) AS number_format,
       number_value
FROM cells
