WITH lines AS (
  SELECT DISTINCT branch_id, 1 AS row_no, ['user_name', 'email', 'tier'] AS texts FROM app_users
  UNION ALL
  SELECT branch_id, 1 + row_number() OVER (PARTITION BY branch_id ORDER BY user_id),
         [user_name, email, tier]
  FROM app_users),
cells AS (
  SELECT 'users_' || branch_id || '.xlsx' AS file_name, row_no::INT AS row_no,
         unnest([1, 2, 3]) AS col_no, unnest([nullif(t, '') FOR t IN texts]) AS text_value
  FROM lines
  WHERE branch_id IS NOT NULL)
SELECT *, row_no = 1 AS bold, if(row_no = 1, 'FFFFFF', NULL) AS font_color,
       if(row_no = 1, '4472C4', NULL) AS fill_color, true AS centred, true AS thin_border,
       least(2 + max(length(text_value)) OVER (PARTITION BY file_name, col_no), 50)::INT AS width
FROM cells
