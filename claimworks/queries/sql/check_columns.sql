-- with: cells
SELECT table_name, row_key, column_name, 'required' AS rule_name
FROM cells WHERE required AND cell IS NULL
UNION ALL
SELECT table_name, row_key, column_name, 'too_long' FROM cells WHERE length(cell) > max_length
UNION ALL
SELECT table_name, row_key, column_name, 'out_of_range'
FROM cells WHERE is_byte AND TRY_CAST(cell AS INTEGER) NOT BETWEEN 0 AND 255
UNION ALL
SELECT table_name, row_key, column_name, 'not_in_list'
FROM cells WHERE NOT list_contains(choices, cell)
