-- One copy of every distinct whole row.
SELECT DISTINCT * FROM order_lines_raw
