-- Tracked products in list order, unchanged.
SELECT position, product FROM eol_products
