-- Representative products with their raw names.
SELECT DISTINCT product_id, product_name FROM catalog_conformed WHERE is_rep
