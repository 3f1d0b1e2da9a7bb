-- One priced row per catalog key, first sheet row winning.
SELECT product_id, option, product_name, unit_price, margin_rate, seed_unit_cost, is_rep, row_no FROM catalog
