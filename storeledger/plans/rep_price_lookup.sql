-- Representative price per product.
SELECT product_id, rep_price, rep_row_no FROM rep_prices
