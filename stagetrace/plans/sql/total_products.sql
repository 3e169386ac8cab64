SELECT count(*) AS products FROM product_summary
