-- uses: fct_order_build
SELECT * FROM fct_order_build
