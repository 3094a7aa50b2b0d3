-- The dashboard's key figures: sales, customers, total revenue and the top product.
SELECT * FROM key_figures
