-- Keep the key figures current while both sales and customers arrive.
SELECT * FROM key_figures
