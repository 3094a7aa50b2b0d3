-- Every sale with its exact price and amount, its day if the date is real, and whether it is valid.
SELECT *,
       CAST(CASE WHEN isfinite(price) THEN CAST(price AS VARCHAR) END AS DECIMAL(27, 12)) AS exact_price,
       quantity * exact_price AS amount,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN TRY_CAST(date AS DATE) END AS day,
       coalesce(product IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0 AND isfinite(price) AND price > 0,
            false) AS is_valid
FROM sale_docs
