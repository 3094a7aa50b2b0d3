-- The stored sales plus each new inbox document once, with exact prices and amounts.
SELECT *,
       CAST(CASE WHEN isfinite(price) THEN CAST(price AS VARCHAR) END AS DECIMAL(27, 12)) AS exact_price,
       quantity * exact_price AS amount
FROM (SELECT *, false AS from_inbox FROM sale_docs
      UNION ALL
      SELECT DISTINCT *, true FROM sale_inbox WHERE oid NOT IN (SELECT oid FROM sale_docs))
