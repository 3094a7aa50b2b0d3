-- The sales collection after appending the inbox, retries stored once; appended marks the newcomers.
SELECT oid, id, product, quantity, price, date, customer_id, from_inbox AS appended FROM merged_sales
