-- The sales that pass validation.
SELECT * FROM priced_sales WHERE is_valid
