WITH
-- include: dimension_keys
SELECT *, NULL::VARCHAR AS store_name, NULL::VARCHAR AS city, NULL::BOOLEAN AS is_active FROM store_keys
