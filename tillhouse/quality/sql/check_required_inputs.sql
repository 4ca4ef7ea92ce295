WITH
-- include: parsed_records
,
-- include: inputs
SELECT * FROM inputs
