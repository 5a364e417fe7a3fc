-- Every master record with its parent, if that is not empty and is a record of the same dimension.
SELECT r.dimension, r.code, p.code AS parent
FROM master_records r
LEFT JOIN master_records p ON p.dimension = r.dimension AND p.code = nullif(r.parent_code, '')
