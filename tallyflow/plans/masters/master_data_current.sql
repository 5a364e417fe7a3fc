SELECT dimension, code, label, category_code, group_code, city, country FROM master_records
