SELECT child_table, child_column, key_value, row_count FROM dangling_ids
