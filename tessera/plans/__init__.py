"""Named jobs: each function takes (spark, tables_dir) and returns the result
DataFrame of one report or table, built from the operators."""
