"""Named queries over a folder of stored tables, one function of (spark, folder) each."""
