"""Jobs over one data folder: each function takes (spark, folder, **params)
and returns the DataFrame the job produces."""
