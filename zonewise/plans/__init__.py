"""Jobs: each function reads the tables of a data folder, runs operators and
returns a DataFrame (after writing its report where the job produces one)."""
