"""Jobs: operators wired to tables, files and output folders."""
