"""Table-level jobs and reports of the mart, each a function of (spark, source folder)."""
