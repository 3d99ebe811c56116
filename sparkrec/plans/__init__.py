"""End-to-end jobs.  Each public function takes ``(spark, data_dir)``, reads the input
tables it needs from ``data_dir`` and returns the result as a lazy DataFrame.  Jobs
that publish files take an optional output path and write there (a rerun replaces the
output)."""
