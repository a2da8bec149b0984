"""Jobs and reports.  Every public function here takes ``(spark, tables_dir)``,
reads the named Parquet tables under ``tables_dir`` and returns a DataFrame;
jobs that publish tables write them under a fresh run folder in the session's
shared checkpoint folder and return what they wrote, read back."""
