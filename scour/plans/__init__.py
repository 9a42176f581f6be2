"""The jobs: each public function named after a report takes ``(spark, root)``,
where ``root`` is a folder holding one ``<table>.parquet`` per source table, and
returns the report as a DataFrame. The building blocks they compose take and
return DataFrames, so they also run on streams and on tables from anywhere else."""
