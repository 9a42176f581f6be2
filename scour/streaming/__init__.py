"""The cleaning and reporting jobs run continuously over arriving line files.

A stream reads line tables (the same five columns as the batch jobs) as Parquet
files arrive in a folder, oldest first. Each job:

* drops repeated ``(file_name, byte_offset)`` lines across micro-batches, keeping
  the keys in Spark's state store for good, so files may come again any time;
* runs the batch job's own building blocks on every micro-batch;
* writes each micro-batch idempotently: appended rows go to a folder named after
  the micro-batch id, and running totals go to a new version of a merged table;
  each try of a micro-batch writes a fresh folder and readers take one complete
  try per micro-batch, so a replay after a restart neither loses nor repeats rows
  and nothing is ever overwritten or removed.

Progress lives in the checkpoint folder; stopping a job anywhere and starting it
again with the same checkpoint neither loses nor repeats a line.
"""
