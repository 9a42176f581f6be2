"""scour: Spark jobs that clean raw line dumps into curated tables and reports.

The library reads tables of raw text lines (one row per line of a delivered file,
with its file name, byte offset and load time), turns them into typed records,
rejects what is malformed or incomplete with per-rule counts, normalizes values
(salary ranges, dates, percentages, skill tags) and builds grouped reports.

Layout:

* ``scour.functions``  column expressions (JSON objects, CSV fields, dates, numbers, tags)
* ``scour.sources``    line tables, record framing, delimited readers and writers
* ``scour.operators``  table-level operators (row filters, audits, group reports)
* ``scour.plans``      the posting, hotel, skill and benefit-roll jobs
* ``scour.streaming``  the same jobs run continuously over arriving lines
"""

__version__ = "0.1.0"
