"""What strict runs of the cleaning jobs would stop at."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scour.operators.strict import count_lines
from scour.plans import hotels, postings, results
from scour.sources.lines import read_table


def strict_run_check(spark: SparkSession, root: str) -> DataFrame:
    """Per job with a ``strict`` switch: the lines at which a strict run stops, and whether it would."""
    dump, feed, exports = (read_table(spark, root, m.TABLE) for m in (postings, results, hotels))
    return reduce(DataFrame.unionAll, [
        count_lines(results.malformed_results(feed), "postings_flatten"),
        count_lines(postings.unsalaried_lines(dump), "postings_salary"),
        count_lines(hotels.uncounted_room_lines(exports), "city_capacity"),
        count_lines(hotels.unrated_lines(exports), "province_rejection_rate"),
    ])
