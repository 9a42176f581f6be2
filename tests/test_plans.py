"""Physical plans: no Python in the batch jobs, one exchange to take lines once,
parses evaluated once, filters reaching the scan's columns only."""

import os

import pytest

from scour.plans import hotels, posting_reports, postings, results, skills


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


ROW_JOBS = [postings.postings_curated, postings.postings_clean, results.postings_flatten,
            hotels.hotels_drop_sparse, hotels.hotel_export_parse]
ALL_BATCH = ROW_JOBS + [postings.postings_curated_audit, hotels.city_capacity_ranking, hotels.province_rejection_rate,
                        hotels.hotel_current_snapshot, skills.skill_frequency, posting_reports.postings_per_city,
                        posting_reports.salary_midpoint_by_skill, skills.skill_top_k_approx]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", ALL_BATCH, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, folder, job):
    p = plan(job(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


@pytest.mark.parametrize("job", ROW_JOBS, ids=lambda j: j.__name__)
def test_one_hash_exchange_for_row_jobs(spark, folder, job):
    p = plan(job(spark, folder))
    assert p.count("Exchange hashpartitioning") == 1


def test_each_line_parsed_once(spark, folder):
    p = plan(postings.postings_curated(spark, folder))
    assert p.count("from_json") == 3  # object, detail as text, detail text as object


def test_scan_reads_only_needed_columns(spark, folder):
    p = plan(hotels.city_capacity(spark, folder))
    assert "ReadSchema: struct<file_name:string,byte_offset:bigint,line:string>" in p
