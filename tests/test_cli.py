"""The command line writes a job's result and refuses unknown jobs."""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.__main__ import main


def test_report_writes_the_job_result(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    main(["report", "monthly_revenue", "--source", folder, "--output", f"{workdir}/monthly"])
    written = spark.read.parquet(f"{workdir}/monthly")
    expected = jobs.monthly_revenue(spark, folder)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_unknown_job(data_dir, workdir):
    with pytest.raises(SystemExit):
        main(["report", "warehouse", "--source", f"{data_dir}/sf0.001", "--output", f"{workdir}/x"])
