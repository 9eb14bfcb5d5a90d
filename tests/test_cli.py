"""The command line runs the layer jobs and refuses to write into an existing folder."""

from __future__ import annotations

import os

import pytest

from campusflow.__main__ import main
from tests.test_golden import raw_frames


def test_cli_full_run_build_and_export(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for name, df in raw_frames(spark).items():
        df.write.parquet(os.path.join(landing, f"{name}_raw.parquet"))
    lake = os.path.join(scratch_dir, "lake")
    main(["--warehouse", lake, "--prefix", "cli_", "all", "--landing", landing])
    main(["--warehouse", lake, "--prefix", "cli_", "gold", "--family", "perf"])
    out = os.path.join(scratch_dir, "exports")
    main(["--warehouse", lake, "--prefix", "cli_", "export", "--list", "perf", "--out", out])
    with open(os.path.join(out, "top5_courses_by_revenue.csv"), encoding="utf-8") as fh:
        assert fh.read().splitlines() == [
            "course_id,course_title,total_revenue", "100,SQL,97.00", "103,Go,30.00", "101,SQL,25.00"]
    target = os.path.join(scratch_dir, "report")
    main(["report", "report_revenue_by_country", "--landing", landing, "--out", target])
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("IN", 75), ("Unknown", 30)]
    with pytest.raises(Exception):
        main(["report", "report_revenue_by_country", "--landing", landing, "--out", target])
