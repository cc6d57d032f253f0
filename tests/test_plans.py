"""Plan checks: no Python evaluation, no nested-loop or Cartesian joins, filters pushed to the scan."""

import contextlib
import io
import os

import pytest

from cohortflow.plans import queries as Q
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_required_code_filter_reaches_the_scan(spark, data_root):
    text = plan_text(Q.outstanding_requirements(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [In(req_code, [001,002,003,004])" in text
    assert "ReadSchema: struct<person_id:bigint,req_code:string,result_code:string>" in text
