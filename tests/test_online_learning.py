"""The online learner against a plain loop, and learning from a stream that is cut and restarted."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from episcope.session import WORKSPACE_CONF
from episcope.streaming.labelled_stream import labelled_stream_learning


def test_a_cut_and_restarted_stream_gives_the_same_scores(spark, data_root, tmp_path):
    cases = spark.read.parquet(f"{data_root}/sf0.001/line_list.parquet").filter("serial <= 700").cache()
    results = {}
    for name, ends in {"whole": [700], "cut": [60, 430, 700]}.items():
        spark.conf.set(WORKSPACE_CONF, str(tmp_path / name / "work"))
        landing = tmp_path / name / "landing"
        landing.mkdir(parents=True)
        (landing / "states.parquet").symlink_to(f"{data_root}/sf0.001/states.parquet")
        try:
            for start, end in zip([0, *ends], ends):
                # The last case of a part comes again with the next one.
                part = cases.filter(F.col("serial").between(start, end)).coalesce(1)
                part.write.mode("append").parquet(f"{landing}/line_list.parquet")
                rows = labelled_stream_learning(spark, str(landing)).collect()
        finally:
            spark.conf.unset(WORKSPACE_CONF)
        results[name] = sorted(rows)
    whole, cut = results["whole"], results["cut"]
    assert len({r.serial for r in whole}) == len(whole) == len(cut) > 300
    for i, (a, b) in enumerate(zip(whole, cut)):
        assert (a.serial, a.version, a.label, a.predicted) == (b.serial, b.version, b.label, b.predicted)
        assert a.version == i // 100 and (a.margin is None) == (i < 100)
        assert a.margin == (b.margin if a.margin is None else pytest.approx(b.margin))
