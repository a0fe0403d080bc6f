"""Inputs that look almost right: times, seed lines, names and shared folders. All are made up."""

from types import SimpleNamespace

import pytest

from larder.functions import title_case
from larder.functions.casts import try_utc_instant
from larder.session import shared_folder


def test_only_whole_times_are_read(spark):
    good = ["2025-02-03", "2025-02-03 04:05:06", "2025-02-03T04:05:06.123456Z", "2025-02-03 04:05:06+00:00"]
    bad = ["12:30", "2025", "2025-02", "03/02/2025 10:00", ""]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", try_utc_instant("t").alias("at")).collect()
    assert {r.t for r in rows if r["at"] is not None} == set(good)


def test_title_case_maps_each_character_alone(spark):
    names = [("\u039f\u0394\u039f\u03a3",), ("\u03bf\u03b4\u03bf\u03c3",), ("A\u0130B",)]
    titles = [r[0] for r in spark.createDataFrame(names, "n string").select(title_case("n")).collect()]
    assert titles == ["\u039f\u03b4\u03bf\u03c3", "\u039f\u03b4\u03bf\u03c3", "Aib"]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
