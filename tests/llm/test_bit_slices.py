"""Arrays merged from slices reach the driver whole, and in one job."""

import zlib

import numpy as np

from fhirline.llm import bit_slices


def test_slices_are_brought_by_one_job(spark):
    whole = np.arange(64, dtype=np.int64)
    rows = [(i, bytearray(zlib.compress(part.tobytes()))) for i, part in enumerate(np.split(whole, 16))]
    parts = spark.createDataFrame(rows, bit_slices.SCHEMA).repartition(16)
    sc = spark.sparkContext
    sc.setJobGroup("slices", "one job for all partitions")
    try:
        assert (bit_slices.joined(parts, "int64", 16, 4) == whole).all()
        assert len(sc.statusTracker().getJobIdsForGroup("slices")) <= 2  # the shuffle and the result
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
