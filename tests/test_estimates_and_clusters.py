"""Estimates within their stated error, and duplicate clusters, checked against exact answers."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fhirline import jobs
from fhirline.operators.clusters import org_duplicate_clusters
from fhirline.operators.ledger import good_updates
from fhirline.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip("tables missing")
    return path


def staged_rows(folder):
    return pq.read_table(os.path.join(folder, "staged_resources.parquet")).to_pylist()


def test_distinct_identifiers_within_five_percent(spark, folder):
    exact = {}
    for r in staged_rows(folder):
        for i in r["identifier"] or []:
            system = i["system"] if i else None
            values = exact.setdefault(system, set())
            if i and i["value"] is not None:
                values.add(i["value"])
    got = {r.system: r.distinct_values for r in jobs.approx_distinct_identifiers(spark, folder).collect()}
    assert set(got) == set(exact)
    for system, values in exact.items():
        assert abs(got[system] - len(values)) <= 0.05 * len(values), system


def test_file_size_quantiles_within_one_percent_of_rank(spark, folder):
    counts = {}
    for r in staged_rows(folder):
        counts[r["file_name"]] = counts.get(r["file_name"], 0) + 1
    ordered = sorted(counts.values())
    n = len(ordered)
    row = jobs.approx_file_size_quantiles(spark, folder).first()
    assert row.files == n
    for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
        assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= max(1, 0.01 * n)


def test_daily_active_files_close_to_exact(spark, folder):
    hourly = jobs.stream_status_counts(spark, folder)
    per_day = hourly.groupBy(F.to_date("window_start").alias("day")).agg(F.sum("updates").alias("updates"))
    exact_updates = {r.day: r.updates for r in per_day.collect()}
    got = {r.day: (r.files, r.updates) for r in jobs.approx_daily_active_files(spark, folder).collect()}
    assert {d: u for d, (_, u) in got.items()} == exact_updates
    feed = good_updates(read_table(spark, folder, "status_updates"))
    exact_files = {r.day: r.files for r in feed.groupBy(F.to_date("emitted_at").alias("day"))
                   .agg(F.count_distinct("file_name").alias("files")).collect()}
    for day, files in exact_files.items():
        assert abs(got[day][0] - files) <= 0.05 * files


def test_top_names_exact_counts(spark, folder):
    counts = {}
    for r in staged_rows(folder):
        if r["name"] is not None:
            counts[r["name"]] = counts.get(r["name"], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.name, r.rows) for r in jobs.approx_top_org_names(spark, folder).collect()]
    assert sorted(got) == sorted(top)


def test_clusters_follow_links_through_other_ids(spark):
    # Made-up identifier claims: a-b share s1, b-c share s2, d alone, e-f share s3 with a hot value.
    claims = [("s", "1", "a"), ("s", "1", "b"), ("s", "2", "b"), ("s", "2", "c"), ("s", "9", "d"),
              ("s", "3", "e"), ("s", "3", "f")] + [("s", "3", f"h{i:03d}") for i in range(200)]
    pairs = spark.createDataFrame(claims, "system string, value string, id string")
    got = {r.id: (r.cluster, r.size) for r in org_duplicate_clusters(pairs).collect()}
    assert got["a"] == got["b"] == got["c"] == ("a", 3)
    assert "d" not in got
    assert got["e"] == got["f"] == got["h000"] == ("e", 202)


def test_consecutive_pairs_span_partitions(spark):
    from fhirline.operators.sequences import consecutive_pairs

    # Made-up sequences: one hot group of 500 steps and a few small ones.
    rows = [("hot", i, f"s{i % 3}") for i in range(500)] + [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")]
    df = spark.createDataFrame(rows, "g string, t int, v string")
    got = sorted(map(tuple, consecutive_pairs(df, "g", ["t"], "v", partitions=7).collect()))
    expected = sorted([("hot", f"s{i % 3}", f"s{(i + 1) % 3}") for i in range(499)] + [("a", "x", "y")])
    assert got == expected


def test_sequence_numbers_span_partitions(spark):
    from fhirline.operators.sequences import sequence_numbers

    # Made-up groups: one hot group of 400 rows and two small ones.
    rows = [("hot", i) for i in range(400)] + [("a", 5), ("a", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, t int")
    got = sorted((r.g, r.t, r.seq) for r in sequence_numbers(df, "g", ["t"], partitions=6).collect())
    expected = sorted([("hot", i, i + 1) for i in range(400)] + [("a", 1, 1), ("a", 5, 2), ("b", 2, 1)])
    assert got == expected


def test_clusters_collapse_long_chains(spark):
    # Made-up chain: id c{i} shares identifier value {i} with c{i+1}, 60 ids in one component.
    claims = [("s", str(i), f"c{i:02d}") for i in range(59)] + [("s", str(i), f"c{i + 1:02d}") for i in range(59)]
    pairs = spark.createDataFrame(claims, "system string, value string, id string")
    got = {r.id: (r.cluster, r.size) for r in org_duplicate_clusters(pairs).collect()}
    assert got == {f"c{i:02d}": ("c00", 60) for i in range(60)}


def test_sequences_with_more_partitions_than_rows(spark):
    from fhirline.operators.sequences import consecutive_pairs, sequence_numbers

    # Made-up rows: fewer rows than partitions, so some range partitions stay empty.
    df = spark.createDataFrame([("g", 3, "c"), ("g", 1, "a"), ("g", 2, "b"), ("h", 1, "x")], "g string, t int, v string")
    pairs = sorted(map(tuple, consecutive_pairs(df, "g", ["t"], "v", partitions=20).collect()))
    assert pairs == [("g", "a", "b"), ("g", "b", "c")]
    seq = sorted((r.g, r.t, r.seq) for r in sequence_numbers(df, "g", ["t"], partitions=20).collect())
    assert seq == [("g", 1, 1), ("g", 2, 2), ("g", 3, 3), ("h", 1, 1)]


def test_clusters_are_the_same_in_one_partition_and_in_many(spark, monkeypatch):
    pairs = spark.createDataFrame([("s", str(i // 2 + j), f"c{i:02d}") for i in range(0, 40, 3) for j in (0, 2)], "system string, value string, id string")
    small = org_duplicate_clusters(pairs)
    assert small.rdd.getNumPartitions() == 1
    monkeypatch.setattr("fhirline.operators.clusters.SMALL_GRAPH", 0)
    assert sorted(org_duplicate_clusters(pairs).collect()) == sorted(small.collect())
