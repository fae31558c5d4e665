"""Routes, registry admission and canonical file names of uploads.

A route is (format, process, subprocess). The registry lists the admitted process and
subprocess pairs; it is a small dimension table, deduplicated before any join so repeated
registry rows never repeat requests, and Spark broadcasts it by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirline.functions import filenames as fn
from fhirline.functions.times import start_of
from fhirline.schemas import DEFAULT_PREFIX, HANDLED_ROUTES, UPLOAD_FORMATS

REASON_PATH = "path"
REASON_FORMAT = "format"
REASON_PROCESS = "process"
REASON_SUBPROCESS = "subprocess"


def _registry_flags(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add _process_known and _pair_known: exact matches against the registry."""
    processes = registry.select(F.col("process").alias("_rp")).where(F.col("_rp").isNotNull()).distinct() \
        .withColumn("_process_known", F.lit(True))
    pairs = registry.select(F.col("process").alias("_pp"), F.col("subprocess").alias("_ps")) \
        .where(F.col("_pp").isNotNull() & F.col("_ps").isNotNull()).distinct() \
        .withColumn("_pair_known", F.lit(True))
    out = df.join(processes, df["process"] == processes["_rp"], "left")
    out = out.join(pairs, (out["process"] == pairs["_pp"]) & (out["subprocess"] == pairs["_ps"]), "left")
    return out.withColumns({
        "_process_known": F.coalesce(F.col("_process_known"), F.lit(False)),
        "_pair_known": F.coalesce(F.col("_pair_known"), F.lit(False)),
    }).drop("_rp", "_pp", "_ps")


def admission(requests: DataFrame, registry: DataFrame, check_path: bool = True) -> DataFrame:
    """Add reject_reason: the first failed check ('path', 'format', 'process', 'subprocess')."""
    flagged = _registry_flags(requests, registry)
    checks = []
    if check_path:
        checks.append((F.coalesce(F.col("source_path") == "", F.lit(True)), REASON_PATH))
    checks += [
        (~F.coalesce(F.col("file_format").isin(UPLOAD_FORMATS), F.lit(False)), REASON_FORMAT),
        (~F.col("_process_known"), REASON_PROCESS),
        (~F.col("_pair_known"), REASON_SUBPROCESS),
    ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, name in checks[1:]:
        reason = reason.when(cond, F.lit(name))
    return flagged.withColumn("reject_reason", reason).drop("_process_known", "_pair_known")


def check_registry(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """(request_id, ok, reject_reason) by format, process and subprocess."""
    checked = admission(requests, registry, check_path=False)
    return checked.select("request_id", F.col("reject_reason").isNull().alias("ok"), "reject_reason")


def build_file_name(requests: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """(request_id, stem, file_name): the canonical name of each request's landed file."""
    stem = fn.file_stem(prefix, F.col("process"), F.col("subprocess"), F.col("requested_at"))
    return requests.select(
        "request_id", stem.alias("stem"),
        fn.canonical_file_name(stem, F.col("source_path"), F.col("file_format")).alias("file_name"),
    )


def parse_file_name(ledger: DataFrame) -> DataFrame:
    """Prefix, route parts, time, hash and format of each ledger file name."""
    p = fn.parse_file_name(F.col("file_name"))
    return ledger.select(
        "file_name", p["prefix"].alias("prefix"), p["process"].alias("process"),
        p["subprocess"].alias("subprocess"), fn.stamp_time(p["stamp"]).alias("file_time"),
        p["hash"].alias("hash"), p["file_format"].alias("file_format"),
    )


def handled_routes(spark) -> DataFrame:
    """The routes with a resource handler: a constant table of a few rows."""
    return spark.createDataFrame(HANDLED_ROUTES, "_hf string, _hp string, _hs string") \
        .withColumn("_supported", F.lit(True))


def route_files(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Route, landing directory, registration and handler support of each landed file."""
    fmt, process, subprocess = fn.parent_segments(F.col("path"), 3)
    files = landed.select("path", fmt.alias("file_format"), process.alias("process"),
                          subprocess.alias("subprocess"))
    flagged = _registry_flags(files, registry)
    routes = F.broadcast(handled_routes(landed.sparkSession))
    joined = flagged.join(
        routes,
        (flagged["file_format"] == routes["_hf"]) & (flagged["process"] == routes["_hp"])
        & (flagged["subprocess"] == routes["_hs"]),
        "left",
    )
    return joined.select(
        "path", "file_format", "process", "subprocess",
        F.concat_ws("/", "file_format", "process", "subprocess").alias("landing_dir"),
        F.col("_pair_known").alias("registered"),
        F.coalesce(F.col("_supported"), F.lit(False)).alias("supported"),
    )


def admitted_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Requests passing every upload check (non-empty path, format, registered pair)."""
    return admission(requests, registry, check_path=True).where(F.col("reject_reason").isNull())


def upload_name_collisions(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Admitted requests that share route and second, so names without a hash would collide."""
    admitted = admitted_requests(requests, registry)
    second = start_of("second", F.col("requested_at"))
    return (
        admitted.groupBy("file_format", "process", "subprocess", second.alias("second"))
        .agg(
            F.count(F.lit(1)).alias("requests"), F.count_distinct("source_path").alias("paths"),
            F.array_sort(F.collect_list("request_id")).alias("request_ids"),
        )
        .where(F.col("requests") >= 2)
    )


def hourly_upload_volume(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Requests per hour and route, and how many of them the registry admits."""
    checked = admission(requests, registry, check_path=True)
    hour = start_of("hour", F.col("requested_at"))
    return checked.groupBy(hour.alias("hour"), "process", "subprocess").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reject_reason").isNull()).alias("admitted"),
    )
