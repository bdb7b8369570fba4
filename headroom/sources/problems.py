"""Placement problems: nested problem rows to slot and demand tables, and back.

A problem row holds its computers and processes as arrays of structs. Slots
and demands carry ``pool`` (the problem's file name): processes may move only
among the slots of their own pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPUTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cpu_power", T.LongType()),
    T.StructField("memory", T.LongType()),
    T.StructField("network_bandwidth", T.LongType()),
    T.StructField("cost", T.LongType()),
])
PROCESS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("required_cpu_power", T.LongType()),
    T.StructField("required_memory", T.LongType()),
    T.StructField("required_network_bandwidth", T.LongType()),
    T.StructField("computer_id", T.LongType()),
])
PROBLEM_SCHEMA = T.StructType([
    T.StructField("problem_file", T.StringType()),
    T.StructField("problem_id", T.LongType()),
    T.StructField("computer_list", T.ArrayType(COMPUTER)),
    T.StructField("process_list", T.ArrayType(PROCESS)),
])

SLOT_COLUMNS = ["pool", "slot_id", "cpu", "ram", "disk", "cost"]
DEMAND_COLUMNS = ["pool", "process_id", "cpu", "ram", "disk", "home_slot_id", "slot_id"]


def read_problems(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Problem rows with an explicit schema (no inference: a one-element list stays a list)."""
    return spark.read.schema(PROBLEM_SCHEMA).format(fmt).load(path)


def problem_slots(problems: DataFrame) -> DataFrame:
    """One slot per computer; the bandwidth field is the third resource (disk)."""
    return problems.select("problem_file", F.inline("computer_list")).select(
        F.col("problem_file").alias("pool"),
        F.col("id").alias("slot_id"),
        F.col("cpu_power").alias("cpu"),
        F.col("memory").alias("ram"),
        F.col("network_bandwidth").alias("disk"),
        "cost",
    )


def problem_demands(problems: DataFrame) -> DataFrame:
    """One demand per process; a computer id naming no computer of the problem means unplaced.

    The check against the problem's own computer ids is an array expression on
    the problem row, so it needs no join.
    """
    ids = F.transform("computer_list", lambda c: c["id"])
    rows = problems.select("problem_file", ids.alias("_ids"), F.inline("process_list"))
    home = F.when(F.array_contains("_ids", F.col("computer_id")), F.col("computer_id"))
    return rows.select(
        F.col("problem_file").alias("pool"),
        F.col("id").alias("process_id"),
        F.col("required_cpu_power").alias("cpu"),
        F.col("required_memory").alias("ram"),
        F.col("required_network_bandwidth").alias("disk"),
        home.alias("home_slot_id"),
        home.alias("slot_id"),
    )


def export_problems(slots: DataFrame, demands: DataFrame) -> DataFrame:
    """Nested problem rows again, lists sorted by id; the inverse of the two flatteners."""
    comp = slots.groupBy("pool").agg(F.sort_array(F.collect_list(F.struct(
        F.col("slot_id").alias("id"), F.col("cpu").alias("cpu_power"), F.col("ram").alias("memory"),
        F.col("disk").alias("network_bandwidth"), F.col("cost").alias("cost"),
    ))).alias("computer_list"))
    proc = demands.groupBy("pool").agg(F.sort_array(F.collect_list(F.struct(
        F.col("process_id").alias("id"), F.col("cpu").alias("required_cpu_power"),
        F.col("ram").alias("required_memory"), F.col("disk").alias("required_network_bandwidth"),
        F.col("slot_id").alias("computer_id"),
    ))).alias("process_list"))
    empty_c = F.array().cast(T.ArrayType(COMPUTER))
    empty_p = F.array().cast(T.ArrayType(PROCESS))
    return comp.join(proc, "pool", "full").select(
        F.col("pool").alias("problem_file"),
        F.lit(0).cast("bigint").alias("problem_id"),
        F.coalesce("computer_list", empty_c).alias("computer_list"),
        F.coalesce("process_list", empty_p).alias("process_list"),
    )


def with_placement(problems: DataFrame, placed: DataFrame) -> DataFrame:
    """Problem rows whose processes stand where ``placed`` (pool, process_id, slot_id) puts them."""
    places = placed.groupBy(F.col("pool").alias("problem_file")).agg(
        F.map_from_entries(F.collect_list(F.struct("process_id", "slot_id"))).alias("places"))
    return problems.join(places, "problem_file", "left").withColumn("process_list", F.expr(
        "transform(process_list, p -> named_struct('id', p.id, 'required_cpu_power', p.required_cpu_power, "
        "'required_memory', p.required_memory, 'required_network_bandwidth', p.required_network_bandwidth, "
        "'computer_id', try_element_at(places, p.id)))")).drop("places")


def write_problems(problems: DataFrame, path: str) -> None:
    """One problem file per pool (a folder per problem_file), in the nested layout; replaces all earlier ones."""
    (problems.repartition("problem_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("problem_file").parquet(path))


# XML problem files: element names with the fields that they stand for. Every element
# with content carries an ``id`` attribute, unique in its file, that others refer to.
XML_ROOT = "CloudBalance"
XML_COMPUTER = {"id": "id", "cpuPower": "cpu_power", "memory": "memory", "networkBandwidth": "network_bandwidth", "cost": "cost"}
XML_PROCESS = {"id": "id", "requiredCpuPower": "required_cpu_power", "requiredMemory": "required_memory",
               "requiredNetworkBandwidth": "required_network_bandwidth"}
XML_SCHEMA = (
    "id long, computerList struct<CloudComputer: array<struct<_id: string, {}>>>, "
    "processList struct<CloudProcess: array<struct<{}, computer: struct<_reference: string>>>>").format(
    *(", ".join(f"{name}: long" for name in names) for names in (XML_COMPUTER, XML_PROCESS)))


def problems_to_xml(problems: DataFrame) -> DataFrame:
    """The text of each problem's XML file: problem_file, xml. Null numbers leave no element."""
    def fields(names: dict[str, str], row: str) -> str:
        return ", ".join(f"'{name}', {row}.{field}" for name, field in names.items())

    place = "array_position(transform(computer_list, c -> c.id), p.computer_id)"
    computers = f"transform(computer_list, (c, i) -> named_struct('_id', i + 3, {fields(XML_COMPUTER, 'c')}))"
    processes = (f"transform(process_list, (p, i) -> named_struct('_id', i + size(computer_list) + 4, {fields(XML_PROCESS, 'p')}, "
                 f"'computer', IF({place} > 0, named_struct('_reference', {place} + 2), NULL)))")
    return problems.selectExpr(
        "problem_file", f"to_xml(named_struct('_id', 1, 'id', problem_id, "
        f"'computerList', named_struct('_id', 2, 'CloudComputer', {computers}), "
        f"'processList', named_struct('_id', size(computer_list) + 3, 'CloudProcess', {processes})), "
        f"map('rowTag', '{XML_ROOT}')) AS xml")


def write_xml_problems(problems: DataFrame, path: str) -> None:
    """One XML file per problem, in a folder of its name; replaces all earlier ones."""
    (problems_to_xml(problems).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("problem_file").text(path))


def read_xml_problems(spark: SparkSession, path: str) -> DataFrame:
    """Problem rows from a folder of XML files.

    References between elements are resolved inside each file. ``problem_file`` is
    the name that ``write_xml_problems`` stored, else the file's own path.
    """
    files = spark.read.format("xml").option("rowTag", XML_ROOT).schema(XML_SCHEMA).load(path)
    name = "problem_file" if "problem_file" in files.columns else "_metadata.file_path"

    def fields(names: dict[str, str], row: str) -> str:
        return ", ".join(f"'{field}', {row}.{name}" for name, field in names.items())

    return files.selectExpr(
        f"CAST({name} AS STRING) AS problem_file", "id AS problem_id",
        "coalesce(computerList.CloudComputer, array()) AS cs", "coalesce(processList.CloudProcess, array()) AS ps",
    ).selectExpr(
        "problem_file", "problem_id", f"transform(cs, c -> named_struct({fields(XML_COMPUTER, 'c')})) AS computer_list",
        f"transform(ps, p -> named_struct({fields(XML_PROCESS, 'p')}, 'computer_id', "
        "get(cs, int(array_position(transform(cs, c -> c._id), p.computer._reference)) - 1).id)) AS process_list")


def read_xml_texts(spark: SparkSession, path: str) -> DataFrame:
    """The files of ``write_xml_problems`` as text: problem_file, xml."""
    return spark.read.text(path, wholetext=True).selectExpr("CAST(problem_file AS STRING) AS problem_file", "value AS xml")
