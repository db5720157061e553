"""Tables of landed JSON lines whose columns and types grow from load to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.operators.parts import PartedTables, part_of, parts_hit
from stagewise.plans.common import Funnel
from stagewise.plans.landing import SNAPSHOTS, declared, is_object, joint_type, value_kind
from stagewise.session import run_dir, work_dir


def found_shapes(lines: DataFrame) -> DataFrame:
    """(collection, column_name, kind, shape, first): the first line and value of each shape that a column's values take.

    ``lines`` has collection, line_id and fields (map<string,variant>). A column
    has few shapes, and those of several loads merge in any order.
    """
    values = lines.select("collection", "line_id", F.explode("fields").alias("column_name", "v")).withColumn("kind", value_kind(F.col("v")))
    shape = F.when(F.col("kind").isin("struct", "array"), F.schema_of_variant("v")).otherwise(F.col("kind"))
    return merged_shapes(values.where("kind IS NOT NULL").select(
        "collection", "column_name", "kind", shape.alias("shape"), F.struct("line_id", F.to_json("v").alias("value")).alias("first")))


def merged_shapes(shapes: DataFrame) -> DataFrame:
    return shapes.groupBy("collection", "column_name", "kind", "shape").agg(F.min("first").alias("first"))


def type_changes(shapes: DataFrame) -> DataFrame:
    """The line behind each change of a column's type, if lines came by line_id; the first value is a change from null."""
    kinds = shapes.groupBy("collection", "column_name", "kind").agg(F.min("first.line_id").alias("line_id"))
    by_line = Window.partitionBy("collection", "column_name").orderBy("line_id")
    steps = kinds.withColumn("new_type", joint_type(F.collect_set("kind").over(by_line))).withColumn(
        "old_type", F.lag("new_type").over(by_line))
    return steps.where(~F.col("old_type").eqNullSafe(F.col("new_type"))).select(
        "collection", "column_name", "line_id", "old_type", "new_type")


class GrowingTables:
    """One table per collection that holds every different line ever loaded, typed by all of them.

    A load whose lines fit the columns known so far only adds rows. One that
    brings a column or widens a type reads the stored lines of that collection
    anew, so a time that turns into text keeps the form in which it landed. Any split or order of the
    lines gives the same tables, and a load that stops changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, parts: int = 64):
        work_dir(spark)
        self.store, self.count = PartedTables(spark, folder), parts

    def table(self, name: str) -> DataFrame:
        return self.store.read(name).select("record.*")

    def shapes(self) -> DataFrame:
        return self.store.read("shapes")

    def load(self, lines: DataFrame) -> None:
        """Takes rows of (line_id, collection, line); lines that are not one JSON object go to ``unreadable``."""
        lines = lines.select("line_id", "collection", "line").withColumn(
            "fields", F.when(is_object(), F.from_json("line", "map<string,variant>")))
        self._add("unreadable", lines.where("fields IS NULL").drop("fields"), "line_id")
        good = lines.where("fields IS NOT NULL")
        shapes = found_shapes(good)
        if "shapes" in self.store.schemas:
            shapes = merged_shapes(shapes.unionByName(self.shapes()))
        self.store.replace("shapes", shapes, F.lit(0))
        columns = self.shapes().groupBy("collection", "column_name").agg(
            joint_type(F.collect_set("kind")).alias("column_type"),
            F.schema_of_variant_agg(F.when(F.col("kind").isin("struct", "array"), F.parse_json("first.value"))).alias("detail"))
        schemas: dict[str, list[str]] = {}
        for r in columns.orderBy("collection", "column_name").collect():  # one row per column
            schemas.setdefault(r.collection, []).append(declared(r.column_name, r.column_type, r.detail))
        for name, fields in schemas.items():
            schema, rows = ", ".join(fields), good.where(F.col("collection") == name).select("line").distinct()
            if self.store.notes.get(name) == schema:
                self._add(name, rows.withColumn("record", F.from_json("line", schema)), "line")
                continue
            if name in self.store.schemas:
                rows = rows.unionByName(self.store.read(name).select("line")).distinct()
            self.store.replace(name, rows.withColumn("record", F.from_json("line", schema)), part_of("line", self.count))
            self.store.notes[name] = schema
        self.store.commit()

    def _add(self, name: str, rows: DataFrame, key: str) -> None:
        """Adds the rows whose key is not stored yet."""
        rows = rows.dropDuplicates([key]).checkpoint()
        if name in self.store.schemas:
            rows = rows.join(self.store.read(name, parts_hit(rows, key, self.count)).select(key), key, "left_anti").select(*rows.columns)
        self.store.add(name, rows, part_of(key, self.count))


def growing_tables_load(spark: SparkSession, base: str, loads: int = 2, folder: str | None = None) -> DataFrame:
    """Loads the landed jobs, candidates and activities in several loads and returns every change of a column's type."""
    tables = GrowingTables(spark, folder or run_dir(spark, "growing_tables"))
    lines = Funnel(spark, base).read("landed_lines").where(F.col("collection").isin(*SNAPSHOTS))
    last = lines.agg(F.max("line_id")).first()[0] or 0
    for i in range(loads):
        tables.load(lines.where(F.least(F.floor(F.col("line_id") * loads / (last + 1)), F.lit(loads - 1)) == i))
    return type_changes(tables.shapes())
