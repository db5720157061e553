"""SQL functions give what the column functions give, without a Python step."""

from pyspark.sql import functions as F

from stagewise.functions import funnel, sql
from stagewise.plans.funnel import stage_intervals
from stagewise.sources.tables import Tables


def test_sql_equals_column_functions(spark, sf01, tmp_path):
    sql.create_functions(spark)
    Tables(spark, sf01).read("candidate_records").createOrReplaceTempView("details")
    found = spark.sql("""SELECT stage_order(stage) a, seniority_class(tags) b, referral_flag(tags) c, candidate_status(disqualified, hired_at) d,
                                has_any(tags, array('senior', 'jr')) e, stage_milestone(stage) f FROM details""")
    want = spark.table("details").select(
        funnel.stage_order("stage").alias("a"), funnel.seniority_class().alias("b"), funnel.referral_flag().alias("c"),
        funnel.candidate_status().alias("d"), funnel.has_any("tags", ["senior", "jr"]).alias("e"), funnel.milestone_of_label("stage").alias("f"))
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty() and found.distinct().count() > 10
    assert "Python" not in found._jdf.queryExecution().toString()


def test_written_tables_are_views(spark, sf001, tmp_path):
    intervals = stage_intervals(spark, sf001, out=str(tmp_path))
    sql.create_views(spark, str(tmp_path), ["stage_flow", "stage_intervals"])
    assert spark.sql("SELECT count(*) FROM stage_flow JOIN stage_intervals USING (uuid)").first()[0] == intervals.count()
    assert intervals.where(F.col("uuid").isNull()).isEmpty()
