from pyspark.sql import functions as F

from tarmac.plans.flights import register_flight_keys
from tarmac.sources.csv_lines import split_fields


def test_a_field_of_a_million_characters_is_split(spark):
    long = "x" * 1_000_000
    lines = spark.createDataFrame([(f'1,"{long}",2',), ('"a""b",,c',), ('"open,1',), ("",)], "line string")
    got = [r[0] for r in lines.select(split_fields(F.col("line"), ",")).collect()]
    assert got == [["1", f'"{long}"', "2"], ['"a""b"', "", "c"], None, [""]]


def test_ids_continue_after_those_of_other_systems(spark, small_dir, tmp_path):
    registry = spark.read.parquet(f"{small_dir}/flight_key_registry.parquet")
    other = registry.limit(1).withColumn("system_n", F.lit("other")).withColumn("dwh_id", F.lit(10**9))
    registry.unionByName(other).write.parquet(f"{tmp_path}/flight_key_registry.parquet")
    spark.read.parquet(f"{small_dir}/flight_landing.parquet").write.parquet(f"{tmp_path}/flight_landing.parquet")
    assert register_flight_keys(spark, str(tmp_path)).agg(F.min("dwh_id")).first()[0] > 10**9
