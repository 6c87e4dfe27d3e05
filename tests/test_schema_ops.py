from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators.schema import conform, flatten


def test_flatten_nested_records(spark):
    df = spark.createDataFrame(
        [(1, ("10.0.0.1", "curl"), ("r1", (5, "x")))],
        "id bigint, client struct<ip string, agent string>, request struct<id string, meta struct<bytes bigint, tag string>>",
    )
    flat = flatten(df)
    assert flat.columns == ["id", "client.ip", "client.agent", "request.id", "request.meta.bytes", "request.meta.tag"]
    assert tuple(flat.first()) == (1, "10.0.0.1", "curl", "r1", 5, "x")


def test_conform_adds_absent_columns_as_null(spark):
    df = spark.createDataFrame([("a", "3")], "name string, qty string")
    schema = StructType([StructField("qty", LongType()), StructField("name", StringType()),
                         StructField("region", StringType())])
    out = conform(df, schema)
    assert out.schema == schema
    assert tuple(out.first()) == (3, "a", None)
