from millrace.functions.names import named, only


def test_supports_column_names_with_dots_spaces_and_backticks(spark):
    df = spark.range(1).selectExpr("1", "2", "3").toDF("a.b", "c d", "e`f")
    assert only(df, ["e`f", "a.b"]).first() == (3, 1)
    assert df.select(named("c d")).columns == ["c d"]
