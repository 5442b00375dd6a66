from regtidy import storage


def test_versions_keep_previous_readable(spark):
    first = storage.publish_version(spark.range(3), "regtidy_version_probe")
    old_location = storage.table_location(spark, "regtidy_version_probe")
    old_reader = spark.read.parquet(old_location)
    second = storage.publish_version(spark.range(5), "regtidy_version_probe")
    assert second.count() == 5 and spark.table("regtidy_version_probe").count() == 5  # the name moved
    assert first.count() == 3 and old_reader.count() == 3  # earlier readers still see the old version
    assert storage.table_location(spark, "regtidy_version_probe") != old_location


def test_layout_change_reregisters(spark):
    storage.publish_version(spark.range(2), "regtidy_layout_probe")
    out = storage.publish_version(spark.range(2).selectExpr("id", "'x' AS tag"), "regtidy_layout_probe")
    assert out.columns == ["id", "tag"] and out.count() == 2
