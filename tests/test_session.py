from funnelworks.session import apply_recommended, recommended_conf


def test_recommended_settings_apply(spark):
    conf = recommended_conf(target_partition_bytes=64 * 1024 * 1024)
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(64 * 1024 * 1024)
    apply_recommended(spark)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
