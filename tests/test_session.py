from salesmart.session import scale_settings, shared_root


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**2)
    huge = scale_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root and root == shared_root(spark)
