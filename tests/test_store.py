from salesmart.sources.store import TableStore


def test_versions_publish_and_current(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.current_path("t") is None
    first = store.stage(spark.createDataFrame([(1,)], "a int"), "t")
    store.publish("t", first)
    second = store.stage(spark.createDataFrame([(2,)], "a int"), "t")
    assert TableStore(spark, f"{scratch}/store").current_path("t") == first  # staged, not yet published
    store.publish("t", second)
    fresh = TableStore(spark, f"{scratch}/store")
    assert fresh.current_path("t") == second
    assert [r.a for r in fresh.read("t").collect()] == [2]
    assert [r.a for r in fresh.read_staged(first).collect()] == [1]  # the old version stays readable


def test_manifest_through_spark_when_no_direct_filesystem(spark, scratch):
    store = TableStore(spark, f"{scratch}/store2")
    store._fs = None
    path = store.stage(spark.createDataFrame([(3,)], "a int"), "t")
    store.publish("t", path)
    other = TableStore(spark, f"{scratch}/store2")
    other._fs = None
    assert other.current_path("t") == path
