import os

import pytest

from adlens.session import checkpoint_root
from adlens.sinks.tables import kept, stored, stored_result


def left(spark, name):
    return [d for d in os.listdir(checkpoint_root(spark)) if d.startswith(name)]


def test_only_the_result_stays(spark):
    def inner():
        return stored(stored(spark.range(5), "passing-a").where("id > 1"), "passing-b")

    def outer():
        return stored_result(inner, "passing-inner").where("id > 2")

    kept = stored(spark.range(2), "kept-before")
    result = stored_result(outer, "result")
    assert left(spark, "passing") == []
    assert sorted(r.id for r in result.collect()) == [3, 4]
    assert kept.count() == 2


def test_a_failed_job_leaves_later_tables_alone(spark):
    with pytest.raises(ZeroDivisionError):
        stored_result(lambda: 1 / 0, "never")
    assert stored(spark.range(3), "after-failure").count() == 3


def test_kept_tables_go_with_the_stored_ones(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()

    def make():
        rows = kept(spark.range(5).where("id > 1"))
        assert rows.count() == 3
        return rows.join(kept(rows.where("id > 2")), "id")

    assert sorted(r.id for r in stored_result(make, "from-kept").collect()) == [3, 4]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
