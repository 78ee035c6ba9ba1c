"""Session defaults and the shared working folder."""

from tarmac.session import fresh_dir, one_use_shuffles, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    ckpt = spark.sparkContext.getCheckpointDir()
    assert ckpt and work_dir(spark) == ckpt.rstrip("/")


def test_fresh_dirs_are_new_and_under_the_working_folder(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark) + "/tarmac/x/")


def test_defaults_are_applied(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_shuffled_data_goes_when_the_query_ends(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    counts = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    with one_use_shuffles(spark):
        assert spark.conf.get(name) == "true"
        # A query that runs again shuffles again.
        assert counts.count() == len(counts.collect()) == len(counts.collect()) == 7
    assert spark.conf.get(name) == before
