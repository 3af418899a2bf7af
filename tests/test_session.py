"""Where jobs write: the session's shared checkpoint folder."""

from ledgerline.session import checkpoint_root, run_folder, run_table_name


def test_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_folders_and_tables_are_unique(spark):
    assert run_folder(spark, "job") != run_folder(spark, "job")
    assert run_folder(spark, "job").startswith(checkpoint_root(spark))
    assert run_table_name("job") != run_table_name("job")
