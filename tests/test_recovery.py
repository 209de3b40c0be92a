"""Test that results remain correct when shuffle files are lost mid-job."""

from tests.failures import losing_shuffle_files
from tests.support import rows


def test_shuffle_file_loss_exposes_nondeterministic_salt(spark):
    def preserves_all_ids():
        salted_df = spark.range(2000).selectExpr(
            "id", "hash(reflect('java.lang.System', 'nanoTime')) AS salt"
        )
        # Sleep briefly on each row so that tasks are still running when the shuffle files are lost.
        delayed_df = salted_df.repartition(40, "salt").filter(
            "reflect('java.lang.Thread', 'sleep', 1L) IS NOT NULL"
        )
        with losing_shuffle_files(spark, every=1):
            return len(delayed_df.groupBy("id").count().collect()) == 2000

    assert not all(preserves_all_ids() for _ in range(10))
