import pytest

from corpusfreq import session
from tests.helpers import make_text_df


def test_sized_for_text_scales_partitions_and_restores_config(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(session, "TASK_TEXT_BYTES", 2000)
    configure("spark.sql.files.maxPartitionBytes", "1k")
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session.sized_for_text(
        make_text_df(spark, "x" * 39_000, None)
    ):
        assert session.shuffle_partitions(spark) == 20
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "2000"
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1k"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
