import pytest

from corpusfreq.errors import OutputHoldsInputError
from corpusfreq.llm.__main__ import main
from tests.helpers import read_records


def test_writes_query_output_but_refuses_to_overwrite_input(spark, small_dir, tmp_path):
    main(["main_texts", small_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(
        read_records(small_dir, "pages")
    )
    with pytest.raises(OutputHoldsInputError):
        main(["main_texts", str(tmp_path), str(tmp_path)])
