import pytest

from batchload.storage import FileSystem, scratch_tables, get_shared_folder
from tests.support import assert_rows, make_df

COLUMNS = "id int, text string"
ROWS = [(1, "first"), (1, "first"), (2, ""), (None, None)]


def path_exists(spark, path):
    return FileSystem(spark, path).exists(path)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_scratch_table_round_trips_rows(spark, rows):
    with scratch_tables(spark) as materialize:
        assert_rows(materialize(make_df(spark, COLUMNS, *rows)), rows)


def test_scratch_tables_are_created_in_shared_folder_and_cleaned_up(spark):
    with scratch_tables(spark) as materialize:
        path = materialize(make_df(spark, COLUMNS, *ROWS)).inputFiles()[0]
        assert get_shared_folder(spark).removeprefix("file:") in path and path_exists(
            spark, path
        )
    assert not path_exists(spark, path)


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(RuntimeError, match="stopped"), scratch_tables(
        spark
    ) as materialize:
        path = materialize(make_df(spark, COLUMNS, *ROWS)).inputFiles()[0]
        raise RuntimeError("stopped")
    assert not path_exists(spark, path)
