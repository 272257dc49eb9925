import re
from pathlib import Path

from tests.support import assert_rows, make_df


def test_non_database_examples_run(spark, tmp_path):
    readme = (
        (Path(__file__).parents[1] / "README.md")
        .read_text()
        .replace("/data", str(tmp_path))
    )
    load_example, job_example, stream_example, _ = re.findall(
        r"```python\n(.*?)```", readme, re.DOTALL
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_text(
        "id,day,zip_code\n1,2024-03-10,7\n2,[NULL],\n"
    )
    (tmp_path / "inbox" / "2.csv").write_text("zip_code,id\n731-0042,1\n")
    make_df(spark, "id bigint, zip string", (2, "48211")).write.parquet(
        str(tmp_path / "arrivals")
    )

    namespace = {}
    for example, expected_rows in [
        (load_example, [(1, "00731"), (2, None)]),
        (job_example, [(1, "00731"), (1, "7"), (2, None)]),
        (stream_example, [(1, "00731"), (1, "7"), (2, "48211")]),
    ]:
        exec(example, namespace)
        assert_rows(namespace["table"].read().select("id", "zip"), expected_rows)
