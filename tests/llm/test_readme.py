import re
from pathlib import Path

from batchload import llm
from batchload.llm.queries import get_tokenizer_path
from tests.llm.corpus import documents, prose
from tests.support import make_df


def test_readme_example_runs(spark, tmp_path):
    readme = (Path(llm.__file__).parent / "README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    example = example.replace("/data", str(tmp_path))

    sources = ["web", "books"] * 6
    rows = [
        (n, prose(n % 8, 50), source, "http://example.com/")
        for n, source in enumerate(sources)
    ]
    namespace = {
        "spark": spark,
        "docs": documents(spark, rows, "source string, url string"),
        "labels": make_df(spark, "doc_id bigint, quality int", (0, 1)),
    }
    exec(example.replace("/models/tokenizer.json", get_tokenizer_path()), namespace)
    encoded_doc_ids = [row.doc_id for row in namespace["ids"].collect()]
    assert (len(encoded_doc_ids), set(encoded_doc_ids)) == (12, set(range(8)))
