from mastline.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import rows


def test_cli_writes_query_result(spark, tmp_path):
    documents(spark, ["two words", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["token_counts", str(tmp_path), "--out", str(tmp_path / "counts")])
    assert rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        (0, 9, 2, False),
        (1, 0, 0, False),
    ]
