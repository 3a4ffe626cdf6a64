from pathlib import Path

from lumenfold.llm.exchange import settle
from lumenfold.sources.folders import Folder
from tests.support import rows


def get_file_modes(folder: Path) -> list[tuple[str, int]]:
    return sorted(
        (path.suffix, path.stat().st_mode) for path in [folder, *folder.iterdir()]
    )


def test_materialized_files_and_permissions_match_plain_parquet_write(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=3)
    df.write.parquet(str(tmp_path / "plain"))
    assert rows(settle(df, Folder(spark, tmp_path / "settled"))) == rows(df)
    assert get_file_modes(tmp_path / "settled") == get_file_modes(tmp_path / "plain")
