import pytest

from tablesmith.sources.outputs import OutputFolder


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
