import pytest


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes the given tables as Parquet to a new input folder and returns its path."""

    def write_tables(**tables):
        folder = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write_tables
