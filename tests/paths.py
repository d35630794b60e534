import os


def data_dir(name: str) -> str:
    """A folder of test tables, such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
