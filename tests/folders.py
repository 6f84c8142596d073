"""Where the test tables are: TEST_DATA_DIR names the folder holding each scale."""

import os


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
