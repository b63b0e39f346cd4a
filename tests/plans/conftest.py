import pytest

from tests.support import data_dir, copy_with_skew_and_nulls


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Copy the smallest dataset, injecting synthetic nulls, duplicate rows and skew."""
    return copy_with_skew_and_nulls(
        data_dir("sf0.001"), tmp_path_factory.mktemp("rough")
    )
