"""Every query with reference SQL returns what the SQL states, on small and odd tables."""

import os

import pytest

from quizlens.operators.reference_sql import reference_sql
from quizlens.plans import queries as Q
from tests.compare import diff
from tests.conftest import data_root

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    result = getattr(Q, name)(spark, path)
    problem = diff(result, path, SQL[name])
    assert problem is None, problem
