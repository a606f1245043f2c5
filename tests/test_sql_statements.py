"""Each job equals the DuckDB statement of its result, on ordinary and on odd tables."""

import os

import pytest

from dossier import jobs
from dossier.sql import available, sql_text
from tests.compare import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    problems = compare(getattr(jobs, name)(spark, path), path, sql_text(name))
    assert not problems, "\n".join(problems)
