"""Every job that has a SQL statement of its result must match DuckDB on it."""

import os

import pytest

from poilens.plans import (classification, density, history, ingest, labels, names, proximity,
                           reference_sql, reference_sql_names, study)

import oracle

MODULES = (study, history, ingest, labels, names, density, proximity, classification)
# Statements that sum a kernel over every point and node: checked on the small tables only.
HEAVY = {"kernel_density", "density_peaks", "density_bands", "knn_decision_surface"}


def job(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_sql_small(spark, sf001, name):
    oracle.assert_same(job(name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in HEAVY])
def test_matches_sql_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    oracle.assert_same(job(name)(spark, odd), odd, reference_sql(name))
