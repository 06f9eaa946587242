"""Each job with reference SQL returns the same rows as the SQL in DuckDB."""

import os

import pytest

from cadenza.plans import jobs
from tests.oracle import SQL_DIR, compare

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Scores rounded to 4 places may differ in the last place when two engines
# sum the same products in a different order and land on a rounding edge.
LOOSE = {
    "similar_tracks": 1.5e-4,
    "weighted_similar_tracks": 1.5e-4,
    "knn_similar_tracks": 1.5e-4,
    "taste_profile_recommendations": 1.5e-4,
    "user_profile": 1e-7,
    "feature_stats": 1e-7,
    "scaler_state": 1e-7,
    "catalog_summary": 1e-7,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    problems = compare(df, name, data_dir, LOOSE.get(name, 1e-9))
    assert not problems, "\n".join(problems)
