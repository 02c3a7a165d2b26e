"""Tests that aggregating embeddings in blocks of titles matches a plain join on every credit."""

import numpy as np
import pytest

from cinelake.models import embeddings
from cinelake.plans.basics.credits import get_cast_members
from cinelake.sources.catalogue import DataFolder
from tests.compare import collect_rows
from tests.traffic import measure_bytes_per_credit


def test_embeddings_do_not_shuffle_a_vector_per_credit(spark, tmp_path):
    assert measure_bytes_per_credit(spark, tmp_path, embeddings.actor_embeddings) < 500


@pytest.mark.parametrize("large_cast", [3, 1000])
def test_block_aggregation_matches_plain_joins(spark, awkward_dir, large_cast):
    casts_df = get_cast_members(DataFolder(spark, awkward_dir).credits)
    expected, actual = (
        dict(collect_rows(embeddings.embed_actors(casts_df, 3, 2, threshold)))
        for threshold in (0, large_cast)
    )
    assert actual.keys() == expected.keys()
    assert np.allclose(
        [actual[person] for person in expected], list(expected.values()), atol=1e-7
    )
