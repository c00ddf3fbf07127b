"""Tests that lookup tables give the same predictions and attributions as calling the model directly."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from panelcast.models.lookup import build_lookup_tables
from panelcast.operators.explain import explain_black_box
from panelcast.queries.dataset import Dataset
from panelcast.runtime import materialize
from tests.support import assert_same_frames


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return Dataset(spark, str(sample_tables.folder)).model()


@pytest.fixture(scope="module")
def opaque(model):
    return replace(model, predictor=SimpleNamespace(predict=model.predictor.predict))


@pytest.fixture(scope="module")
def forecasts(spark, sample_tables):
    return materialize(
        Dataset(spark, str(sample_tables.folder)).forecasts(), "forecasts"
    )


def test_lookup_tables_match_model_on_both_sides_of_every_threshold(model, opaque):
    rng = np.random.default_rng(0)
    zero_input = np.zeros((1, len(model.features)))
    lookup = build_lookup_tables(model.predictor, zero_input)
    inputs = np.column_stack(
        [
            rng.choice([0, *edges, *np.nextafter(edges, np.inf)], 5000)
            for edges in lookup.edges
        ]
    )
    cell_offsets, linear_terms = lookup.terms(inputs)
    actual = lookup.outputs(cell_offsets.sum(axis=1).T, linear_terms.sum(axis=1))
    assert actual == pytest.approx(model.predictor.predict(inputs), abs=1e-11)
    assert list(lookup.covers(zero_input + [[0], [np.nan], [np.inf], [1e30]])) == [
        True,
        False,
        False,
        False,
    ]
    assert (
        build_lookup_tables(opaque.predictor, zero_input) is None
        and build_lookup_tables(model.predictor, zero_input + np.inf) is None
    )


@pytest.mark.parametrize("method", ["kernel", "permutation"])
def test_lookup_attributions_match_black_box_model(forecasts, model, opaque, method):
    assert_same_frames(
        *(
            explain_black_box(forecasts, variant, method=method)
            for variant in (model, opaque)
        )
    )
