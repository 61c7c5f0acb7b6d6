"""The NumPy pieces that run inside tasks."""

import pickle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.model.kdtree import KdTree
from tillwatch.model.network import Adam, Network


@pytest.mark.parametrize("batch_statistics", [False, True])
def test_the_gradient_matches_finite_differences(batch_statistics):
    draw = np.random.default_rng(0)
    network = Network.untrained(6, 3, seed=1)
    z = draw.normal(size=(6, 20))
    network.values += draw.uniform(0, 0.3, network.values.size)

    def loss(shift):
        moved = network.with_values(network.values + shift)
        return np.square(z - moved.forward(z, batch_statistics).reconstruction).mean()

    nudges = 1e-6 * np.eye(network.trained.size, network.values.size)
    expected = [(loss(nudge) - loss(-nudge)) / 2e-6 for nudge in nudges]
    np.testing.assert_allclose(
        network.gradient(z, batch_statistics)[0], expected, atol=1e-8
    )


def test_the_usual_network_has_270_trained_values():
    assert Network.untrained(10, 4, seed=0).trained.size == 270


def test_a_step_reaches_the_layers_of_a_network_that_was_sent_to_a_task():
    network = pickle.loads(pickle.dumps(Network.untrained(5, 4, seed=0)))
    Adam.at_rest(network).step(network, np.ones_like(network.trained), rate=0.1)
    np.testing.assert_allclose(network.parts["b4"], -0.1, rtol=1e-6)
    assert (network.parts["bn_var"] == 1).all()


@settings(max_examples=60, deadline=None, database=None)
@given(
    size=st.integers(1, 400),
    k=st.integers(1, 5),
    grid=st.sampled_from([1, 3, 10**6]),
    seed=st.integers(0, 99),
)
def test_the_tree_finds_the_true_nearest_points(size, k, grid, seed):
    draw = np.random.default_rng(seed)
    points = draw.integers(0, grid + 1, (size, 4)) / grid
    queries = draw.integers(-grid, 2 * grid, (600, 4)) / grid
    rows, found, distances = KdTree(points, leaf_size=4).nearest(
        queries, k, np.full(len(queries), np.inf)
    )
    everything = np.linalg.norm(queries[:, None] - points, axis=2)
    np.testing.assert_allclose(distances, np.sort(everything)[:, :k].ravel())
    np.testing.assert_allclose(distances, everything[rows, found])
    assert len(set(zip(rows, found))) == len(rows)


def test_a_network_laid_out_for_more_features_reconstructs_the_old_ones_as_before(
    model,
):
    names = model.scaler.feature_names
    z = np.random.default_rng(0).normal(size=(len(model.scaler.means), 5))
    wider = (
        model.network_for(("new", *names[::-1]))
        .forward(np.vstack([np.ones(5), z[::-1]]))
        .reconstruction
    )
    np.testing.assert_allclose(wider[:0:-1], model.network.forward(z).reconstruction)
