"""Grid queries on cells whose made-up coordinates lie far off the globe."""

from __future__ import annotations

import pytest

from dryspell.plans import grid

CELLS = [(1, "ERA5", 0.125, 0.125), (2, "ERA5", 0.625, 0.125), (3, "ERA5", 0.9, 7e74), (4, "ERA5", -1e300, 0.1), (5, "CHIRPS", 0.025, 0.225),
         (6, "CHIRPS", 0.9, 7e74), (7, "CHIRPS", 0.9, 8e74), (8, "CHIRPS", 0.25, 0.2)]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, "id long, source string, lon double, lat double")


def test_far_cells_pair_with_the_fine_cells_inside_them(cells):
    assert {tuple(r) for r in grid.children_of(cells).collect()} == {(1, 5), (1, 8), (3, 6)}


def test_far_fine_cells_find_their_parent_or_none(cells):
    assert {tuple(r) for r in grid.parents_of(cells).collect()} == {(5, 1), (6, 3), (7, None), (8, 1)}


def test_a_mesh_spans_only_the_cells_on_the_globe(cells):
    nodes = grid.mesh_gaps(cells.where("source = 'ERA5'")).collect()
    assert {(r.ix, r.iy, r.cell_ref) for r in nodes} == {(0, 0, 1), (1, 0, None), (2, 0, 2)}
