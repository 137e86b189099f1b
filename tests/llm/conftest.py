import pytest

from tillwright.llm import lattice
from tillwright.llm.queries import load_piece_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(params=[3, 1000])
def any_lattice_size(request, monkeypatch):
    monkeypatch.setattr(lattice, "_LATTICE_BYTES", request.param)
