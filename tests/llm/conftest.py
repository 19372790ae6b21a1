import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, n)`` gives n words in short sentences."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        parts = ["ra", "to", "mi", "ken", "sol", "dar", "vi", "lo", "pes", "un"]
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
        return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))

    return make
