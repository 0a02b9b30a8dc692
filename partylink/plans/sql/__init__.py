"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file computes the query of the same name by brute force
over views named after the tables (``left_parties``, ``right_parties``,
``list_updates``, ``match_reviews``, ``raw_list_lines``).  They are slow
and independent of the Spark plans on purpose: the tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()
