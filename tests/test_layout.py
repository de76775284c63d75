"""The library and its tests stand alone: nothing imports the entry module or the check folder."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_no_imports_of_entry_or_checks():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("millwright", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not pattern.search(path.read_text()), path
