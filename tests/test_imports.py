"""The library imports on its own: every module loads without the entry module or the checks folder."""

from __future__ import annotations

import subprocess
import sys

IMPORT_ALL = """
import importlib, pkgutil, sys
import dryspell
names = [m.name for m in pkgutil.walk_packages(dryspell.__path__, "dryspell.")]
for name in names:
    importlib.import_module(name)
assert len(names) >= 25
assert not {m.partition(".")[0] for m in sys.modules} & {"_checks", "__spark_entry__"}
"""


def test_every_module_imports_without_checks():
    subprocess.run([sys.executable, "-c", IMPORT_ALL], check=True, timeout=120)
