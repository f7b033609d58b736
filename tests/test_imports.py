import os
import pkgutil
import subprocess
import sys

import candlewick


def test_every_module_imports_without_a_spark_session():
    names = [m.name for m in pkgutil.walk_packages(candlewick.__path__, "candlewick.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    root = os.path.dirname(os.path.dirname(os.path.abspath(candlewick.__file__)))
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]
