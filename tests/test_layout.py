"""The library and its tests stand on their own."""

import os
import re

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)


def _sources(folder):
    for root, _, files in os.walk(os.path.join(ROOT, folder)):
        for f in files:
            if f.endswith(".py"):
                yield os.path.join(root, f)


def test_library_and_tests_do_not_import_driver_files():
    offenders = [p for folder in ("adlens", "tests") for p in _sources(folder)
                 if FORBIDDEN.search(open(p, encoding="utf-8").read())]
    assert offenders == []


def test_library_names_no_data_folder():
    offenders = [p for p in _sources("adlens") if "/root/testdata" in open(p, encoding="utf-8").read()]
    assert offenders == []
