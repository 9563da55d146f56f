"""Licences found in texts and inherited from directories."""

from gamelens.llm import license_notices
from gamelens.llm.license_scan import file_licenses, find_notices

FILES = [
    ("a/LICENSE", "Released under the MIT License."),
    ("a/x/y/main.py", "import os"),
    ("a/x/LICENSE.txt", "LICENSED under the Apache License, version 2.0"),
    ("a/x/z.py", "code line\n# Licensed under CC BY-NC 4.0.\nmore code that has nothing to do with it"),
    ("ab/other.py", "the licence of this version is under discussion by the public"),
    ("top.py", None), (None, "text"), ("a/empty", ""), ("a/empty", ""),
]


def test_notices_and_inheritance(spark):
    files = spark.createDataFrame([(*f, "old") for f in FILES], "path string, text string, license string").repartition(3)
    found = sorted(((r.path, r.notice, r.license, r.license_directory) for r in file_licenses(files).collect()), key=str)
    assert found == sorted([
        ("a/LICENSE", "MIT", "MIT", None), ("a/x/y/main.py", None, "Apache-2.0", "a/x"), ("a/x/LICENSE.txt", "Apache-2.0", "Apache-2.0", None),
        ("a/x/z.py", "CC-BY-NC-4.0", "CC-BY-NC-4.0", None), ("ab/other.py", None, None, None), ("top.py", None, None, None),
        (None, None, None, None), ("a/empty", None, "MIT", "a"), ("a/empty", None, "MIT", "a")], key=str)
    assert file_licenses(files.limit(0)).collect() == []


def gnu_header(kind, version, mark="# "):
    return "\n".join(mark + line for line in (
        "Copyright (C) 2020 Nobody", "", "This program is free software; you can redistribute it and/or modify",
        f"it under the terms of the GNU {kind}General Public License as published by", f"the Free Software Foundation; either version {version} of the License, or",
        "(at your option) any later version.", "", "This program is distributed in the hope that it will be useful,", "but WITHOUT ANY WARRANTY")) + "\nimport os\n"


def test_whole_licences_and_near_relatives_have_their_own_name(spark):
    whole = {name: text for name, (text,) in license_notices.texts().items()}
    texts = [(name, f"Copyright (c) 2021 Some Body\n\n{text}") for name, text in whole.items()]
    texts += [("GPL-2.0", gnu_header("", "2")), ("GPL-3.0", gnu_header("", "3")), ("LGPL-3.0", gnu_header("Lesser ", "3")), ("LGPL-2.1", gnu_header("Lesser ", "2.1")),
              ("AGPL-3.0", gnu_header("Affero ", "3", " * ")),
              ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
              ("CC-BY-4.0", "Licensed under CC BY 4.0"), ("CC-BY-ND-3.0", "Licensed under CC BY-ND 3.0."),
              (None, "This program is free software; you can redistribute it and/or modify"),
              # Made up: relatives whose whole texts are not known.
              (None, whole["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution-Other")),
              (None, whole["MPL-1.1"].replace("Version 1.1", "Version 1.7").replace("MOZILLA", "OTHER").replace("Mozilla", "Other"))]
    filler = [(None, f"plain words about topic {k} and nothing else") for k in range(200)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts + filler)], "doc_id long, wanted string, text string")
    wrong = [(r.wanted, r.notice, r.notice_cosine, r.text[:60]) for r in find_notices(docs).collect() if r.wanted != r.notice]
    assert wrong == []
